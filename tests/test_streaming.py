"""Tests for streaming queries with late data, restarts and replayed batches."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    day,
    timestamp_at_hour,
    make_html_report,
    rows,
    staged,
    state,
)
from wattledger.sources.tables import KeyedTable
from wattledger.sources.workspace import Workspace
from wattledger.streaming import loads


def fail_once_after(monkeypatch, target, method_name: str) -> None:
    """Patch a method to raise after its first call, failing the stream before the batch commits."""
    original = getattr(target, method_name)
    call_counter = count()

    def wrapper(*args):
        result = original(*args)
        if next(call_counter) == 0:
            raise InterruptedError
        return result

    monkeypatch.setattr(target, method_name, wrapper)


def test_ingests_raw_files_incrementally_and_logs_empty_files_once(
    make, workspace, tmp_path, monkeypatch
):
    root = tmp_path / "raw files"
    config = (make.rules(), make.roster(state(1)))
    valid_file, first_empty_file, second_empty_file = (
        f"F/2024/0{n}.01.24_NLDC_PSP (100%).xls" for n in (1, 2, 3)
    )
    (root / valid_file).parent.mkdir(parents=True)
    (root / valid_file).write_bytes(make_html_report(["S1", 2]))
    (root / first_empty_file).touch()
    fail_once_after(monkeypatch, Workspace, "summarize")
    with pytest.raises(StreamingQueryException):
        loads.watch_reports(workspace, str(root), *config).awaitTermination()
    (root / second_empty_file).touch()
    loads.watch_reports(workspace, str(root), *config).awaitTermination()
    assert rows(workspace.facts.read(), "feed", "path", "energy_met_mu") == [
        ("F", valid_file, 2)
    ]
    failures = rows(workspace.read_log("failures"), "item", "reason")
    assert failures == [(first_empty_file, "no_table"), (second_empty_file, "no_table")]


def run(run_id: int, rows_loaded: int) -> dict:
    run_metadata = {
        "run_at": timestamp_at_hour(run_id),
        "target_date": day(run_id),
        "download_status": "downloaded",
    }
    return run_metadata | {"run_id": run_id, "feed": "F", "rows_loaded": rows_loaded}
