"""Tests for stored tables, CSV exports, landing folders and logs."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import day, make_fact_row, rows, staged
from wattledger.operators.report_names import scan_report_files
from wattledger.sources import csv_files

VALUE_COLUMNS = ("state_id", "report_date", "energy_met_mu")


@pytest.mark.parametrize("grain", ["day", "month"])
def test_copy_on_write_stores_only_changed_partitions(make, workspace, grain):
    base_df = make.facts(
        *(make_fact_row(n, offset, 1) for n in (1, 2) for offset in (0, 31, 60, 91))
    )
    table = replace(workspace.facts, base=base_df, grain=grain)
    table.upsert(make.facts(make_fact_row(1, 0, 5), make_fact_row(1, 60, 5)))
    table.upsert(make.facts(make_fact_row(2, 0, 7), make_fact_row(2, 31, 7)))
    assert [energy for *_, energy in rows(table.read(), *VALUE_COLUMNS)] == [
        5,
        1,
        5,
        1,
        7,
        7,
        1,
        1,
    ]
    assert len(list(Path(table.path).glob("period*"))) == 3


@pytest.mark.parametrize("grain", ["day", "month"])
def test_upsert_matches_partitions_for_extreme_years(make, workspace, grain):
    extreme_dates = [
        date(1, 1, 1),
        date(224, 3, 1),
        date(1582, 10, 1),
        date(9999, 12, 31),
    ]
    table = replace(
        workspace.facts,
        base=make.facts(*(make_fact_row(1, d) for d in extreme_dates)),
        grain=grain,
    )
    for state_id in (2, 3):
        table.upsert(make.facts(*(make_fact_row(state_id, d) for d in extreme_dates)))
    expected = [(state_id, d) for state_id in (1, 2, 3) for d in extreme_dates]
    assert rows(table.read(), "state_id", "report_date") == expected


def test_sparse_merge_does_not_shuffle_or_sort_unchanged_rows(make, workspace, capsys):
    table = workspace.facts
    table.upsert(make.facts(*(make_fact_row(n, 0, 1) for n in range(100))))
    table.merge(table.prepare(make.facts(make_fact_row(1, 0, 9)))).explain()
    unchanged_plan, changed_plan = re.split(r"\n   \+- ", capsys.readouterr().out)
    assert (
        "LeftAnti" in unchanged_plan
        and "FileScan" in unchanged_plan
        and "Exchange hash" in changed_plan
    )
    assert not re.search("Sort|Exchange hash", unchanged_plan)


@pytest.mark.parametrize(
    "limit", ["-1", "100", "10mb"], ids=["crowded", "mixed", "sparse"]
)
def test_merge_strategies_produce_same_rows(make, workspace, configure, limit):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    table = workspace.facts
    version_columns = ["peak_demand_mw"]
    table.upsert(
        make.facts(
            *(
                make_fact_row(n, offset, 1, peak=5)
                for n in (1, 2, 3)
                for offset in (0, 40)
            )
        )
    )
    mixed_version_rows = [
        make_fact_row(n, offset, 2, peak=3 * n) for n in (1, 2) for offset in (0, 40)
    ]
    table.upsert(
        make.facts(*mixed_version_rows, *(make_fact_row(n, 0, 2) for n in (4, 5, 6))),
        version_columns,
    )
    expected = [(1, 1, False), (2, 2, True), (3, 1, False)] * 2 + [
        (n, 2, False) for n in (4, 5, 6)
    ]
    assert rows(table.read(), "state_id", "energy_met_mu", "revised") == sorted(
        expected
    )


def test_failed_write_leaves_table_unchanged(make, workspace):
    table = workspace.facts
    table.upsert(make.facts(make_fact_row(1, 0, 1), make_fact_row(2, 0, 2)))
    changes = table.prepare(make.facts(make_fact_row(1, 0, 9)))
    failing_df = changes.rows.withColumn(
        "grid_code", F.raise_error(F.lit("lost")).cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.apply(replace(changes, rows=failing_df))
    assert rows(table.read(), *VALUE_COLUMNS) == [(1, day(0), 1), (2, day(0), 2)]


def test_rejects_null_keys_and_mismatched_partition_grain(make, workspace):
    with pytest.raises(ValueError, match="have a null"):
        workspace.facts.upsert(make.facts({"state_id": 1}))
    workspace.facts.upsert(make.facts(make_fact_row(1, 0)))
    with pytest.raises(ValueError, match="not partitioned by day"):
        replace(workspace, grain="day").facts.read()


def test_staging_csv_round_trips_special_characters(make, workspace):
    names = [
        "a,b",
        '"',
        '""',
        " padded\t",
        "",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        "#1",
        "null",
    ]
    table = workspace.state_staging
    table.replace(make.staged(staged(0, "replaced", 99)))
    table.replace(make.staged(*(staged(1, name, 0, 1.2345) for name in names)))
    table.upsert(make.staged(staged(2, "new", 0, 1.2345)))
    expected = sorted((name, 1.2345) for name in [*names, "new"])
    assert rows(table.read(), "state_name", "energy_met_mu") == expected


def test_history_is_read_by_header_and_numbered_in_file_order(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    header = "Energy Shortage,State,Max OD,Energy Met,Date,Shortage During Peak,Max Demand Met\r\n"
    for name, numbers in (("a.csv", range(50)), ("b.csv", range(50, 400))):
        lines = "".join(f'0,"Goa, North",9,{n},31/01/2024,1,2\r\n' for n in numbers)
        (tmp_path / name).write_text(header + lines)
    history_df = csv_files.HistoryExport(str(tmp_path), date_format="dd/MM/yyyy").read(
        spark
    )
    expected = [(n + 1, "default", "Goa, North", str(n)) for n in range(400)]
    assert rows(history_df, "line_no", "feed", "state_text", "energy_met") == expected
    assert set(rows(history_df, "date_text")) == {("2024-01-31",)}


def test_log_appends_new_runs_and_overwrites_replayed_run(spark, workspace):
    for index, run_id in enumerate([None, None, "batch", "batch"]):
        assert workspace.log("notes", spark.range(index, index + 1), run_id) == 1
    assert rows(workspace.read_log("notes"), "id") == [(0,), (1,), (3,)]
