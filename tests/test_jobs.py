"""Tests for batch job outputs, logging and idempotency."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from tests.awkward import make_weather_response
from tests.support import (
    day,
    timestamp_at_hour,
    make_html_report,
    make_report_file,
    rows,
    staged,
    state,
)
from wattledger.jobs import daily, publish, warehouse, weather


def contents(workspace) -> list:
    facts = rows(workspace.facts.read(), "state_id", "report_date", "energy_met_mu")
    return [facts, rows(workspace.states.read()), rows(workspace.dates.read())]


def stop(*_):
    raise InterruptedError


def test_load_rejects_entire_feed_and_recovers_on_rerun(make, workspace, monkeypatch):
    roster = make.roster(state(20, "B"), state(10, "A"))
    rejected_rows = staged(3, "A", 0, 9, feed="X"), staged(
        4, "* provisional", 0, feed="X"
    )
    staged_df = make.staged(staged(1, "A", 0, 1), staged(2, "B", 2, 2), *rejected_rows)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "upsert_facts", stop)
        warehouse.load_staged(workspace, staged_df, roster)
    fact_rows, *dimensions = contents(workspace)
    assert (fact_rows, *map(len, dimensions)) == ([], 2, 3)
    for action in ("inserted", "updated"):
        result = warehouse.load_staged(workspace, staged_df, roster)
        assert (result.rows, result.refusals) == (2, 1)
        assert rows(result.table_with_actions(), "action") == [(action,)] * 2
        assert contents(workspace) == [[(1, day(0), 1), (2, day(2), 2)], *dimensions]
    logged_rejections = rows(workspace.read_log("refused_names"), "feed", "state_name")
    assert set(logged_rejections) == {("X", "* provisional")}
    totals = workspace.read_log("loads").filter("grid_code = 'ALL'")
    assert (
        rows(totals, "rows_upserted", "row_count", "last_date") == [(2, 2, day(2))] * 2
    )


def test_weather_load_logs_failed_responses_mismatches_and_summary(make, workspace):
    workspace.states.upsert(make.states(state(1), state(2)))
    cities = make.cities(
        state(1) | {"city": "a", "feed": "A"},
        state(2, "S3") | {"city": "b", "feed": "B"},
    )
    body = make_weather_response([str(day(0)), str(day(1))], [20, 21.5])
    responses = [
        {
            "response_id": n,
            "city": city,
            "fetched_at": timestamp_at_hour(n),
            "http_status": status,
            "body": body,
        }
        for n, (city, status) in enumerate([("a", 200), ("a", 429), ("b", 200)])
    ]
    weather.load_weather(workspace, make.responses(*responses), cities, since=day(1))
    stored_rows = rows(workspace.weather.read(), "state_id", "report_date", "tmin_c")
    assert stored_rows == [(1, day(1), 21.5)]
    assert rows(workspace.read_log("failures"), "item", "reason") == [
        ("1", "http_error")
    ]
    assert rows(workspace.read_log("city_mismatches"), "city", "actual_name") == [
        ("b", "S2")
    ]
    assert rows(workspace.read_log("weather_loads").drop("run")) == [
        (1, day(1), day(1), 1, 2)
    ]


def test_rerun_loads_late_report_without_double_counting(make, workspace):
    def run_daily(*files):
        inputs = make.files(*files), make.rules(), make.roster(state(1))
        return rows(
            daily.run_daily_update(workspace, *inputs, day(1)),
            "feed",
            "status",
            "zero_streak",
        )

    initial_files = make_report_file(
        1, make_html_report(), feed="empty"
    ), make_report_file(0, b"", feed="late")
    assert run_daily(*initial_files) == [("empty", "warn", 1), ("late", "outage", 0)]
    for _ in range(2):
        late_file = make_report_file(1, make_html_report(["S1", 4]), feed="late")
        assert run_daily(*initial_files, late_file) == [
            ("empty", "warn", 1),
            ("late", "ok", 0),
        ]
        assert contents(workspace)[0] == [(1, day(1), 4)]


def test_daily_run_defaults_to_yesterday(make, workspace):
    start_date = datetime.now(UTC).date()
    runs = daily.run_daily_update(
        workspace, make.files(make_report_file(0, b"")), make.rules(), make.roster()
    )
    assert runs.first().target_date + timedelta(1) in (
        start_date,
        datetime.now(UTC).date(),
    )


def test_interrupted_catch_up_resumes_after_completed_dates(
    make, workspace, monkeypatch
):
    empty_report = make_html_report()
    valid_report = make_html_report(["S1", 4])
    config = make.rules(), make.roster(state(1)), day(0), day(3)
    files = make.files(
        make_report_file(0, empty_report),
        make_report_file(2, empty_report),
        make_report_file(3, valid_report),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "upsert_facts", stop)
        daily.catch_up(workspace, files, *config, step_days=2)
    assert rows(daily.get_run_log_table(workspace).read(), "target_date") == [
        (day(0),),
        (day(1),),
    ]
    resumed_runs = daily.catch_up(
        workspace,
        make.files(
            make_report_file(2, empty_report), make_report_file(3, valid_report)
        ),
        *config
    )
    assert rows(resumed_runs, "target_date", "status", "zero_streak", "exit_code") == [
        (day(0), "warn", 1, 0),
        (day(1), "outage", 1, 0),
        (day(2), "fail", 2, 1),
        (day(3), "ok", 0, 0),
    ]
    assert contents(workspace)[0] == [(1, day(3), 4)]
