"""Daily ingestion: find and load each feed's report, and distinguish outages from load failures.

Each run's outcome is upserted last, keyed by feed and date, and its zero-load streak is derived
from the previous date's. Rerunning a date therefore picks up late-arriving files without counting
the date twice.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.cluster import run_concurrently, materialize
from wattledger.jobs.reports import FAILURE_LOG, MISMATCH_LOG
from wattledger.jobs.warehouse import load_rows
from wattledger.operators import report_names, reports, run_health
from wattledger.operators.ordering import dedup_keep_last, top_n_per_group
from wattledger.schemas import DATE, INT, LONG, TEXT, schema
from wattledger.sources.tables import KeyedTable
from wattledger.sources.workspace import Workspace

DAILY_RUNS_SCHEMA = schema(
    feed=TEXT,
    target_date=DATE,
    path=TEXT,
    status=TEXT,
    rows_loaded=LONG,
    zero_streak=LONG,
    exit_code=INT,
)
CATCH_UP_STEP_DAYS = 31


def get_run_log_table(workspace: Workspace) -> KeyedTable:
    """Return the table of run outcomes, keyed by feed and target date."""
    key_cols = ["feed", "target_date"]
    return workspace.table(
        "status/daily_runs.parquet", DAILY_RUNS_SCHEMA, key_cols, "target_date"
    )


def run_daily_update(
    workspace: Workspace,
    files: DataFrame,
    rules: DataFrame,
    roster: DataFrame,
    target_date: date | None = None,
    legacy_runs: DataFrame | None = None,
) -> DataFrame:
    """Process one date (yesterday in UTC by default) and return each feed's outcome.

    `legacy_runs` is a run log that predates the workspace's own. Its streaks are carried forward.
    """
    day = target_date or datetime.now(UTC).date() - timedelta(1)
    return _run_date_range(workspace, files, rules, roster, day, day, legacy_runs)


def catch_up(
    workspace: Workspace,
    files: DataFrame,
    rules: DataFrame,
    roster: DataFrame,
    start_date: date,
    end_date: date,
    legacy_runs: DataFrame | None = None,
    step_days: int = CATCH_UP_STEP_DAYS,
) -> DataFrame:
    """Backfill a range from its first unprocessed date, and return outcomes for the whole range.

    Dates are loaded in batches of `step_days`, so an interruption loses at most one batch.
    """
    run_log = get_run_log_table(workspace)
    in_range = F.col("target_date").between(start_date, end_date)
    run_log.recover()
    (processed_dates,) = (
        run_log.read_since(start_date).agg(F.collect_set("target_date")).first()
    )
    batch_start = start_date
    while batch_start in processed_dates:
        batch_start += timedelta(1)
    while batch_start <= end_date:
        batch_end = min(batch_start + timedelta(step_days - 1), end_date)
        _run_date_range(
            workspace, files, rules, roster, batch_start, batch_end, legacy_runs
        )
        batch_start = batch_end + timedelta(1)
    return run_log.read_since(start_date).filter(in_range)


def _run_date_range(
    workspace: Workspace,
    files: DataFrame,
    rules: DataFrame,
    roster: DataFrame,
    start_date: date,
    end_date: date,
    legacy_runs: DataFrame | None,
) -> DataFrame:
    get_run_log_table(workspace).recover()
    candidates = report_names.filter_published_reports(files, start_date, end_date)
    selected_files, feeds = run_concurrently(
        workspace.spark,
        lambda: _load_reports(workspace, candidates, rules, roster),
        lambda: materialize(
            _get_previous_streaks(workspace, files, start_date, legacy_runs)
        ),
    )
    outcomes = _evaluate_run_outcomes(
        report_names.expand_feed_dates(feeds, start_date, end_date), selected_files
    )
    return (
        get_run_log_table(workspace)
        .upsert(outcomes)
        .rows.select(*DAILY_RUNS_SCHEMA.names)
    )


def _load_reports(
    workspace: Workspace, candidates: DataFrame, rules: DataFrame, roster: DataFrame
) -> DataFrame:
    """Select one file per feed and date, load the valid ones, and return each validation result."""
    parsed = materialize(reports.parse_files(candidates))
    priority = [
        F.col("path").endswith(report_names.FILE_EXTENSIONS[0]).desc(),
        F.desc("path"),
    ]
    validated = reports.vet_files(parsed, rules, roster)
    selected_files = materialize(
        top_n_per_group(validated, ["feed", "report_date"], priority, 1)
    )
    accepted = reports.accepted_rows(parsed, selected_files)
    state_rows = reports.parse_reports(accepted, rules)
    mismatches = reports.reconcile_totals(parsed).join(
        selected_files, "path", "left_semi"
    )
    run_concurrently(
        workspace.spark,
        lambda: load_rows(workspace, state_rows, roster),
        lambda: workspace.state_staging.upsert(state_rows),
        lambda: workspace.region_staging.upsert(reports.parse_region_totals(accepted)),
        lambda: workspace.log(FAILURE_LOG, reports.failed_files(selected_files)),
        lambda: workspace.log(MISMATCH_LOG, mismatches),
    )
    return selected_files


def _get_previous_streaks(
    workspace: Workspace,
    files: DataFrame,
    start_date: date,
    legacy_runs: DataFrame | None,
) -> DataFrame:
    """Return each known feed's streak before `start_date`, preferring the workspace's run log."""
    prior_runs = (
        get_run_log_table(workspace).read().filter(F.col("target_date") < start_date)
    )
    history = prior_runs.unionByName(
        files.select("feed").distinct(), allowMissingColumns=True
    )
    if legacy_runs is not None:
        health = run_health.feed_health(run_health.zero_load_monitor(legacy_runs))
        history = history.unionByName(health, allowMissingColumns=True)
    latest = dedup_keep_last(history, ["feed"], ["target_date", "zero_streak"])
    return latest.select("feed", F.col("zero_streak").alias("carried_streak"))


def _evaluate_run_outcomes(
    expected_runs: DataFrame, selected_files: DataFrame
) -> DataFrame:
    runs = (
        expected_runs.join(selected_files, ["feed", "report_date"], "left")
        .withColumnsRenamed(
            {"report_date": "target_date", "state_count": "rows_loaded"}
        )
        .withColumn("outcome", run_health.outcome(is_outage=F.isnull("path")))
    )
    feed_window = Window.partitionBy("feed").orderBy("target_date")
    return run_health.classify_runs(runs, feed_window).select(*DAILY_RUNS_SCHEMA.names)
