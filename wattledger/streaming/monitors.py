"""Streams that maintain small aggregate tables: national totals and feed health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger import schemas
from wattledger.cluster import run_concurrently, materialize, materialize_observing
from wattledger.operators import completeness, run_health, staging
from wattledger.operators.completeness import GRID_DAY_KEY
from wattledger.operators.joins import lookup
from wattledger.schemas import DATE, DOUBLE, LONG, QUANTITY, TEXT, schema
from wattledger.sources.tables import KeyedTable
from wattledger.sources.workspace import Workspace
from wattledger.streaming.runner import start_stream

ALARM_LOG = "failing_feeds"

_LATEST_ENERGY_SCHEMA = schema(
    report_date=DATE,
    state_name=TEXT,
    grid_code=TEXT,
    stage_no=LONG,
    energy_met_mu=QUANTITY,
)
_NATIONAL_TOTALS_SCHEMA = schema(
    grid_code=TEXT,
    report_date=DATE,
    national_energy_met_mu=DOUBLE,
    states_reporting=LONG,
)
_FEED_HEALTH_SCHEMA = schema(
    feed=TEXT,
    run_count=LONG,
    outage_count=LONG,
    fail_count=LONG,
    zero_streak=LONG,
    longest_zero_streak=LONG,
    last_status=TEXT,
    last_run_id=LONG,
)


def national_totals(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by `track_national_totals`."""
    path = "published/live_national_daily.parquet"
    return workspace.table(path, _NATIONAL_TOTALS_SCHEMA, GRID_DAY_KEY, "report_date")


def track_national_totals(
    workspace: Workspace,
    staged_df: DataFrame,
    roster: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update completeness-checked national totals as states report, revise or retract values.

    Stores the latest value per state and date, and upserts only the affected (grid, date) totals.
    """
    path = "status/latest_energy.parquet"
    energy_table = workspace.table(
        path, _LATEST_ENERGY_SCHEMA, schemas.STAGING_KEY, "report_date"
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        matched_df = staging.newest_staged(batch_df).join(roster, "state_name")
        changes = energy_table.upsert(matched_df, ["stage_no"])
        totals = recompute_affected_totals(
            energy_table.read(changes.periods), changes.rows, roster
        )
        national_totals(workspace).upsert(totals)

    return start_stream(
        workspace, "national_totals", staged_df, process_batch, trigger_interval
    )


def recompute_affected_totals(
    energy_df: DataFrame, changed_df: DataFrame, roster: DataFrame
) -> DataFrame:
    """Recompute national totals for each (grid, date) in `changed_df`.

    Aggregating before the join on grid avoids sending all rows for a grid and date to one task.
    The broadcast size is bounded by the number of calendar dates.
    """
    changed_dates = F.broadcast(changed_df.select("report_date").distinct())
    totals = completeness.national_daily(
        energy_df.join(changed_dates, "report_date", "semi"), roster
    )
    return totals.join(changed_df.select(GRID_DAY_KEY).distinct(), GRID_DAY_KEY)


def feed_health(workspace: Workspace) -> KeyedTable:
    """Return the table maintained by `watch_runs`."""
    return workspace.table(
        "published/feed_health.parquet", _FEED_HEALTH_SCHEMA, ["feed"]
    )


def watch_runs(
    workspace: Workspace, runs: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update each feed's health and log each failed run once to `ALARM_LOG`.

    Health is updated incrementally from stored state. A late or duplicate run may split an earlier
    streak, so the full run history is also stored and used to recompute the affected feed.
    """
    health_table = feed_health(workspace)
    key = ["run_id", "target_date"]
    history_table = workspace.table(
        "status/seen_runs.parquet", schemas.LOAD_RUNS, key, "target_date"
    )

    def process_batch(batch_df: DataFrame, batch_run_id: str) -> None:
        health_table.recover()
        is_late = F.col("first_run_id") <= F.col("last_run_id")
        first_run_ids = batch_df.groupBy("feed").agg(
            F.min("run_id").alias("first_run_id")
        )
        changes, (stored_health, metrics) = run_concurrently(
            workspace.spark,
            lambda: history_table.upsert(batch_df.dropDuplicates(key)),
            lambda: materialize_observing(
                health_table.read().join(first_run_ids, "feed"), late=F.some(is_late)
            ),
        )
        pending_runs = changes.rows.select(*schemas.LOAD_RUNS.names)
        prior_health = stored_health.filter(~is_late)
        if metrics["late"]:
            late_feeds = stored_health.filter(is_late).select("feed")
            pending_runs = pending_runs.unionByName(
                lookup(history_table.read(), late_feeds, "feed", "semi")
            )
        evaluated_runs = materialize(
            run_health.zero_load_monitor(pending_runs, prior_health)
        )
        alarms = evaluated_runs.filter(F.col("status") == "fail")
        if metrics["late"]:
            logged_alarms = workspace.read_log(ALARM_LOG).filter(
                F.col("run") != batch_run_id
            )
            alarms = materialize(alarms.join(logged_alarms, "run_id", "anti"))
        workspace.log(ALARM_LOG, alarms, batch_run_id)
        health_table.upsert(run_health.feed_health(evaluated_runs, prior_health))

    return start_stream(workspace, "runs", runs, process_batch, trigger_interval)
