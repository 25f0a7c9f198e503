"""Loads into a copy of a snapshot's warehouse, and related data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.jobs import audit, daily, warehouse
from wattledger.jobs import weather as weather_jobs
from wattledger.operators import quality, run_health, weather
from wattledger.operators.dimensions import with_state
from wattledger.schemas import MEASURES, STAGING_KEY, TEMPERATURES
from wattledger.sources.replay import (
    write_history_export,
    create_replay_workspace,
    replay_via_landing_folder,
)
from wattledger.sources.snapshot import SnapshotSource, open_snapshot


def build_state_dim(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Upsert the roster into the state dimension, keeping IDs stable."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    actions = warehouse.upsert_state_dim(workspace, snapshot.roster).select(
        "state_id", "action"
    )
    return workspace.states.read().join(actions, "state_id")


def build_date_dim(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Build the date dimension covering all stored and staged dates."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot, copy_warehouse=False)
    report_dates = snapshot.facts.select("report_date").union(
        snapshot.staged.select("report_date")
    )
    warehouse.upsert_date_dim(workspace, report_dates)
    return workspace.dates.read()


def load_warehouse(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Load the staged rows and return the full fact table with each row's upsert action."""
    snapshot = open_snapshot(spark, folder)
    facts = warehouse.load_staged(
        create_replay_workspace(snapshot), snapshot.staged, snapshot.roster
    ).table_with_actions()
    return cast_decimals_to_double(
        facts.select("report_date", "state_id", "grid_code", *MEASURES, "action")
    )


def load_weather(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Load weather responses and return the full weather table with each row's upsert action."""
    snapshot = open_snapshot(spark, folder)
    load_result = weather_jobs.load_weather(
        create_replay_workspace(snapshot), snapshot.responses, snapshot.cities
    )
    columns = ("report_date", "state_id", *TEMPERATURES, "action")
    return cast_decimals_to_double(load_result.table_with_actions().select(*columns))


def daily_update(
    spark: SparkSession, folder: SnapshotSource, target_date: date = date(2025, 4, 15)
) -> DataFrame:
    """Load each feed's report for `target_date`, distinguishing outages from pipeline failures."""
    snapshot = open_snapshot(spark, folder)
    return daily.run_daily_update(
        create_replay_workspace(snapshot),
        snapshot.report_files,
        snapshot.rules,
        snapshot.roster,
        target_date,
        snapshot.runs,
    )


def daily_update_catchup(
    spark: SparkSession,
    folder: SnapshotSource,
    first_date: date = date(2025, 4, 15),
    last_date: date = date(2025, 5, 15),
) -> DataFrame:
    """Backfill daily updates missed during downtime, carrying each feed's streak count forward."""
    snapshot = open_snapshot(spark, folder)
    inputs = snapshot.report_files, snapshot.rules, snapshot.roster
    return daily.catch_up(
        create_replay_workspace(snapshot), *inputs, first_date, last_date, snapshot.runs
    )


def zero_load_monitor(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Replay the run log to find feeds that kept running but loaded no rows."""
    return run_health.zero_load_monitor(open_snapshot(spark, folder).runs)


def verify_state_ids(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the weather cities whose state ID does not match the state dimension."""
    snapshot = open_snapshot(spark, folder)
    return weather.verify_state_ids(snapshot.cities, snapshot.states)


def check_constraints(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Count the warehouse and staged rows that violate each star schema constraint."""
    snapshot = open_snapshot(spark, folder)
    return quality.check_constraints(
        snapshot.states, snapshot.facts, snapshot.weather, snapshot.staged
    )


def audit_live_warehouse(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Load demand and then weather into the same warehouse, and audit the result."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    warehouse.load_staged(workspace, snapshot.staged, snapshot.roster)
    weather_jobs.load_weather(workspace, snapshot.responses, snapshot.cities)
    return audit.audit_warehouse(
        workspace, snapshot.staged, snapshot.cities, snapshot.rules
    )


def load_summary(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Summarize the rows, states and dates in both fact tables, per region and in total."""
    snapshot = open_snapshot(spark, folder)
    demand_summary = quality.load_summary(
        "fact_state_daily", snapshot.facts, snapshot.states
    )
    return demand_summary.union(
        quality.load_summary("fact_weather_daily", snapshot.weather, snapshot.states)
    )
