"""Dashboard queries over a snapshot's warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.jobs import publish
from wattledger.operators import dashboard, measures
from wattledger.sources.replay import create_replay_workspace
from wattledger.sources.snapshot import SnapshotSource, open_snapshot


def dashboard_daily(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Create and return `v_dashboard_daily`: the star schema denormalized into a wide daily table."""
    snapshot = open_snapshot(spark, folder)
    daily = dashboard.dashboard_daily(snapshot.facts, snapshot.states, snapshot.weather)
    return publish.create_view(publish.DASHBOARD_VIEW, daily)


def dashboard_refresh(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Publish all six measures for every grid, region and state in each financial year."""
    return publish.refresh_dashboard(
        create_replay_workspace(open_snapshot(spark, folder))
    )


def publish_slicer_cube(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Publish a cube of all six measures by region, territory, financial year and season."""
    return publish.publish_slicer_cube(
        create_replay_workspace(open_snapshot(spark, folder))
    )


def sliced_dashboard_cards(
    spark: SparkSession,
    folder: SnapshotSource,
    first_date: date = date(2024, 6, 10),
    last_date: date = date(2025, 2, 28),
) -> DataFrame:
    """Return each grid's KPIs, filtered to union territories and a date range."""
    snapshot = open_snapshot(spark, folder)
    is_territory = F.col("is_ut")
    cards = dashboard.build_dashboard_cards(
        snapshot.facts, snapshot.states, first_date, last_date, is_territory
    )
    return cast_decimals_to_double(cards).select(
        "grid_code",
        "total_energy_met_mu",
        "prior_year_mu",
        "energy_yoy",
        "shortage_rate",
        "peak_demand_max_mw",
    )


def total_energy_met(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return total energy supplied on complete days, by region and month."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        measures.total_energy_met(snapshot.facts, snapshot.states)
    )


def peak_demand_max(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the maximum daily peak demand of any state, by region and financial year."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        measures.peak_demand_max(snapshot.facts, snapshot.states)
    )


def energy_yoy(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Compare each state's monthly energy with the same days a year earlier."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(measures.energy_yoy(snapshot.facts, snapshot.states))


def shortage_rate(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the unmet share of energy demand, by state and financial year."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        measures.shortage_rate(snapshot.facts, snapshot.states)
    )


def peak_to_avg_ratio(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the ratio of maximum peak to average demand, by state and season."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        measures.peak_to_avg_ratio(snapshot.facts, snapshot.states)
    )


def rolling_avg_30d(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the 30-day rolling average of national energy, ignoring incomplete days."""
    snapshot = open_snapshot(spark, folder)
    return measures.rolling_avg_30d(snapshot.facts, snapshot.states)


def map_display_name(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's energy, labeled with the name of its map shape."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        measures.map_display_name(snapshot.facts, snapshot.states, snapshot.rules)
    )
