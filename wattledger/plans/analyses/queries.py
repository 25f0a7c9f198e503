"""Analytical queries over a snapshot's warehouse."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.jobs import publish
from wattledger.operators import completeness, growth, peaks, quality, shortages
from wattledger.sources.replay import create_replay_workspace
from wattledger.sources.snapshot import SnapshotSource, open_snapshot


def national_daily(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Create and return `v_national_daily`: daily national energy, null if too few states reported."""
    snapshot = open_snapshot(spark, folder)
    totals = completeness.national_daily(snapshot.facts, snapshot.states)
    return publish.create_view(publish.NATIONAL_VIEW, totals)


def national_trend(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return monthly national energy with year-over-year growth."""
    return cast_decimals_to_double(
        growth.national_trend(open_snapshot(spark, folder).facts)
    )


def gated_monthly_trend(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the monthly national trend using complete days only."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        growth.complete_day_monthly_trend(snapshot.facts, snapshot.states)
    )


def state_ranking(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each grid's top ten states by energy, with their national share."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(
        growth.state_ranking(snapshot.facts, snapshot.states)
    )


def growth_leaders(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's mean growth between successive full financial years."""
    snapshot = open_snapshot(spark, folder)
    return growth.growth_leaders(snapshot.facts, snapshot.states)


def growth_outlook(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's growth, rank and share in its grid, and demand doubling time in years."""
    snapshot = open_snapshot(spark, folder)
    return growth.growth_outlook(snapshot.facts, snapshot.states)


def rolling_peaks(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the rolling maximum peak over the state's last 30 reports for each fact row."""
    snapshot = open_snapshot(spark, folder)
    return peaks.rolling_peaks(snapshot.facts, snapshot.states)


def demand_spikes(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Find peaks with a z-score above 2 relative to the state's previous 90 reports."""
    snapshot = open_snapshot(spark, folder)
    return cast_decimals_to_double(peaks.demand_spikes(snapshot.facts, snapshot.states))


def weekend_effect(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Compare weekend and weekday peak demand in each region."""
    snapshot = open_snapshot(spark, folder)
    return peaks.weekend_effect(snapshot.facts, snapshot.states)


def seasonal_profile(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's mean peak in summer, monsoon and winter."""
    snapshot = open_snapshot(spark, folder)
    return peaks.seasonal_profile(snapshot.facts, snapshot.states)


def load_factor(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's ratio of average demand to average peak."""
    snapshot = open_snapshot(spark, folder)
    return peaks.load_factor(snapshot.facts, snapshot.states)


def shortage_hotspots(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Find state-quarter pairs with an energy shortage on at least 15% of their days."""
    snapshot = open_snapshot(spark, folder)
    return shortages.shortage_hotspots(snapshot.facts, snapshot.states)


def shortage_persistence(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Count each state's total and consecutive quarters as a shortage hotspot."""
    snapshot = open_snapshot(spark, folder)
    return shortages.shortage_persistence(snapshot.facts, snapshot.states)


def storage_candidates(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Shortlist each grid's states with sharp peaks and shortages for storage and demand response."""
    snapshot = open_snapshot(spark, folder)
    return shortages.storage_candidates(snapshot.facts, snapshot.states)


def approx_peak_shortfall(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Measure how much of the derived peak demand comes from reported shortage."""
    return quality.approx_peak_shortfall(open_snapshot(spark, folder).facts)


def coverage_audit(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Audit each state for missing report days."""
    snapshot = open_snapshot(spark, folder)
    return completeness.coverage_audit(snapshot.facts, snapshot.states)


def reporting_distribution(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each grid's distribution of days by number of reporting states."""
    snapshot = open_snapshot(spark, folder)
    return completeness.reporting_distribution(snapshot.facts, snapshot.states)


def gap_day_survivors(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Find the states that still report on their grid's incomplete days."""
    snapshot = open_snapshot(spark, folder)
    return completeness.find_states_reporting_on_gap_days(
        snapshot.facts, snapshot.states
    )


def missing_data_breakdown(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Summarize each state's missing, null, completeness-filtered and usable days and longest gap."""
    snapshot = open_snapshot(spark, folder)
    return completeness.missing_data_breakdown(snapshot.facts, snapshot.states)


def publish_analyses(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Publish the ten standard analyses and the two views, and return their row counts."""
    return publish.publish_analyses(
        create_replay_workspace(open_snapshot(spark, folder))
    )
