"""Queries that read and clean a snapshot's archived inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.operators import report_names, weather
from wattledger.sources.replay import (
    write_history_export,
    create_replay_workspace,
    replay_via_landing_folder,
)
from wattledger.sources.snapshot import SnapshotSource, Snapshot, open_snapshot


def scan_report_files(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """List the spreadsheets in the landing folder, with the date parsed from each file name."""
    files = replay_via_landing_folder(open_snapshot(spark, folder).report_files)
    return report_names.scan_report_files(files)


def missing_weather_requests(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the weather API requests needed to backfill each city over the fact date range."""
    snapshot = open_snapshot(spark, folder)
    return weather.missing_weather_requests(
        snapshot.cities, snapshot.states, snapshot.weather, snapshot.facts
    )


def read_weather_json(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Parse valid weather API responses into one row per response and day."""
    snapshot = open_snapshot(spark, folder)
    return weather.read_weather_json(
        weather.validate_responses(snapshot.responses, snapshot.cities)
    )
