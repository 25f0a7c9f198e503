"""Replay a snapshot's archived input through each streaming query and read back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.operators.dimensions import with_state
from wattledger.schemas import MEASURES, TEMPERATURES
from wattledger.sources.replay import create_replay_workspace, replay_via_stream
from wattledger.sources.snapshot import SnapshotSource, open_snapshot
from wattledger.streaming import loads, monitors, spikes


def stream_report_load(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Load report files incrementally and return the fact rows written."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    replay_via_stream(
        snapshot.report_files,
        "landed_at",
        lambda files: loads.incremental_load(
            workspace, files, snapshot.rules, snapshot.roster
        ),
    )
    loaded_facts = with_state(
        workspace.facts.read().filter(F.isnotnull("path")), workspace.states.read()
    )
    return cast_decimals_to_double(
        loaded_facts.select("report_date", "state_name", "path", *MEASURES)
    )


def stream_apply_corrections(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Apply staged rows as they arrive, however late, and return the full fact table."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    replay_via_stream(
        snapshot.staged,
        "staged_at",
        lambda staged: loads.apply_corrections(workspace, staged),
    )
    facts = workspace.facts.read()
    return cast_decimals_to_double(
        facts.select("report_date", "state_id", "stage_no", *MEASURES)
    )


def stream_weather_load(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Load weather responses incrementally and return the temperature rows written."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    replay_via_stream(
        snapshot.responses,
        "fetched_at",
        lambda responses: loads.load_weather_responses(
            workspace, responses, snapshot.cities
        ),
    )
    loaded_weather = workspace.weather.read().filter(F.isnotnull("response_id"))
    return cast_decimals_to_double(
        loaded_weather.select("report_date", "state_id", "response_id", *TEMPERATURES)
    )


def stream_national_daily(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Maintain completeness-checked national totals as states report and revise their figures."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    replay_via_stream(
        snapshot.staged,
        "staged_at",
        lambda staged: monitors.track_national_totals(
            workspace, staged, snapshot.roster
        ),
    )
    return monitors.national_totals(workspace).read()


def stream_zero_load_monitor(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Monitor the run log and return each feed's final health status."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    replay_via_stream(
        snapshot.runs, "run_at", lambda runs: monitors.watch_runs(workspace, runs)
    )
    return monitors.feed_health(workspace).read().drop("last_run_id")


def stream_demand_spikes(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Track demand spikes, re-evaluating affected days when a late report arrives."""
    snapshot = open_snapshot(spark, folder)
    workspace = create_replay_workspace(snapshot)
    peaks = snapshot.facts.select(
        "state_id", "report_date", "peak_demand_mw", "loaded_at"
    )
    replay_via_stream(
        peaks, "loaded_at", lambda facts: spikes.track_spikes(workspace, facts)
    )
    return spikes.live_spikes(workspace)
