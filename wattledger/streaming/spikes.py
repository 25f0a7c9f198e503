"""Streaming demand spike detection that handles late-arriving reports.

A report of any age changes the baseline of subsequent reports, so the full peak history is stored
in a date-partitioned table. A much smaller index table tracks the dates each state has reported.
Each batch uses that index to determine which partitions its changes can affect.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.cluster import run_concurrently, materialize_observing
from wattledger.functions import day_sets
from wattledger.operators.dimensions import with_state
from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.peaks import (
    BASELINE_WINDOW_REPORTS,
    detect_spikes,
    rolling_max,
)
from wattledger.schemas import DATE, DOUBLE, FACT_KEY, FLAG, LONG, QUANTITY, schema
from wattledger.sources.tables import KeyedTable
from wattledger.sources.workspace import Workspace
from wattledger.streaming.runner import start_stream

_PEAKS_SCHEMA = schema(state_id=LONG, report_date=DATE, peak_demand_mw=QUANTITY)
_REPORTED_DAYS_SCHEMA = schema(state_id=LONG, block=DATE, days=LONG)
_STATE_BLOCK_KEY = ["state_id", "block"]

# A spike retracted by a late report is soft-deleted: the row stays, with `is_spike` no longer true.
_SPIKES_SCHEMA = schema(
    state_id=LONG,
    report_date=DATE,
    peak_demand_mw=DOUBLE,
    threshold_mw=DOUBLE,
    is_30_report_high=FLAG,
    is_spike=FLAG,
)


def _get_spikes_table(workspace: Workspace) -> KeyedTable:
    return workspace.table(
        "published/live_spikes.parquet", _SPIKES_SCHEMA, FACT_KEY, "report_date"
    )


def live_spikes(workspace: Workspace) -> DataFrame:
    """Return the active spikes as of the latest batch."""
    spikes = _get_spikes_table(workspace).read().filter("is_spike")
    return with_state(spikes, workspace.states.read()).select(
        "state_name",
        "report_date",
        "peak_demand_mw",
        "threshold_mw",
        "is_30_report_high",
    )


def track_spikes(
    workspace: Workspace, facts: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Detect spikes in incoming facts and re-evaluate later dates whose baseline they change.

    A fact in a later batch overwrites an earlier one with the same key.
    """
    spikes_table = _get_spikes_table(workspace)
    peaks_table = workspace.table(
        "status/seen_peaks.parquet", _PEAKS_SCHEMA, FACT_KEY, "report_date"
    )
    index_table = workspace.table(
        "status/peak_days.parquet", _REPORTED_DAYS_SCHEMA, _STATE_BLOCK_KEY, "block"
    )

    def process_batch(batch_df: DataFrame, run_id: str) -> None:
        # A state's consecutive days compress much better than rows partitioned by the full key.
        by_state = batch_df.select(*_PEAKS_SCHEMA.names).repartition("state_id")
        incoming_peaks = by_state.groupBy(*FACT_KEY).agg(
            F.max("peak_demand_mw").alias("peak_demand_mw")
        )
        required_blocks = _find_blocks_to_read(index_table.read(), batch_df)
        _, (blocks, metrics) = run_concurrently(
            workspace.spark,
            lambda: peaks_table.upsert(incoming_peaks),
            lambda: materialize_observing(
                required_blocks, starts=F.collect_set("block")
            ),
        )
        offsets = [timedelta(days) for days in range(day_sets.BLOCK_DAYS)]
        periods = {
            peaks_table.period_of(start + offset)
            for start in metrics["starts"]
            for offset in offsets
        }
        block_peaks = _select_block_peaks(
            peaks_table.read(periods), blocks, spikes_table.read(periods)
        )
        run_concurrently(
            workspace.spark,
            lambda: index_table.upsert(blocks.filter("is_changed")),
            lambda: spikes_table.upsert(_compute_spike_updates(block_peaks)),
        )

    return start_stream(workspace, "spikes", facts, process_batch, trigger_interval)


def _block_start_date() -> Column:
    """Return the start date of the block containing `report_date`."""
    block_index = day_sets.block(F.unix_date("report_date"))
    return F.date_from_unix_date(block_index * day_sets.BLOCK_DAYS).alias("block")


def _find_blocks_to_read(reported_days: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the blocks needed to process a batch, with their updated `days` bitmasks.

    A block `is_affected` if it `is_changed` or falls within one baseline window after a changed
    block. The result includes affected blocks and those within one baseline window before them.
    """
    incoming_days = batch_df.select(
        "state_id",
        _block_start_date(),
        day_sets.day_bitmask(F.unix_date("report_date")),
    )
    asc_window = Window.partitionBy("state_id").orderBy("block")
    desc_window = Window.partitionBy("state_id").orderBy(F.desc("block"))
    running_count = F.col("through")
    prior_count = F.col("through") - F.bit_count("days")
    reports_since_change = prior_count - F.max(
        F.when(F.col("is_changed"), running_count)
    ).over(asc_window)
    reports_until_affected = (
        F.min(F.when(F.col("is_affected"), prior_count)).over(desc_window)
        - running_count
    )
    return (
        reported_days.withColumn("is_changed", F.lit(False))
        .union(incoming_days.withColumn("is_changed", F.lit(True)))
        .groupBy(_STATE_BLOCK_KEY)
        .agg(
            F.bit_or("days").alias("days"), F.bool_or("is_changed").alias("is_changed")
        )
        .withColumn("through", F.sum(F.bit_count("days")).over(asc_window))
        .withColumn("is_affected", reports_since_change < BASELINE_WINDOW_REPORTS)
        .withColumn("is_needed", reports_until_affected < BASELINE_WINDOW_REPORTS)
        .filter("is_needed")
    )


def _select_block_peaks(
    peaks: DataFrame, blocks: DataFrame, stored_spikes: DataFrame
) -> DataFrame:
    """Return the peaks in `blocks`, flagged with `is_affected` and `is_listed` (already a spike).

    Blocks and spikes are aggregated to one row per state, bounded in size by the number of calendar
    dates. Peaks are then shuffled once, by state, for both this join and the downstream windows.
    """
    active_spike_keys = stored_spikes.filter("is_spike").select(*FACT_KEY)
    state_lookup = (
        blocks.select(*_STATE_BLOCK_KEY, "is_affected")
        .unionByName(active_spike_keys, allowMissingColumns=True)
        .groupBy("state_id")
        .agg(
            F.collect_list("block").alias("needed"),
            F.collect_list(F.when(F.col("is_affected"), F.col("block"))).alias(
                "affected"
            ),
            F.collect_list("report_date").alias("listed"),
        )
    )
    return (
        peaks.join(broadcast_if_small(state_lookup), "state_id")
        .filter(F.array_contains("needed", _block_start_date()))
        .select(
            *peaks.columns,
            F.array_contains("affected", _block_start_date()).alias("is_affected"),
            F.array_contains("listed", F.col("report_date")).alias("is_listed"),
        )
    )


def _compute_spike_updates(block_peaks: DataFrame) -> DataFrame:
    """Return detected spikes and retractions of stored spikes within the affected blocks."""
    return (
        detect_spikes(block_peaks.withColumn("recent_high", rolling_max()))
        .withColumn(
            "is_30_report_high", F.col("peak_demand_mw") >= F.col("recent_high")
        )
        .filter("is_affected")
        .filter(F.col("is_spike") | F.col("is_listed"))
    )
