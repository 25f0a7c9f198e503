"""Feed health monitoring: distinguish silent zero-row loads from source outages.

A feed's `zero_streak` counts its empty runs since the last run that loaded rows. Outages and errors
leave it unchanged. The first empty run in a streak is a warning; subsequent empty runs fail.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.operators.ordering import (
    RANGE_PARTITION_COLUMN,
    assign_range_partitions,
)

ZERO_STREAK_THRESHOLD = 2
DOWNLOAD_FAILED = "failed"


def outcome(is_outage: Column) -> Column:
    """Classify a run as outage, error, empty or ok from `is_outage` and `rows_loaded`."""
    return (
        F.when(is_outage, "outage")
        .when(F.col("rows_loaded").isNull(), "error")
        .when(F.col("rows_loaded") == 0, "empty")
        .otherwise("ok")
        .alias("outcome")
    )


def _has_outcome(expected: str) -> Column:
    return F.col("outcome") == expected


def _count_since_reset(
    df: DataFrame, window: WindowSpec, is_reset: Column, increment: Column
) -> DataFrame:
    """Add a running `_count` and `_was_reset` flag. A row's reset applies before its increment."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("_total")
    total_at_reset = F.col("_at_reset")
    return (
        df.withColumn("_total", F.sum(increment).over(cumulative_window))
        .withColumn(
            "_at_reset",
            F.max(F.when(is_reset, total - increment)).over(cumulative_window),
        )
        .withColumns(
            {
                "_count": total - F.zeroifnull(total_at_reset),
                "_was_reset": total_at_reset.isNotNull(),
            }
        )
        .drop("_total", "_at_reset")
    )


def _count_empty_runs(runs: DataFrame, window: WindowSpec) -> DataFrame:
    return _count_since_reset(
        runs, window, _has_outcome("ok"), _has_outcome("empty").cast("int")
    )


def classify_runs(runs: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `zero_streak`, `status` and `exit_code` to runs with an `outcome`.

    The `carried_streak` column holds the streak before the first run of each `window` partition.
    """
    carried_streak = F.when(~F.col("_was_reset"), F.col("carried_streak"))
    status = (
        F.when(~_has_outcome("empty"), F.col("outcome"))
        .when(F.col("zero_streak") < ZERO_STREAK_THRESHOLD, "warn")
        .otherwise("fail")
    )
    return (
        _count_empty_runs(runs, window)
        .withColumn("zero_streak", F.col("_count") + F.zeroifnull(carried_streak))
        .withColumn("status", status)
        .withColumn("exit_code", F.col("status").isin("error", "fail").cast("int"))
        .drop("_count", "_was_reset")
    )


def zero_load_monitor(
    runs: DataFrame, previous_health: DataFrame | None = None
) -> DataFrame:
    """Replay a run log and return each distinct run's status and resulting streak.

    `previous_health` supplies each feed's initial `zero_streak`. To handle long logs, streaks are
    counted within range partitions and then carried forward across partition boundaries.
    """
    outcomes = runs.select(
        "run_id", "feed", outcome(F.col("download_status") == DOWNLOAD_FAILED)
    )
    partitioned_runs = assign_range_partitions(
        outcomes.distinct(), ["feed"], ["run_id"]
    )
    partition_window = Window.partitionBy("feed", RANGE_PARTITION_COLUMN).orderBy(
        "run_id"
    )
    feed_window = Window.partitionBy("feed").orderBy(
        F.asc_nulls_first(RANGE_PARTITION_COLUMN)
    )
    partition_summaries = (
        _count_empty_runs(partitioned_runs, partition_window)
        .groupBy("feed", RANGE_PARTITION_COLUMN)
        .agg(
            F.bool_or("_was_reset").alias("resets"),
            F.max_by("_count", "run_id").alias("adds"),
        )
    )
    if previous_health is not None:
        initial_streaks = previous_health.select(
            "feed", F.col("zero_streak").alias("adds")
        )
        partition_summaries = partition_summaries.unionByName(
            initial_streaks, allowMissingColumns=True
        )
    carried_streaks = _count_since_reset(
        partition_summaries, feed_window, F.col("resets"), F.col("adds")
    ).select(
        "feed",
        RANGE_PARTITION_COLUMN,
        F.lag("_count").over(feed_window).alias("carried_streak"),
    )
    return classify_runs(
        partitioned_runs.join(carried_streaks, ["feed", RANGE_PARTITION_COLUMN]),
        partition_window,
    ).select("run_id", "feed", "status", "zero_streak", "exit_code")


def feed_health(
    classified_runs: DataFrame, previous_health: DataFrame | None = None
) -> DataFrame:
    """Aggregate `zero_load_monitor` output per feed, merging in `previous_health` if given."""
    partial_metrics = classified_runs.select(
        "feed",
        F.lit(1).alias("run_count"),
        (F.col("status") == "outage").cast("int").alias("outage_count"),
        (F.col("status") == "fail").cast("int").alias("fail_count"),
        "zero_streak",
        F.col("zero_streak").alias("longest_zero_streak"),
        F.col("status").alias("last_status"),
        F.col("run_id").alias("last_run_id"),
    )
    if previous_health is not None:
        partial_metrics = partial_metrics.union(
            previous_health.select(*partial_metrics.columns)
        )
    return partial_metrics.groupBy("feed").agg(
        *(
            F.sum(name).alias(name)
            for name in ("run_count", "outage_count", "fail_count")
        ),
        F.max_by("zero_streak", "last_run_id").alias("zero_streak"),
        F.max("longest_zero_streak").alias("longest_zero_streak"),
        F.max_by("last_status", "last_run_id").alias("last_status"),
        F.max("last_run_id").alias("last_run_id"),
    )
