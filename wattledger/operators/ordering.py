"""Order-dependent operators that stay parallel when group sizes are skewed.

A window partitioned by grid or feed would process an entire group in one task. These operators
range-partition the group instead: each partition is windowed independently, and only one summary
row per partition is combined across the group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.cluster import materialize
from wattledger.operators.joins import lookup

RANGE_PARTITION_COLUMN = "_slice"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group. Spark pushes the limit below the shuffle."""
    # A leading hash lets the sort resolve most comparisons without comparing the keys.
    row_number = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= limit)
        .drop("_place")
    )


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the entire last row by `order_by`, including its nulls."""
    return top_n_per_group(df, keys, [F.desc(name) for name in order_by], 1)


def assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows evenly and add the ordered partition id as `RANGE_PARTITION_COLUMN`.

    Range boundaries are sampled, so the result is materialized to give every consumer the same ids.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(
        partitioned.withColumn(RANGE_PARTITION_COLUMN, F.spark_partition_id())
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the `group_size`.

    `order_by` must not produce ties. If `keys` is empty, all rows form one group.
    """
    weighted = df.withColumn("_one", F.lit(1))
    return _with_running_total(weighted, keys or ["_one"], order_by, "_one").drop(
        "_one"
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], value_column: str, descending: bool = False
) -> DataFrame:
    """Add `rank` by a non-null `value_column`. Ties share a rank and leave a gap after it."""
    df = materialize(df)
    tie_counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("ties"))
    ranks = rank_tie_groups(tie_counts, keys, value_column, descending).select(
        *keys, value_column, "rank"
    )
    return lookup(df, ranks, [*keys, value_column])


def rank_tie_groups(
    tie_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    descending: bool = False,
) -> DataFrame:
    """Add `rank` and `group_size` to aggregated rows whose `ties` column counts equal values."""
    sort_order = F.desc(value_column) if descending else F.asc(value_column)
    return (
        _with_running_total(tie_counts, keys, [sort_order], "ties")
        .withColumn("rank", F.col("position") - F.col("ties") + 1)
        .drop("position")
    )


def _with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight_column: str,
) -> DataFrame:
    """Add the running total of `weight_column` as `position` and the group total as `group_size`."""
    partitioned = assign_range_partitions(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, RANGE_PARTITION_COLUMN)
        .agg(F.sum(weight_column).alias("_size"))
        .select(
            *keys,
            RANGE_PARTITION_COLUMN,
            (
                F.sum("_size").over(group_window.orderBy(RANGE_PARTITION_COLUMN))
                - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, RANGE_PARTITION_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, [*keys, RANGE_PARTITION_COLUMN])
        .withColumn(
            "position", F.col("_offset") + F.sum(weight_column).over(running_window)
        )
        .drop(RANGE_PARTITION_COLUMN, "_offset")
    )
