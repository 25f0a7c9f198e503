"""Join helpers for skewed keys and lookup tables that grow with the data."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.cluster import materialize_observing, planned_bytes, get_parallelism

# Beyond this many of the most frequent keys, no key holds over 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_BYTES_PER_FIELD = 16
# Target size of the lookup table partition that each task holds in memory.
_TABLE_BYTES_PER_TASK = 32 * 1024**2


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join `rows` to a `table` with one row per key; `how` is inner, left, semi or anti.

    The table is broadcast if it fits the session's threshold. Otherwise hot keys are salted across
    all tasks and their lookup rows are replicated to match. Adaptive query execution (AQE) is not
    enough here, because its skew handling skips joins directly on top of an aggregation.

    Finding hot keys takes an extra pass over `rows`, so either materialize expensive inputs or set
    `frequency` to the `table` column that holds each key's row count. With `frequency`, the table
    is always measured: Spark's size estimates for it and for `rows` ignore row-multiplying steps.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not frequency and is_auto_broadcastable(table):
        return rows.join(table, keys, how)
    table, size_bytes = _measure_size(table)
    if size_bytes <= broadcast_limit(table.sparkSession):
        return rows.join(F.broadcast(table), keys, how)
    num_partitions = max(
        get_parallelism(rows.sparkSession),
        math.ceil(size_bytes / _TABLE_BYTES_PER_TASK),
    )
    frequency_source, weight = (
        (table, F.col(frequency)) if frequency else (rows, F.lit(1))
    )
    hot_keys = _find_hot_keys(frequency_source, keys, weight, num_partitions)
    if how in ("inner", "left"):
        return _salted_join(rows, table, keys, how, hot_keys, num_partitions)
    # Spark would push a semi or anti join below the salting, so filter a left join instead.
    lookup_keys = table.select(*keys, F.lit(True).alias("_found"))
    joined = _salted_join(rows, lookup_keys, keys, "left", hot_keys, num_partitions)
    return joined.filter(F.isnotnull("_found") == (how == "semi")).drop("_found")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: list[int],
    num_partitions: int,
) -> DataFrame:
    """Join using the target partition id as the salt, so that hot keys are spread evenly.

    A shuffle hash join avoids sorting either side or broadcasting one on a low size estimate.
    """
    key_hash = F.xxhash64(*keys)
    num_salts = F.when(key_hash.isin(hot_keys), num_partitions).otherwise(1)

    def repartition_by_salt(df: DataFrame, salt_offset: Column) -> DataFrame:
        partition_id = (
            F.pmod(key_hash, num_partitions).cast("int") + F.col("_salt")
        ) % num_partitions
        df = df.withColumn("_salt", salt_offset).withColumn("_salt", partition_id)
        return df.repartitionById(num_partitions, "_salt")

    # Salt by input partition id: unlike a random salt it is stable across retries, and unlike a
    # hash it can spread duplicate rows.
    rows = repartition_by_salt(rows, F.spark_partition_id() % num_salts)
    table = repartition_by_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return rows.join(table.hint("shuffle_hash"), [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    rows: DataFrame, keys: list[str], weight: Column, num_partitions: int
) -> list[int]:
    """Return the hashes of keys whose total weight exceeds half the average per partition."""
    weighted_keys = rows.select(F.xxhash64(*keys).alias("key"), weight.alias("weight"))
    totals = weighted_keys.rollup("key").agg(F.sum("weight").alias("total"))
    top_totals = dict(
        totals.orderBy(F.desc("total")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    avg_per_partition = top_totals.pop(None, 0) / num_partitions
    return [
        key
        for key, total in top_totals.items()
        if total > max(avg_per_partition / 2, 1)
    ]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Measure a table with a flat schema and hint a broadcast if it fits the session's threshold.

    AQE only learns a derived table's size after it has also shuffled the other side. Measuring
    first avoids shuffling the facts. A table that is too large gets a sort-merge join hint.
    """
    table, size_bytes = _measure_size(table)
    return table.hint(
        "broadcast" if size_bytes <= broadcast_limit(table.sparkSession) else "merge"
    )


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the broadcast size in bytes of a row of scalars and numeric arrays."""
    string_columns = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    array_columns = [name for name, dtype in table.dtypes if dtype.startswith("array")]
    field_count = sum(
        (F.zeroifnull(F.array_size(name)) for name in array_columns),
        F.lit(len(table.columns)),
    )
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_columns),
        field_count * _BYTES_PER_FIELD,
    )


def _measure_size(table: DataFrame) -> tuple[DataFrame, int]:
    table, metrics = materialize_observing(
        table, size=F.zeroifnull(F.sum(estimate_row_bytes(table)))
    )
    return table, metrics["size"]


def is_auto_broadcastable(table: DataFrame) -> bool:
    """Return whether Spark will broadcast the table automatically, based on its file sizes."""
    return planned_bytes(table) <= broadcast_limit(table.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
