"""Tables with a primary key, stored as date-partitioned Parquet or CSV."""

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger import schemas
from wattledger.cluster import (
    default_setting,
    materialize_observing,
    planned_bytes,
    get_parallelism,
)
from wattledger.operators.joins import broadcast_limit, estimate_row_bytes
from wattledger.session import DEFAULT_SPARK_CONFIG
from wattledger.sources import csv_files, folders

PARTITION_GRAINS = ("day", "month")

# Tables without a date column use this single partition, so they also change only on commit.
_DEFAULT_PARTITION_DATE = date(1970, 1, 1)
_PARTITION_COLUMN = "period"
_SPARK_STAGING_PREFIX = ".spark-staging-"
_BUCKETS_PER_TASK = 2
# Maximum rows that a single task sorts and writes, regardless of table size.
_ROWS_PER_TASK = 1_000_000
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def _date_literal(day: date) -> Column:
    """Build a date literal. Unlike `F.lit`, this accepts mistyped years before 1000."""
    return F.expr(f"DATE '{day}'")


@dataclass(frozen=True)
class UpsertBatch:
    """Materialized rows to upsert, with their count, partitions and estimated key size."""

    rows: DataFrame
    count: int
    periods: tuple[date, ...]
    key_bytes: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """A file-based table partitioned by day or month. Concurrent writers are not supported.

    With a `base`, the table is copy-on-write: each partition is read from the base until it is
    first modified. If the schema has a `revised` column, upserts use it to flag rows that replaced
    an existing row.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    date_column: str | None = None
    grain: str = "month"
    file_format: str = "parquet"
    base: DataFrame | None = None

    def __post_init__(self):
        if self.grain not in PARTITION_GRAINS:
            raise ValueError(
                f"grain must be one of {PARTITION_GRAINS}, not {self.grain!r}"
            )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        folders.create(self.spark, self.path)

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to partitions starting on the given dates."""
        return self._read(periods).drop(self._partition)

    def read_since(self, since: date | None) -> DataFrame:
        """Read rows dated on or after `since` (all rows if None), pruning earlier partitions."""
        if since is None:
            return self.read()
        df = self._read(None, earliest=self.period_of(since)).drop(self._partition)
        return df.filter(F.col(self.date_column) >= _date_literal(since))

    def period_of(self, day: date) -> date:
        """Return the start date of the partition containing `day`."""
        return day if self.grain == "day" else day.replace(day=1)

    def recover(self) -> None:
        """Restore partitions left in staging by an interrupted commit. Call before writing."""
        for period, parent_dir in self._locations().items():
            if parent_dir != self.path:
                name = f"{self._partition}={period}"
                folders.move(self.spark, f"{parent_dir}/{name}", f"{self.path}/{name}")

    def replace(self, rows: DataFrame) -> UpsertBatch:
        """Materialize `rows`, then overwrite the entire table with them."""
        batch = self.prepare(rows)
        key_bytes = self._key_bytes_by_period(batch)
        row_counts = self._rows_by_period(batch, ())
        self._write(self._place(batch.rows, key_bytes, row_counts), "static")
        return batch

    def upsert(
        self, rows: DataFrame, version_columns: Sequence[str] = ()
    ) -> UpsertBatch:
        """Insert or replace whole rows. Input keys must be unique; nulls overwrite existing values.

        If `version_columns` is given, existing rows with a higher version are kept.
        """
        batch = self.prepare(rows)
        self.apply(batch, version_columns)
        return batch

    def prepare(self, rows: DataFrame) -> UpsertBatch:
        """Materialize and validate `rows` without modifying the table (first phase of `upsert`)."""
        rows = self._conform(rows)
        rows, metrics = materialize_observing(
            rows,
            count=F.count("*"),
            periods=F.collect_set(self._partition),
            key_bytes=F.zeroifnull(F.sum(estimate_row_bytes(rows.select(*self.key)))),
            keyless=F.count_if(
                F.array_contains(F.array(*map(F.isnull, self.key)), True)
            ),
        )
        if metrics["keyless"]:
            raise ValueError(
                f"{metrics['keyless']} rows for {self.path} have a null in {self.key}"
            )
        return UpsertBatch(
            rows, metrics["count"], tuple(metrics["periods"]), metrics["key_bytes"]
        )

    def apply(self, batch: UpsertBatch, version_columns: Sequence[str] = ()) -> None:
        """Rewrite the partitions affected by `batch` (second phase of `upsert`)."""
        if batch.count:
            self.recover()
            self._write(self.merge(batch, version_columns), "dynamic")

    def merge(
        self, batch: UpsertBatch, version_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the contents of the affected partitions after merging in `batch`.

        Changed keys are broadcast for as many partitions as fit the broadcast limit, so unchanged
        rows in those partitions avoid a shuffle. Only rows with changed keys, and partitions that
        exceed the broadcast or open file limit, are shuffled.
        """
        key_bytes = self._key_bytes_by_period(batch)
        existing_periods = (
            key_bytes.keys()
            if self.base is not None
            else key_bytes.keys() & self._locations().keys()
        )
        candidates = self._within_open_files(
            sorted(existing_periods, key=key_bytes.get)
        )
        cumulative_bytes = accumulate(map(key_bytes.get, candidates))
        limit = broadcast_limit(self.spark)
        broadcast_periods = {
            period
            for period, total in zip(candidates, cumulative_bytes)
            if total <= limit
        }
        row_counts = self._rows_by_period(batch, existing_periods - broadcast_periods)
        if not broadcast_periods:
            return self._newest(
                self._read(existing_periods),
                batch.rows,
                key_bytes,
                row_counts,
                version_columns,
            )
        key = list(self.key)
        existing_df = self._read(broadcast_periods)
        changed_keys = F.broadcast(
            batch.rows.filter(self._lies_in(broadcast_periods)).select(key)
        )
        target_df = existing_df.join(changed_keys, key, "semi")
        if not version_columns:
            # Matched rows are always overwritten and only serve to distinguish updates from inserts.
            target_df = target_df.select(*key, self._partition).filter(
                F.lit("revised" in existing_df.columns)
            )
        if shuffle_periods := existing_periods - broadcast_periods:
            target_df = self._read(shuffle_periods).unionByName(
                target_df, allowMissingColumns=True
            )
        merged_df = self._newest(
            target_df, batch.rows, key_bytes, row_counts, version_columns
        )
        return existing_df.join(changed_keys, key, "anti").unionByName(merged_df)

    def _within_open_files(self, periods: list[date]) -> list[date]:
        """Return the already stored `periods`, plus as many others as the open file limit allows.

        A single input split of the base may contain every date, and a task that reaches the limit
        falls back to sorting the rest of its split.
        """
        max_writers = int(
            self.spark.conf.get(
                _MAX_FILE_WRITERS_KEY, DEFAULT_SPARK_CONFIG[_MAX_FILE_WRITERS_KEY]
            )
        )
        locations = self._locations()
        base_periods = [period for period in periods if period not in locations]
        excess_periods = set(base_periods[max(max_writers - 1, 0) :])
        return [period for period in periods if period not in excess_periods]

    def _newest(
        self,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        key_bytes: dict[date, int],
        row_counts: dict[date, int],
        version_columns: Sequence[str],
    ) -> DataFrame:
        is_new = F.col("_is_new")
        newest_first = Window.partitionBy(
            self._partition, *self.key, "_bucket"
        ).orderBy(*map(F.desc, version_columns), is_new.desc())
        merged_df = (
            existing_df.withColumn("_is_new", F.lit(False))
            .unionByName(
                incoming_df.withColumn("_is_new", F.lit(True)), allowMissingColumns=True
            )
            .transform(self._place, key_bytes, row_counts)
            .select(
                "*",
                F.lag(is_new).over(newest_first).isNull().alias("_wins"),
                F.lead(is_new).over(newest_first).isNotNull().alias("_replaces"),
            )
            .filter("_wins")
        )
        if "revised" in self.schema.names:
            revised = F.when(is_new, F.col("_replaces")).otherwise(F.col("revised"))
            merged_df = merged_df.withColumn("revised", revised)
        return merged_df.selectExpr(*self.schema.names, self._partition)

    def _key_bytes_by_period(self, batch: UpsertBatch) -> dict[date, int]:
        """Estimate key bytes per partition, assuming an even split if it cannot affect the plan."""
        if len(batch.periods) < 2 or batch.key_bytes <= broadcast_limit(self.spark):
            return {
                period: batch.key_bytes // len(batch.periods)
                for period in batch.periods
            }
        size = F.sum(estimate_row_bytes(batch.rows.select(*self.key)))
        return dict(batch.rows.groupBy(self._partition).agg(size).collect())

    def _rows_by_period(
        self, batch: UpsertBatch, shuffle_periods: Collection[date]
    ) -> dict[date, int]:
        """Count the incoming rows plus the existing rows in `shuffle_periods`, by partition.

        Skips the count if all rows fit in one task, even assuming one byte per existing row.
        """
        existing_dfs = [self._read(shuffle_periods)] if shuffle_periods else []
        if batch.count + sum(map(planned_bytes, existing_dfs)) <= _ROWS_PER_TASK:
            return {}
        period_dfs = [df.select(self._partition) for df in (batch.rows, *existing_dfs)]
        return dict(
            reduce(DataFrame.union, period_dfs)
            .groupBy(self._partition)
            .count()
            .collect()
        )

    def _place(
        self, rows: DataFrame, key_bytes: dict[date, int], row_counts: dict[date, int]
    ) -> DataFrame:
        """Repartition rows for writing, bucketing each partition by key to use all tasks.

        Changes are skewed toward the latest periods, so those get more buckets.
        """
        if sum(row_counts.values()) > _ROWS_PER_TASK:
            return self._place_counted(rows, row_counts)
        num_tasks = get_parallelism(self.spark)
        num_periods = max(len(key_bytes), 1)
        total_bytes = sum(key_bytes.values())
        num_buckets = F.lit(math.ceil(_BUCKETS_PER_TASK * num_tasks / num_periods))
        if skewed_periods := [
            _date_literal(p)
            for p, size in key_bytes.items()
            if size * num_periods > 2 * total_bytes
        ]:
            max_buckets = math.ceil(
                _BUCKETS_PER_TASK * num_tasks * max(key_bytes.values()) / total_bytes
            )
            num_buckets = F.when(
                F.col(self._partition).isin(*skewed_periods), max_buckets
            ).otherwise(num_buckets)
        rows = rows.withColumn("_bucket", self._bucket(num_buckets))
        if num_periods >= num_tasks:
            return rows.repartition(num_tasks, self._partition, "_bucket")
        # Omit the partition count so Spark can coalesce a small table's buckets into a few files.
        return rows.repartition(self._partition, "_bucket")

    def _place_counted(self, rows: DataFrame, row_counts: dict[date, int]) -> DataFrame:
        """Repartition rows, giving each period dedicated tasks in proportion to its row count."""
        rows_per_task = min(
            _ROWS_PER_TASK, sum(row_counts.values()) / get_parallelism(self.spark)
        )
        bucket_counts = [
            math.ceil(count / rows_per_task) for count in row_counts.values()
        ]

        def lookup_by_period(values: Iterable[int]) -> Column:
            entries = ", ".join(
                f"DATE '{period}', {n}" for period, n in zip(row_counts, values)
            )
            return F.expr(f"map({entries})")[F.col(self._partition)]

        task_id = lookup_by_period(accumulate(bucket_counts, initial=0)) + self._bucket(
            lookup_by_period(bucket_counts)
        )
        return rows.withColumn("_bucket", task_id.cast("int")).repartitionById(
            sum(bucket_counts), "_bucket"
        )

    def _bucket(self, num_buckets: Column) -> Column:
        hash_columns = [name for name in self.key if name != self.date_column]
        return F.pmod(F.xxhash64(*hash_columns), num_buckets)

    @property
    def _partition(self) -> str:
        return (
            f"{_PARTITION_COLUMN}_{self.grain}"
            if self.date_column
            else _PARTITION_COLUMN
        )

    def _period(self) -> Column:
        if self.date_column is None:
            return F.lit(_DEFAULT_PARTITION_DATE)
        day = F.col(self.date_column)
        return day if self.grain == "day" else F.trunc(day, "month")

    def _lies_in(self, periods: Collection[date]) -> Column:
        """Build a date column filter for `periods`, allowing Parquet predicate pushdown on the base."""
        if self.date_column is None or self.grain == "day":
            return self._period().isin(*map(_date_literal, periods))
        month_ranges = []
        for month in sorted(periods):
            is_consecutive = month_ranges and month - month_ranges[-1][1] <= timedelta(
                31
            )
            month_ranges.append(
                (month_ranges.pop()[0] if is_consecutive else month, month)
            )
        predicate = F.lit(False)
        for first, last in month_ranges:
            predicate |= F.col(self.date_column).between(
                _date_literal(first), F.last_day(_date_literal(last))
            )
        return predicate

    def _locations(self) -> dict[date, str]:
        """Map each stored partition to its parent directory.

        Spark commits by deleting a partition and then moving its replacement in from a staging
        directory. If the writer crashed between those steps, only the staged copy remains.
        """
        names = folders.list_child_names(self.spark, self.path)
        staging_dirs = [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_SPARK_STAGING_PREFIX)
        ]
        locations = {}
        for staging_dir in sorted(
            staging_dirs,
            key=lambda path: folders.get_modification_time(self.spark, path),
        ):
            if "_SUCCESS" in (
                staged_names := folders.list_child_names(self.spark, staging_dir)
            ):
                locations |= dict.fromkeys(
                    self._periods_among(staged_names), staging_dir
                )
        return locations | dict.fromkeys(self._periods_among(names), self.path)

    def _periods_among(self, names: list[str]) -> list[date]:
        partition_specs = [
            name.split("=") for name in names if name.startswith(_PARTITION_COLUMN)
        ]
        if any(column != self._partition for column, _ in partition_specs):
            raise ValueError(f"{self.path} is not partitioned by {self.grain}")
        return [date.fromisoformat(value) for _, value in partition_specs]

    def _read(
        self, periods: Collection[date] | None, earliest: date = date.min
    ) -> DataFrame:
        locations = self._locations()
        stored_periods = locations.keys()
        periods_by_dir = {}
        for period in (
            stored_periods if periods is None else stored_periods & set(periods)
        ):
            if period >= earliest:
                periods_by_dir.setdefault(locations[period], []).append(period)
        dfs = [self._read_files(*entry) for entry in periods_by_dir.items()]
        df = reduce(
            DataFrame.union, dfs or [self._conform(self.spark.range(0).limit(0))]
        )
        if self.base is None:
            return df
        if periods is None:
            base_filter = ~self._lies_in(stored_periods)
        else:
            base_filter = self._lies_in(set(periods) - stored_periods)
        return df.unionByName(self._conform(self.base.filter(base_filter)))

    def _read_files(self, parent_dir: str, periods: Collection[date]) -> DataFrame:
        schema = schemas.schema(self.schema, **{self._partition: schemas.DATE})
        paths = [
            f"{parent_dir}/{self._partition}={period}" for period in sorted(periods)
        ]
        if self.file_format == "csv":
            df = csv_files.read_daily_csv(
                self.spark, paths, schema, multiLine=True, basePath=parent_dir
            )
        else:
            df = (
                self.spark.read.schema(schema)
                .option("basePath", parent_dir)
                .parquet(*paths)
            )
        return df.selectExpr(*schema.names)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast `rows` to the table schema and add the partition column. Missing columns are null."""
        quoted_columns = {name: f"`{name}`" for name in rows.columns}
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        cast_exprs = [
            f"CAST({quoted_columns.get(name, 'NULL')} AS {types[name]}) `{name}`"
            for name in types
        ]
        return rows.selectExpr(*cast_exprs).withColumn(self._partition, self._period())

    def _write(self, rows: DataFrame, overwrite_mode: str) -> None:
        """Write `rows` with concurrent file writers so tasks avoid sorting their entire input."""
        options = csv_files.CSV_OPTIONS if self.file_format == "csv" else {}
        with default_setting(
            rows.sparkSession,
            _MAX_FILE_WRITERS_KEY,
            DEFAULT_SPARK_CONFIG[_MAX_FILE_WRITERS_KEY],
        ):
            (
                rows.selectExpr(*self.schema.names, self._partition)
                .write.mode("overwrite")
                .options(partitionOverwriteMode=overwrite_mode, **options)
                .partitionBy(self._partition)
                .save(self.path, self.file_format)
            )
