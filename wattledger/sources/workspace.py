"""The root directory for all job output.

warehouse/   the star schema
staging/     normalized state and region rows, as CSV with headers
status/      state persisted between runs of the daily job and the streams
published/   results for dashboards and other consumers
logs/        rejected records, data quality warnings and run summaries
streams/     Structured Streaming checkpoints
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger import schemas
from wattledger.cluster import materialize
from wattledger.india import India
from wattledger.operators.dimensions import build_date_dim
from wattledger.schemas import DATE, FLAG, INSTANT, LONG, MEASURE_FIELDS, TEXT, schema
from wattledger.sources import folders
from wattledger.sources.snapshot import Snapshot
from wattledger.sources.tables import KeyedTable

logger = logging.getLogger(__name__)

# Lineage columns let streams avoid overwriting a newer fact with an older one.
STORED_FACTS = schema(
    schemas.FACT_STATE_DAILY,
    revised=FLAG,
    feed=TEXT,
    stage_no=LONG,
    landed_at=INSTANT,
    path=TEXT,
)
STORED_WEATHER = schema(
    schemas.FACT_WEATHER_DAILY, revised=FLAG, city=TEXT, response_id=LONG
)
STATE_STAGING = schema(
    report_date=DATE, state_name=TEXT, feed=TEXT, stage_no=LONG, **MEASURE_FIELDS
)
REGION_STAGING = schema(
    feed=TEXT, report_date=DATE, region=TEXT, is_national=FLAG, **MEASURE_FIELDS
)


@dataclass(frozen=True)
class Workspace:
    """The tables and logs stored under `root`.

    With a `base`, the warehouse is a copy-on-write clone of that snapshot, which is never modified.
    `grain` is the partition granularity of dated tables, and therefore the smallest unit a load
    rewrites. Use "day" once a single day's facts span several files.
    """

    spark: SparkSession
    root: str
    base: Snapshot | None = None
    grain: str = "month"

    def table(
        self,
        path: str,
        table_schema: StructType,
        key: Sequence[str],
        date_column: str | None = None,
        base: DataFrame | None = None,
    ) -> KeyedTable:
        """Return the table at a path relative to `root`, inferring the format from its extension."""
        return KeyedTable(
            self.spark,
            f"{self.root}/{path}",
            table_schema,
            key,
            date_column,
            self.grain,
            file_format=path.rpartition(".")[2],
            base=base,
        )

    @cached_property
    def states(self) -> KeyedTable:
        """The state dimension."""
        base = self.base and self.base.states
        return self.table(
            "warehouse/dim_state.parquet", schemas.DIM_STATE, ["state_id"], base=base
        )

    @cached_property
    def dates(self) -> KeyedTable:
        """The date dimension. Snapshots may lack one, so its base is derived from the facts."""
        base = self.base and materialize(build_date_dim(self.base.facts))
        return self.table(
            "warehouse/dim_date.parquet", schemas.DIM_DATE, ["date_id"], base=base
        )

    @cached_property
    def facts(self) -> KeyedTable:
        """The daily fact table of four measures, keyed by state and date."""
        path = "warehouse/fact_state_daily.parquet"
        base = self.base and self.base.facts
        return self.table(path, STORED_FACTS, schemas.FACT_KEY, "report_date", base)

    @cached_property
    def weather(self) -> KeyedTable:
        """Temperatures by state and date."""
        path = "warehouse/fact_weather_daily.parquet"
        base = self.base and self.base.weather
        return self.table(path, STORED_WEATHER, schemas.FACT_KEY, "report_date", base)

    @cached_property
    def state_staging(self) -> KeyedTable:
        """The staging table for normalized state rows from the history export and reports."""
        key = schemas.STAGING_KEY
        return self.table("staging/state_daily.csv", STATE_STAGING, key, "report_date")

    @cached_property
    def region_staging(self) -> KeyedTable:
        """The staging table for reported regional subtotals and national totals."""
        key = schemas.REGION_KEY
        return self.table(
            "staging/region_daily.csv", REGION_STAGING, key, "report_date"
        )

    def star_schema(self) -> dict[str, KeyedTable]:
        """Return the four warehouse tables, keyed by SQL table name."""
        return {
            "dim_state": self.states,
            "dim_date": self.dates,
            "fact_state_daily": self.facts,
            "fact_weather_daily": self.weather,
        }

    def as_snapshot(self, config: Snapshot | India) -> Snapshot:
        """Expose the current warehouse, staging data and `config` as a snapshot for named queries."""
        null_timestamp = F.lit(None).cast(INSTANT)
        readers = {name: table.read for name, table in self.star_schema().items()} | {
            "staged_rows": lambda: self.state_staging.read().withColumn(
                "staged_at", null_timestamp
            ),
            "state_roster": lambda: config.roster,
            "name_rules": lambda: config.rules,
            "weather_cities": lambda: config.cities,
        }
        return Snapshot(self.spark, f"{self.root}/warehouse", readers)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a result, overwriting any previous version, and read it back."""
        path = f"{self.root}/published/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def published_names(self) -> list[str]:
        """List the names of all published results."""
        dir_names = folders.list_child_names(self.spark, f"{self.root}/published")
        return [name.removesuffix(".parquet") for name in dir_names]

    def read_published(self, name: str) -> DataFrame:
        """Read a published result by name."""
        return self.spark.read.parquet(f"{self.root}/published/{name}.parquet")

    def log(
        self,
        name: str,
        df: DataFrame,
        run_id: str | None = None,
        level: int = logging.WARNING,
    ) -> int:
        """Append `df` to a log table, log a message if it is non-empty, and return its row count.

        Reusing a `run_id` overwrites that run's entries, so replays are idempotent.
        """
        run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/logs/{name}/run={run_id}"
        observation = Observation()
        example = F.to_json(F.first(F.struct(*df.columns))).alias("example")
        observed_df = df.observe(observation, F.count("*").alias("count"), example)
        observed_df.write.mode("overwrite").parquet(path)
        metrics = observation.get
        if metrics["count"]:
            logger.log(
                level,
                "%s: %d, such as %s (%s)",
                name,
                metrics["count"],
                metrics["example"],
                path,
            )
        return metrics["count"]

    def summarize(self, name: str, df: DataFrame, run_id: str | None = None) -> None:
        """Log summary metrics at INFO level."""
        self.log(name, df, run_id, logging.INFO)

    def read_log(self, name: str) -> DataFrame:
        """Read all entries of a log table, including the `run` partition column."""
        return self.spark.read.parquet(f"{self.root}/logs/{name}")
