"""A directory of Parquet tables, each stored as `<name>.parquet`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattledger import schemas
from wattledger.cluster import repartition_small_scan


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to a warehouse, its configuration and its archived inputs.

    Tables are read lazily, so only those accessed need to exist. Entries in `readers` override
    the tables in `folder`, which lets a live workspace be used as a snapshot.
    """

    spark: SparkSession
    folder: str
    readers: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if name in self.readers:
            df = self.readers[name]()
        else:
            df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df.select(*schema.names)

    @cached_property
    def states(self) -> DataFrame:
        """The state dimension."""
        return self._read("dim_state", schemas.DIM_STATE)

    @cached_property
    def facts(self) -> DataFrame:
        """The daily fact table of four measures, one row per state and date."""
        return self._read("fact_state_daily", schemas.FACT_STATE_DAILY)

    @cached_property
    def weather(self) -> DataFrame:
        """Temperatures, one row per state and date."""
        return self._read("fact_weather_daily", schemas.FACT_WEATHER_DAILY)

    @cached_property
    def roster(self) -> DataFrame:
        """The master list of states."""
        return self._read("state_roster", schemas.STATE_ROSTER)

    @cached_property
    def rules(self) -> DataFrame:
        """Name rules for aliases, map labels and non-state entities."""
        return self._read("name_rules", schemas.NAME_RULES)

    @cached_property
    def cities(self) -> DataFrame:
        """The representative cities used for state weather."""
        return self._read("weather_cities", schemas.WEATHER_CITIES)

    @cached_property
    def history(self) -> DataFrame:
        """Raw rows of the history export, with values as unparsed strings."""
        return repartition_small_scan(
            self._read("history_rows", schemas.HISTORY_ROWS), "line_no"
        )

    @cached_property
    def report_files(self) -> DataFrame:
        """The landed report files, one per row."""
        return repartition_small_scan(
            self._read("report_files", schemas.REPORT_FILES), "path"
        )

    @cached_property
    def report_workbooks(self) -> DataFrame:
        """Archived reports, one per row. Most are Excel 97-2003 workbooks."""
        return repartition_small_scan(
            self._read("report_workbooks", schemas.REPORT_FILES), "path"
        )

    @cached_property
    def staged(self) -> DataFrame:
        """Normalized rows staged for loading."""
        return self._read("staged_rows", schemas.STAGED_ROWS)

    @cached_property
    def responses(self) -> DataFrame:
        """Weather API responses."""
        return repartition_small_scan(
            self._read("weather_responses", schemas.WEATHER_RESPONSES), "response_id"
        )

    @cached_property
    def runs(self) -> DataFrame:
        """The log of each feed's daily runs."""
        return self._read("load_runs", schemas.LOAD_RUNS)


SnapshotSource = str | Snapshot


def open_snapshot(spark: SparkSession, source: SnapshotSource) -> Snapshot:
    """Open the snapshot at a path, or return an existing `Snapshot` unchanged."""
    return source if isinstance(source, Snapshot) else Snapshot(spark, source)
