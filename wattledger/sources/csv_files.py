"""Read and write CSV files with headers. Reads match columns by name and use an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattledger import schemas
from wattledger.functions.text import strip
from wattledger.operators.ordering import number_rows

# Escape quotes by doubling them and preserve whitespace, so any string round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Maps history export headers to internal column names.
HISTORY_HEADERS = {
    "Date": "date_text",
    "State": "state_text",
    "Max Demand Met": "max_demand_met",
    "Shortage During Peak": "shortage_during_peak",
    "Energy Met": "energy_met",
    "Energy Shortage": "energy_shortage",
}


def read_daily_csv(
    spark: SparkSession,
    path: str | list[str],
    column_types: StructType | None = None,
    **options,
) -> DataFrame:
    """Read CSV files that share a header. Columns not in `column_types` are read as strings.

    Spark applies schemas by position, so the schema is built in header order. A file with a
    different header raises an error.
    """
    # With an unused null marker, unquoted empty fields are null and quoted ones stay empty strings.
    reader = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, nullValue="\0", **options
    )
    type_by_name = {field.name: field.dataType for field in column_types or []}
    header = reader.csv(path).columns
    schema = StructType(
        [StructField(name, type_by_name.get(name, schemas.TEXT)) for name in header]
    )
    return reader.schema(schema).csv(path)


def _with_feed_and_sequence(df: DataFrame, sequence_col: str) -> DataFrame:
    """Add a default `feed` and a `sequence_col` in file and line order, if either is missing."""
    if "feed" not in df.columns:
        df = df.withColumn("feed", F.lit(schemas.DEFAULT_FEED))
    if sequence_col in df.columns:
        return df.withColumn(sequence_col, F.col(sequence_col).cast("long"))
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered_df = number_rows(df.withColumn("place", sort_key), [], ["place"])
    return numbered_df.withColumnRenamed("position", sequence_col)


@dataclass(frozen=True)
class HistoryExport:
    """A CSV file or folder of historical data. The `line_no` and `feed` columns are optional.

    `multiline` allows line breaks inside quoted fields, but prevents splitting files across tasks.
    `date_format` is a Spark date pattern for exports whose dates are not YYYY-MM-DD.
    """

    path: str
    multiline: bool = False
    date_format: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export, leaving its data fields as strings."""
        df = read_daily_csv(spark, self.path, multiLine=self.multiline)
        if missing := [
            header for header in HISTORY_HEADERS if header not in df.columns
        ]:
            raise ValueError(f"{self.path} lacks the columns {missing}")
        df = _with_feed_and_sequence(df, "line_no").withColumnsRenamed(HISTORY_HEADERS)
        if self.date_format:
            iso_date = F.try_to_date(strip("date_text"), self.date_format).cast(
                "string"
            )
            df = df.withColumn("date_text", F.coalesce(iso_date, "date_text"))
        return df.select(*schemas.HISTORY_ROWS.names)


def write_history_csv(history: DataFrame, path: str) -> None:
    """Write history rows as CSV to a new folder, using the original export headers."""
    headers = {name: header for header, name in HISTORY_HEADERS.items()}
    history.withColumnsRenamed(headers).write.options(**CSV_OPTIONS).csv(path)


def read_staged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned rows staged by another tool. Without `stage_no`, later rows count as newer."""
    df = read_daily_csv(spark, path, schemas.STAGED_ROWS).withColumnRenamed(
        "state", "state_name"
    )
    return _with_feed_and_sequence(df, "stage_no").select(
        "stage_no", "feed", *schemas.STAGING_KEY, *schemas.MEASURES
    )
