"""DataFrame helpers shared by the corpus operators."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.cluster import new_scratch_path

ROW_COLUMN = "row"
DOCUMENT_KEY = ["id_hash", "text_hash"]

# Spark part file names contain the writing task's partition id and a per-task file counter.
_PART_FILE_PATTERN = r"^part-([0-9]+)-.*[-.]c([0-9]+)\."


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read them back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has a known size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_order_key(df: DataFrame) -> Column:
    """Return a sort key that restores a Parquet table's write order, which scans do not preserve.

    Files not named like Spark part files are interleaved row by row. DataFrames that are not backed
    by files keep their partition order.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    task_id, file_index = (
        F.regexp_extract(metadata["file_name"], _PART_FILE_PATTERN, group)
        for group in (1, 2)
    )
    return F.struct(
        task_id.try_cast("int").alias("task"),
        file_index.try_cast("int").alias("file"),
        metadata["row_index"].alias("row"),
    )


def wrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest each input row in the `ROW_COLUMN` struct and add `extra_columns` without collisions."""
    aliased_columns = [column.alias(name) for name, column in extra_columns.items()]
    return rows.select(F.struct("*").alias(ROW_COLUMN), *aliased_columns)


def unwrap_rows(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Undo `wrap_rows` and append `output_columns`, replacing input columns of the same name."""
    input_columns = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in output_columns
    ]
    return rows.select(
        *[F.col(ROW_COLUMN)[name].alias(name) for name in input_columns],
        *output_columns,
    )


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the `DOCUMENT_KEY` columns, which distinguish rows even with null or duplicate ids."""
    return {"id_hash": F.xxhash64(id_column), "text_hash": F.xxhash64(text_column)}


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected and ordered by hash.

    Filtering first keeps the total number of rows sent to the final merge close to `limit`,
    regardless of the number of tasks.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / 2.0**53
    fraction = (1.25 * limit + 100) / max(rows.count(), 1)
    return rows.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(limit)
