"""Replay jobs against a snapshot by recreating its archived inputs as they originally arrived."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattledger.cluster import new_scratch_path
from wattledger.sources import csv_files, landing
from wattledger.sources.snapshot import Snapshot
from wattledger.sources.workspace import Workspace


def create_replay_workspace(
    snapshot: Snapshot, copy_warehouse: bool = True
) -> Workspace:
    """Create a workspace in shared scratch storage, by default with a copy of the warehouse."""
    root = new_scratch_path(snapshot.spark)
    return Workspace(snapshot.spark, root, snapshot if copy_warehouse else None)


def write_history_export(history: DataFrame) -> csv_files.HistoryExport:
    """Write archived history rows as a CSV export."""
    path = new_scratch_path(history.sparkSession)
    csv_files.write_history_csv(history, path)
    return csv_files.HistoryExport(path, multiline=True)


def replay_via_landing_folder(files: DataFrame) -> DataFrame:
    """Write archived files to a landing folder and read them back with their original paths."""
    root = new_scratch_path(files.sparkSession)
    # "", "." and ".." are not valid folder names, so escape those path segments by appending %.
    escaped_path = F.concat_ws(
        "/", F.url_encode("feed"), F.regexp_replace("path", "%", "%25")
    )
    landing_path = F.regexp_replace(escaped_path, r"(?<![^/])(\.{0,2})(?![^/])", "$1%")
    landing.write_files(files.withColumn("path", landing_path), root)
    landed_files = landing.read_report_folder(files.sparkSession, root)
    original_path = F.regexp_replace(
        F.regexp_replace("path", r"\A[^/]*/|%(?![^/])", ""), "%25", "%"
    )
    original_feed = F.url_decode(F.regexp_replace("feed", "%$", ""))
    return landed_files.withColumns({"feed": original_feed, "path": original_path})


def replay_via_stream(
    df: DataFrame, arrival_col: str, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Stream archived rows in two batches split on `arrival_col`, restarting the query in between."""
    spark = df.sparkSession
    input_path = new_scratch_path(df.sparkSession)
    arrival_micros = F.unix_micros(arrival_col)
    mean_arrival_micros = df.agg(F.avg(arrival_micros)).first()[0]
    is_first_batch = (arrival_micros <= mean_arrival_micros).eqNullSafe(True)
    for batch_filter in (is_first_batch, ~is_first_batch):
        df.filter(batch_filter).write.mode("append").parquet(input_path)
        start_query(landing.read_inbox(spark, input_path, df.schema)).awaitTermination()
