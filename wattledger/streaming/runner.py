"""Shared runner for streaming queries.

No stream uses a watermark, because corrections can arrive years late. Micro-batches are applied as
upserts that keep each row's latest version, so ordering, batching and replays do not affect results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.sources.workspace import Workspace


def start_stream(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call `process_batch(batch_df, run_id)` for each micro-batch, resuming from the checkpoint.

    `run_id` identifies the batch, sorts in batch order and is stable across replays. With a
    `trigger_interval` such as "5 minutes", the stream runs indefinitely; otherwise it stops after
    processing all available data.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id:010}")
        )
        .option("checkpointLocation", f"{workspace.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )
