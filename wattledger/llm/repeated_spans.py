"""Exact substring deduplication of a corpus using suffix arrays.

A suffix array only finds duplicates within its own shard, so the corpus is sharded by content: texts
are split into segments, and segments with the same anchor go to the same shard (see `segments`). All
occurrences of a window therefore share a shard. Each shard is sorted with external induced sorting,
and a window is a duplicate if its suffix has a long enough common prefix with an adjacent suffix.

Segments are first counted by hash alone to minimize shuffle volume: identical segments are
deduplicated before sharding, and anchors that are already fully resolved are skipped. A segment is
also pruned if its overlap with the other segments of its anchor is well below the window length.
"""

from collections.abc import Iterator
from functools import reduce
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.cluster import get_shared_dir, get_parallelism
from wattledger.llm.frames import (
    DOCUMENT_KEY,
    ROW_COLUMN,
    document_key,
    store,
    unwrap_rows,
    wrap_rows,
)
from wattledger.llm.induced_sort import build_suffix_array
from wattledger.llm.segments import (
    split_into_segments,
    get_buffer_and_offsets,
    filter_candidate_segments,
)
from wattledger.llm.spill import ScratchSpace
from wattledger.llm.words import null_to_empty
from wattledger.operators.joins import lookup

_SPANS_SCHEMA = "id_hash long, text_hash long, start long, end long"
# Shard encoding: 0 terminates the shard, 1 terminates a segment, and byte values are offset by 2.
_SEPARATOR, _FIRST_BYTE = 1, 2
_MIN_SHARD_BYTES = 1 << 16


def remove_repeated_spans(
    documents: DataFrame,
    *,
    min_bytes: int = 400,
    shard_bytes: int = 2 << 20,
    max_variants: int = 1000,
    scratch: ScratchSpace | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` that occurs more than once.

    Adds `removed`, the merged removed spans as (`start`, `end`), and `kept`, the remaining bytes,
    which may be cut mid-character. All occurrences are removed, including overlapping ones and those
    within one document. Matches never cross document boundaries. Null text is treated as empty. Rows
    with null or duplicate ids count as separate documents, so duplicate rows match each other.

    An anchor with more than `max_variants` distinct segments is re-split with longer anchors, so
    frequent passages do not skew a shard. Shards hold about `shard_bytes` and sort fastest when they
    fit in the CPU cache, but may be far larger than memory. By default they then spill to the shared
    directory if it is a mounted filesystem; pass `scratch` to use another location.
    """
    rows = wrap_rows(documents, **document_key(id_column, text_column))
    text = null_to_empty(F.col(ROW_COLUMN)[text_column]).cast("binary")
    texts = rows.select(*DOCUMENT_KEY, text.alias("bytes")).filter(
        F.length("bytes") >= min_bytes
    )
    duplicate_spans, candidates = _split_duplicates_and_candidates(
        texts, min_bytes, max_variants
    )
    scratch = scratch or _get_shared_scratch(documents.sparkSession)
    spans = duplicate_spans.union(
        _sort_shards(candidates, min_bytes, shard_bytes, scratch)
    )
    joined = rows.join(_merge_spans(spans), DOCUMENT_KEY, "left")
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    return unwrap_rows(
        joined.withColumn("kept", _remove_spans(text, F.col("removed"))),
        "removed",
        "kept",
    )


def _split_duplicates_and_candidates(
    texts: DataFrame, window: int, max_variants: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments and the candidates that need suffix sorting.

    The final pass uses the whole window as the anchor, which leaves one variant per anchor.
    """
    full_texts = texts.withColumns(
        {"start": F.lit(0).cast("long"), "repeated": F.lit(False)}
    )
    spans, candidates = _count(
        split_into_segments(full_texts, window, window // 4 + 1, keep_bytes=False)
    )
    segment_bytes = F.substring("bytes", F.col("start").cast("int") + 1, "length")
    candidates = store(
        candidates.join(texts, DOCUMENT_KEY).withColumn("bytes", segment_bytes)
    )
    is_skewed = F.col("variants") > max_variants
    duplicate_spans = [spans]
    to_sort = [candidates.filter(~is_skewed)]
    for anchor in (window - window // 16, window):
        if (skewed := candidates.filter(is_skewed)).isEmpty():
            break
        spans, candidates = _count(
            split_into_segments(skewed, window, anchor, keep_bytes=anchor < window)
        )
        duplicate_spans.append(spans)
        if anchor < window:
            candidates = store(candidates)
            to_sort.append(candidates.filter(~is_skewed))
    return reduce(DataFrame.union, duplicate_spans), reduce(
        DataFrame.unionByName, to_sort
    )


def _count(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments and one segment per variant of each unresolved anchor."""
    segments = store(segments)
    copy_count = F.sum(1 + F.col("repeated").cast("int")).alias("copies")
    shared_anchors = segments.groupBy("anchor").agg(copy_count).filter("copies > 1")
    candidates = store(
        lookup(segments, shared_anchors, "anchor", frequency="copies").drop("copies")
    )
    variant_key = ["anchor", "digest"]
    representative = F.struct(
        *candidates.drop(*variant_key, "extent", "repeated").columns
    )
    variants = candidates.groupBy(variant_key).agg(
        copy_count, F.min(representative).alias("sample")
    )
    variants = store(variants.select(*variant_key, "copies", "sample.*"))
    duplicates = variants.filter("copies > 1").select(*variant_key, "copies")
    spans = lookup(candidates, duplicates, variant_key, frequency="copies").select(
        *DOCUMENT_KEY, "start", (F.col("start") + F.col("extent")).alias("end")
    )
    unresolved_anchors = (
        variants.groupBy("anchor")
        .agg(F.count("*").alias("variants"), F.min("copies").alias("fewest"))
        .filter("variants > 1 AND fewest = 1")
        .drop("fewest")
    )
    unresolved_variants = lookup(
        variants, unresolved_anchors, "anchor", frequency="variants"
    )
    return spans, unresolved_variants.withColumn("repeated", F.col("copies") > 1).drop(
        "digest", "copies"
    )


def _sort_shards(
    segments: DataFrame, window: int, shard_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Shard the segments by anchor, suffix-sort each shard and return the repeated spans.

    Each task gets the same number of shards and sorts them sequentially. A shard has one row per
    anchor; the row size is bounded because skewed anchors have already been re-split.
    """
    (total_bytes,) = segments.select(F.zeroifnull(F.sum("length"))).first()
    num_tasks = min(
        get_parallelism(segments.sparkSession), total_bytes // _MIN_SHARD_BYTES + 1
    )
    num_shards = num_tasks * (total_bytes // (num_tasks * shard_bytes) + 1)
    shard = F.pmod("anchor", F.lit(num_shards)).cast("int").alias("shard")

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_repeats_in_shard(window, scratch, batches)

    segment = F.struct(*DOCUMENT_KEY, "start", "length", "anchor_at", "bytes").alias(
        "segment"
    )
    return (
        segments.select(shard, "anchor", segment)
        .repartitionById(num_tasks, "shard")
        .groupBy("shard", "anchor")
        .agg(F.collect_list("segment").alias("variants"))
        .groupBy("shard")
        .applyInArrow(sort_shard, _SPANS_SCHEMA)
    )


def _find_repeats_in_shard(
    window: int, scratch: ScratchSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segment_metadata = []

    def encode_segments() -> Iterator[np.ndarray]:
        for anchor_batch in batches:
            variants = pa.RecordBatch.from_struct_array(
                anchor_batch["variants"].flatten()
            )
            batch = filter_candidate_segments(variants, window)
            data, offsets = get_buffer_and_offsets(batch["bytes"])
            segment_metadata.append(
                np.array([batch[name] for name in (*DOCUMENT_KEY, "start", "length")])
            )
            symbols = np.frombuffer(
                data[offsets[0] : offsets[-1]], np.uint8
            ) + np.uint16(_FIRST_BYTE)
            yield np.insert(symbols, offsets[1:] - offsets[0], _SEPARATOR)
        yield np.zeros(1)

    text = scratch.concatenate(encode_segments(), np.uint16)
    if len(text) == 1:
        return
    id_hashes, text_hashes, starts, lengths = np.hstack(segment_metadata)
    ends = np.cumsum(lengths + 1) - 1
    is_repeated = _repeated_window_mask(text, window, scratch)
    for block in scratch.blocks(len(text)):
        boundaries = (
            np.flatnonzero(np.diff(is_repeated[block], prepend=False, append=False))
            + block.start
        )
        segment_idx = np.searchsorted(ends, boundaries[::2])
        shift = starts[segment_idx] + lengths[segment_idx] - ends[segment_idx]
        spans = [boundaries[::2] + shift, boundaries[1::2] + window - 1 + shift]
        columns = [id_hashes[segment_idx], text_hashes[segment_idx], *spans]
        yield pa.record_batch(columns, names=[*DOCUMENT_KEY, "start", "end"])


def _repeated_window_mask(
    text: np.ndarray, window: int, scratch: ScratchSpace
) -> np.ndarray:
    """Return a mask of positions whose window lies within one segment and also occurs elsewhere."""
    suffix_array, lcp = build_suffix_array(text, scratch)
    is_repeated = scratch.zeros(len(text), bool)
    for block in scratch.blocks(len(text)):
        ranks = np.flatnonzero(lcp[block] >= window) + block.start
        is_repeated[suffix_array[ranks]] = is_repeated[suffix_array[ranks - 1]] = True
    for block in scratch.blocks(len(text)):
        for end in (np.flatnonzero(text[block] == _SEPARATOR) + block.start).tolist():
            is_repeated[end - window + 1 : end + 1] = False
    return is_repeated


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans per document.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous end.
    """
    distinct_spans = F.collect_set(F.struct("start", "end"))
    boundaries = spans.groupBy(DOCUMENT_KEY).agg(
        *[
            F.sort_array(distinct_spans[field]).alias(f"{field}s")
            for field in ("start", "end")
        ]
    )
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(F.get("ends", i - 1) < start, F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1) > end, F.lit(True))
    )
    merged = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return boundaries.select(*DOCUMENT_KEY, merged.alias("removed"))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`. Concatenation is bytewise, so slices need not be valid UTF-8."""

    def slice_bytes(start: Column, end: Column) -> Column:
        return F.substring(text, start.cast("int") + 1, (end - start).cast("int")).cast(
            "string"
        )

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    return F.concat_ws("", F.zip_with(starts, ends, slice_bytes)).cast("binary")


def _get_shared_scratch(spark: SparkSession) -> ScratchSpace:
    shared_uri = urlparse(get_shared_dir(spark))
    return ScratchSpace(shared_uri.path if shared_uri.scheme in ("", "file") else None)
