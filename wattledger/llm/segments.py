"""Content-defined splitting of texts into overlapping segments, so identical windows share a key.

Every fixed-length window has an *anchor* (a minimizer): the substring whose leading bytes have the
smallest hash. Consecutive windows with the same anchor form a *segment*. The anchor depends only on
the window's content, so identical windows always fall in segments with identical anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from wattledger.llm.frames import DOCUMENT_KEY

_SCHEMA = (
    "id_hash long, text_hash long, start long, length int, extent int, "
    "anchor long, anchor_at int, digest long, repeated boolean"
)
_HASHED_BYTES = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)
_BYTES_PER_BLOCK = 1 << 16
_SEGMENT_BATCH_SIZE = 20_000
_CORES_PER_WINDOW = 32


def split_into_segments(
    texts: DataFrame, window: int, anchor: int, keep_bytes: bool
) -> DataFrame:
    """Split rows of `DOCUMENT_KEY`, `start`, `repeated` and `bytes` into segments.

    Each segment has a `start`, a `length`, an `anchor` hash, the anchor's byte offset `anchor_at`,
    and a `digest` of its bytes. Consecutive identical segments, as in periodic text, are collapsed
    into one whose `extent` covers them all. `repeated` is true for such a collapsed run, or if it
    was already true on the input row.
    """
    schema = _SCHEMA + (", bytes binary" if keep_bytes else "")
    projected = texts.select(*DOCUMENT_KEY, "start", "repeated", "bytes")
    return projected.mapInArrow(
        partial(_segment_batches, window, anchor, keep_bytes), schema
    )


def get_buffer_and_offsets(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return memoryview(data or b""), offsets


def filter_candidate_segments(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Drop segments that cannot share a window with another segment.

    The batch must contain all segments of each of its anchors. Identical windows have the same
    anchor offset. A segment's windows with similar offsets overlap in nearly all their bytes, their
    *core*, and none of them can be a duplicate unless that core is. Hash collisions can only cause
    false positives, never false negatives.
    """
    data, offsets = get_buffer_and_offsets(segments["bytes"])
    stride = window // _CORES_PER_WINDOW + 1
    max_anchor_offset = segments["anchor_at"].to_numpy()
    min_anchor_offset = max_anchor_offset - (np.diff(offsets) - window)
    core_counts = max_anchor_offset // stride - min_anchor_offset // stride + 1
    segment_idx = np.repeat(np.arange(len(segments)), core_counts)
    core_idx = (
        np.arange(len(segment_idx))
        - (np.cumsum(core_counts) - core_counts)[segment_idx]
    )
    starts = (
        offsets[segment_idx]
        + max_anchor_offset[segment_idx] % stride
        + core_idx * stride
    )
    hashes = _hash_ranges(data, starts, starts + window - stride + 1)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return segments.take(np.unique(segment_idx[counts[inverse] > 1]))


def _segment_batches(
    window: int, anchor: int, keep_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = get_buffer_and_offsets(batch["bytes"])
        stop = offsets[-1] - window + 1
        pending = []
        num_pending = 0
        block_start = offsets[0]
        while block_start < stop:
            block_end = _find_block_end(offsets, block_start, stop)
            pending.append(
                _compute_segments(data, offsets, block_start, block_end, window, anchor)
            )
            block_start = block_end
            num_pending = num_pending + pending[-1].shape[1]
            if num_pending >= _SEGMENT_BATCH_SIZE or block_start == stop:
                yield _to_record_batch(
                    batch, data if keep_bytes else None, offsets, np.hstack(pending)
                )
                pending, num_pending = [], 0


def _find_block_end(offsets: np.ndarray, block_start: int, stop: int) -> int:
    """Return the block's end, preferring a text boundary so duplicate texts are split identically."""
    limit = block_start + _BYTES_PER_BLOCK
    boundary = offsets[np.searchsorted(offsets, limit, "right") - 1]
    return min(boundary if boundary > block_start else limit, stop)


def _compute_segments(
    data: memoryview,
    offsets: np.ndarray,
    block_start: int,
    block_end: int,
    window: int,
    anchor: int,
) -> np.ndarray:
    """Return (row, start, length, extent, anchor, anchor_at, digest) arrays for a block's segments."""
    positions = _find_anchor_positions(
        data[block_start : block_end + window - 1], window, anchor
    )
    text_starts = offsets[
        np.searchsorted(offsets, block_start) : np.searchsorted(offsets, block_end)
    ]
    starts = np.union1d(
        np.flatnonzero(positions[1:] != positions[:-1]) + block_start + 1,
        [block_start, *text_starts],
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], block_end) + window - 1, offsets[rows + 1])
    rows, starts, ends = np.compress(
        ends - starts >= window, [rows, starts, ends], axis=1
    )
    digests = _hash_ranges(data, starts, ends)
    is_run_start = np.ones(len(rows), bool)
    is_run_start[1:] = (digests[1:] != digests[:-1]) | (rows[1:] != rows[:-1])
    run_ends = ends[np.roll(is_run_start, -1)]
    rows, starts, ends, digests = np.compress(
        is_run_start, [rows, starts, ends, digests], axis=1
    )
    anchor_starts = positions[starts - block_start] + block_start
    anchors = _hash_ranges(data, anchor_starts, anchor_starts + anchor)
    anchor_offsets = anchor_starts - starts
    return np.array(
        [
            rows,
            starts,
            ends - starts,
            run_ends - starts,
            anchors,
            anchor_offsets,
            digests,
        ]
    )


def _find_anchor_positions(data: memoryview, window: int, anchor: int) -> np.ndarray:
    """Return each window's anchor position, leftmost on ties, via a sliding minimum by doubling."""
    num_positions = len(data) - anchor + 1
    positions_per_window = window - anchor + 1
    prefixes = np.ndarray(
        num_positions, "<u8", bytes(data) + bytes(_HASHED_BYTES), strides=1
    )
    if anchor < _HASHED_BYTES:
        prefixes = prefixes % 256**anchor
    packed_keys = prefixes * _ODD_MULTIPLIER & ~_POSITION_MASK | np.arange(
        num_positions, dtype=np.uint64
    )
    span = 1
    while span < positions_per_window:
        step = min(span, positions_per_window - span)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        span = span + step
    return (packed_keys & _POSITION_MASK).view(np.int64)


def _hash_ranges(data: memoryview, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxh3_64_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64)


def _to_record_batch(
    texts: pa.RecordBatch,
    data: memoryview | None,
    offsets: np.ndarray,
    segments: np.ndarray,
) -> pa.RecordBatch:
    rows, starts, lengths, extents, anchors, anchor_offsets, digests = segments
    columns = {name: texts[name].take(rows) for name in DOCUMENT_KEY} | {
        "start": texts["start"].to_numpy()[rows] + starts - offsets[rows],
        "length": lengths.astype(np.int32),
        "extent": extents.astype(np.int32),
        "anchor": anchors,
        "anchor_at": anchor_offsets.astype(np.int32),
        "digest": digests,
        "repeated": texts["repeated"].to_numpy(zero_copy_only=False)[rows]
        | (extents > lengths),
    }
    if data is not None:
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        columns["bytes"] = pa.array([bytes(data[a:b]) for a, b in spans], pa.binary())
    return pa.record_batch(columns)
