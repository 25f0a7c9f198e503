"""Pack document chunks into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its squared chunk
lengths). Chunks are placed longest first, each into the best-fitting open sequence that has enough
remaining capacity in every dimension. The two fit heuristics come from Panigrahy et al.,
"Heuristics for Vector Bin Packing" (2011).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.llm.frames import ROW_COLUMN, store, unwrap_rows, wrap_rows
from wattledger.operators.ordering import number_rows

_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class VectorBestFit:
    """Best-fit packer configured with sequence capacities and a fit heuristic.

    `max_attention` defaults to the cost of one full-length chunk. `weights` sets the relative
    importance of tokens, documents and attention, each normalized by its capacity. `residual_norm`
    picks the sequence with the least capacity left after placement, which packs most tightly.
    `dot_product` picks the one whose remaining capacity best aligns with the chunk's demand, which
    balances usage across dimensions.
    """

    max_tokens: int = 1024
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)
    fit: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.fit not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown measure of fit: {self.fit}")

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place chunks in input order and return their zero-based sequence ids and offsets.

        A chunk that fills or exceeds any capacity by itself gets its own sequence.
        """
        limits = [
            self.max_tokens,
            self.max_documents,
            self.max_attention or self.max_tokens**2,
        ]
        capacity = np.array(limits, np.float64)
        scale = np.array(self.weights) / capacity**2
        demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
        min_demand = demands.min(axis=0, initial=np.inf)
        sequence_ids, offsets, slot_to_id = np.zeros((3, len(lengths)), np.int64)
        remaining = np.empty((3, len(lengths)))
        next_id = num_open = 0
        for i, demand in enumerate(demands):
            slot = self._best_slot(remaining[:, :num_open], demand, scale)
            if slot is None:
                slot = num_open
                remaining[:, slot], slot_to_id[slot] = capacity, next_id
                next_id, num_open = next_id + 1, num_open + 1
            sequence_ids[i], offsets[i] = (
                slot_to_id[slot],
                self.max_tokens - remaining[0, slot],
            )
            remaining[:, slot] -= demand
            if (remaining[:, slot] < min_demand).any():
                num_open -= 1
                remaining[:, slot], slot_to_id[slot] = (
                    remaining[:, num_open],
                    slot_to_id[num_open],
                )
        return sequence_ids, offsets

    def _best_slot(
        self, remaining: np.ndarray, demand: np.ndarray, scale: np.ndarray
    ) -> int | None:
        feasible = np.flatnonzero((remaining >= demand[:, None]).all(axis=0))
        if not len(feasible):
            return None
        remaining = remaining.take(feasible, axis=1)
        if self.fit == "dot_product":
            return feasible[((scale * demand) @ remaining).argmax()]
        return feasible[(scale @ (remaining - demand[:, None]) ** 2).argmin()]


def pack_pieces(
    chunks_df: DataFrame,
    packer: VectorBestFit = VectorBestFit(),
    *,
    pool_size: int = 20_000,
    order: Sequence[str] = (),
) -> DataFrame:
    """Pack rows by `length`, adding `sequence_id` and a gapless `offset`. Null lengths count as zero.

    Chunks are hash-partitioned into pools of about `pool_size` rows, which are packed independently.
    Every pool therefore gets the same length distribution, regardless of input order or skew. Ties
    in length are broken by row hash, and duplicate rows are treated as separate chunks.

    If `order` columns are given, each pool is instead a contiguous range in that order (nulls first,
    ties broken by hash), and its sequences are numbered in the order of their longest chunks.
    Reading by `sequence_id` then displaces every chunk by fewer than `pool_size` positions, which
    preserves a curriculum.
    """
    length = F.zeroifnull(F.col("length").cast("long"))
    row_hash = F.xxhash64(F.col(ROW_COLUMN).cast("string"))
    wrapped_df = store(wrap_rows(chunks_df, length=length).withColumn("draw", row_hash))

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_id = key[0].as_py() << _SEQUENCE_BITS
        for pool in _iter_bounded_tables(batches, 2 * pool_size):
            pool = pool.sort_by([("length", "descending"), ("draw", "ascending")])
            sequence_ids, offsets = packer.place(pool["length"].to_numpy())
            sequence_ids = _renumber_sequences(sequence_ids, pool["draw"].to_numpy())
            columns = {
                ROW_COLUMN: pool[ROW_COLUMN],
                "sequence_id": first_id + sequence_ids,
                "offset": offsets,
            }
            yield from pa.table(columns).to_batches()
            first_id += int(sequence_ids.max()) + 1

    schema = StructType(
        [
            wrapped_df.schema[ROW_COLUMN],
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    pools = _assign_pools(wrapped_df, pool_size, order).groupBy("pool")
    return unwrap_rows(pools.applyInArrow(pack_pool, schema), "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its concatenated `ids` and its chunk `lengths`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _assign_pools(df: DataFrame, pool_size: int, order: Sequence[str]) -> DataFrame:
    """Add a `pool` column. If `order` is given, replace `draw` with the row number in that order."""
    if not order:
        num_pools = max(math.ceil(df.count() / pool_size), 1)
        return df.withColumn("pool", F.pmod("draw", F.lit(num_pools)))
    numbered_df = number_rows(
        df, [], [*(F.col(ROW_COLUMN)[name] for name in order), "draw"]
    )
    pool_id = F.floor((F.col("position") - 1) / pool_size)
    return numbered_df.select(
        ROW_COLUMN, "length", F.col("position").alias("draw"), pool_id.alias("pool")
    )


def _renumber_sequences(sequence_ids: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Renumber sequences by the sort key of their first chunk, rather than longest first."""
    _, first_indices = np.unique(sequence_ids, return_index=True)
    return np.argsort(np.argsort(sort_keys[first_indices], kind="stable"))[sequence_ids]


def _iter_bounded_tables(
    batches: Iterator[pa.RecordBatch], row_limit: int
) -> Iterator[pa.Table]:
    """Yield a pool as one table, or as several if skew from duplicate rows makes it too large."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= row_limit:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
