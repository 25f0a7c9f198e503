"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor.

Each dimension has a list of rows sorted by that component. A query scans each list, ascending if
its own component is negative and descending otherwise, and scores every row it visits. The values
at the current depth give an upper bound on the score of any unseen row, so the scan stops once that
bound cannot beat the k-th result.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.frames import store

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)
_QUERY_BATCH_SIZE = 128
_FLOAT64_EXACT_INT_LIMIT = 2**53
_INT64_INFO = np.iinfo(np.int64)


def quantize(
    embeddings: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize each component x to floor(`scale` * x), returning `id` and `vector`.

    Rows are dropped if the id or vector is null, or if any component is null or non-finite.
    """

    def is_finite(x: Column) -> Column:
        return F.coalesce(F.abs(x) < math.inf, F.lit(False))

    vector = F.col(vector_column).cast("array<double>")
    return embeddings.filter(
        F.isnotnull(id_column) & F.forall(vector, is_finite)
    ).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


def top_k(
    queries: DataFrame, corpus: DataFrame, k: int = 5, *, block_size: int = 20_000
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank` (1-based), `id` and `score`.

    Both inputs must have the schema returned by `quantize`. A query never matches a row with its
    own id, and ties go to the smaller id. Short vectors are zero-padded, input rows are
    deduplicated, and scores are clamped to the range of a long.

    Both inputs are hash-partitioned into blocks of about `block_size` rows. Each task searches one
    corpus block for one query block, so neither input has to fit in memory.
    """
    queries = store(queries.distinct())
    corpus = store(corpus.distinct())
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_groups = math.ceil(queries.count() / block_size) or 1
    num_shards = max(
        math.ceil(corpus.count() / block_size), math.ceil(parallelism / num_groups)
    )

    def assign_tiles(
        df: DataFrame,
        block_key: str,
        num_blocks: int,
        replica_key: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(block_key, F.pmod(F.hash("id", "vector"), F.lit(num_blocks)))
        return df.withColumn(
            replica_key, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )

    def search_tile(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_block(query_block, corpus_block, k)

    tiles = assign_tiles(queries, "group", num_groups, "shard", num_shards).groupBy(
        "group", "shard"
    )
    tiles = tiles.cogroup(
        assign_tiles(corpus, "shard", num_shards, "group", num_groups).groupBy(
            "group", "shard"
        )
    )
    matches = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


class SortedListIndex:
    """A vector index with one sorted list per dimension. Input must be in ascending `ids` order.

    The score and its tie-breaker are packed into one sort key: score * row count - row index.
    `rows_scored` counts the random accesses made so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self._rising = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rising, axis=0)
        self.rows_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """Return (query id, id, score) tuples for each query's top `k` matches.

        Queries scan the lists in lockstep, doubling the step size, and share their candidate rows.
        """
        num_rows = len(self._ids)
        top_keys = np.full((len(queries), k), -np.inf, queries.dtype)
        seen = np.zeros(num_rows, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            scan_range = slice(depth, min(2 * depth + k, num_rows))
            next_seen, depth = seen.copy(), scan_range.stop
            next_seen[
                self._rising[::-1][scan_range, (active_queries >= 0).any(axis=0)]
            ] = True
            next_seen[self._rising[scan_range, (active_queries < 0).any(axis=0)]] = True
            candidates = np.flatnonzero(next_seen & ~seen)
            seen = next_seen
            sort_keys = (
                active_queries @ self._vectors[candidates].T * num_rows - candidates
            )
            sort_keys[query_ids[active, None] == self._ids[candidates]] = -np.inf
            self.rows_scored += sort_keys.size
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], sort_keys]), -k
            )[:, -k:]
            highest = self._values[-depth]
            lowest = self._values[depth - 1]
            threshold = (
                np.maximum(active_queries, 0) @ highest
                + np.minimum(active_queries, 0) @ lowest
            )
            active = active[
                threshold * num_rows - int(seen.argmin()) > top_keys[active].min(axis=1)
            ]
        return [
            (
                query_id,
                self._ids[-int(sort_key) % num_rows],
                -(-int(sort_key) // num_rows),
            )
            for query_id, sort_keys in zip(query_ids, top_keys.tolist())
            for sort_key in sort_keys
            if sort_key > -math.inf
        ]


def _search_block(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Search one corpus block, using float64 if it is exact and Python integers otherwise."""
    if not len(queries) or not len(corpus):
        return _MATCH_SCHEMA.empty_table()
    corpus = corpus.sort_by("id")
    vectors = _pad_vectors(
        pa.concat_arrays(corpus["vector"].chunks + queries["vector"].chunks)
    )
    max_abs = max(int(vectors.max()), -int(vectors.min()))
    fits_float64 = (max_abs**2 * vectors.shape[1] + 1) * len(
        corpus
    ) < _FLOAT64_EXACT_INT_LIMIT
    corpus_vectors, query_vectors = np.split(
        vectors.astype(np.float64 if fits_float64 else object), [len(corpus)]
    )
    index = SortedListIndex(corpus["id"].to_numpy(), corpus_vectors)
    query_ids = queries["id"]
    matches = []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for query_id, row_id, score in index.search(
            query_ids[batch].to_numpy(), query_vectors[batch], k
        ):
            score = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
            matches.append({"query_id": query_id, "id": row_id, "score": score})
    return pa.Table.from_pylist(matches, _MATCH_SCHEMA)


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
