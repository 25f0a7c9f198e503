"""Near-duplicate detection using SimHash fingerprints, bucketed by Golay-code fuzzy keys.

Texts are read once. All later steps operate on distinct fingerprints, so any number of exact
duplicates costs one row, and a bucket of near-duplicates yields a spanning forest instead of all pairs.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from wattledger.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    build_spanning_stars,
)
from wattledger.llm.frames import (
    DOCUMENT_KEY,
    ROW_COLUMN,
    document_key,
    store,
    unwrap_rows,
    wrap_rows,
)
from wattledger.llm.golay import MAX_DISTANCE, GolayHasher
from wattledger.llm.words import null_to_empty
from wattledger.operators.joins import is_auto_broadcastable, lookup

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text, ignoring ASCII case.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates. A text
    shorter than a shingle is treated as one shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = [
            words[start + k : start + k + _SHINGLE_BATCH_SIZE]
            for k in range(shingle_size)
        ]
        hashes = [
            xxh64_digest(shingle, _HASH_SEED)
            for shingle in map(b" ".join, zip(*shifted))
        ]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


class NearDuplicates:
    """Connected components of `documents`, linking fingerprints at most `max_distance` bits apart.

    Null and empty texts have fingerprint zero and are linked normally. Rows with null or duplicate
    ids are included, but a component's id is null only if all of its ids are null. Buckets with more
    than `tile_size` fingerprints are split into tiles to spread verification across tasks.
    """

    def __init__(
        self,
        documents: DataFrame,
        *,
        shingle_words: int = 3,
        max_distance: int = MAX_DISTANCE,
        tile_size: int = 256,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if not 0 <= max_distance <= MAX_DISTANCE:
            raise ValueError(f"the Golay keys cover distances from 0 to {MAX_DISTANCE}")
        self._id_column = id_column
        self._documents = wrap_rows(documents, **document_key(id_column, text_column))
        self._members = store(
            self._documents.select(
                F.col(ROW_COLUMN)[id_column].alias("id"),
                *DOCUMENT_KEY,
                _fingerprint(F.col(ROW_COLUMN)[text_column], shingle_words).alias(
                    "fingerprint"
                ),
            )
        )
        self._leaders = _leaders(self._members, max_distance, tile_size)

    def components(self) -> DataFrame:
        """Return each input row's id, `fingerprint` and `component_id` (the component's smallest id)."""
        component_ids = self._leaders.select(
            "fingerprint", F.col("leader.id").alias("component_id")
        )
        return lookup(self._members, component_ids, "fingerprint").select(
            F.col("id").alias(self._id_column), "fingerprint", "component_id"
        )

    def survivors(self) -> DataFrame:
        """Return the unchanged row with the smallest id per component, once even if it is duplicated.

        Texts are shuffled once. If the leader keys are too large to broadcast, rows are deduplicated
        before the join, which would otherwise send every copy of a row to the same task.
        """
        leader_keys = (
            self._leaders.filter("leads").select("leader.*").select(*DOCUMENT_KEY)
        )
        if is_auto_broadcastable(leader_keys):
            return unwrap_rows(
                _deduplicate_documents(self._documents.join(leader_keys, DOCUMENT_KEY))
            )
        return unwrap_rows(
            _deduplicate_documents(self._documents).join(leader_keys, DOCUMENT_KEY)
        )


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return links that transitively connect distinct `fingerprint` values within `max_distance` bits.

    Tiles are verified in a deterministic order, so a retried task produces identical links.
    """
    keyed = fingerprints.select("fingerprint").mapInArrow(
        _generate_bucket_keys, "key long, fingerprint long"
    )
    shared_keys = keyed.groupBy("key").count().filter("count > 1")
    num_blocks = F.ceil(F.col("count") / tile_size)
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    tiles = F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda other_block: F.xxhash64(
            "key", F.least(block, other_block), F.greatest(block, other_block)
        ),
    )
    return (
        lookup(keyed, shared_keys, "key", frequency="count")
        .select("fingerprint", F.explode(tiles).alias("tile"))
        .groupBy("tile")
        .agg(F.collect_list("fingerprint").alias("members"))
        .sortWithinPartitions("tile")
        .select("members")
        .mapInArrow(partial(_verify_candidate_pairs, max_distance), LINKS_SCHEMA)
    )


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep one row per `DOCUMENT_KEY`. Each task drops its local duplicates before the shuffle."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        F.xxhash64(F.col(ROW_COLUMN).cast("string"))
    )
    return documents.withColumn("copy", F.row_number().over(window_spec)).filter(
        "copy = 1"
    )


def _leaders(members: DataFrame, max_distance: int, tile_size: int) -> DataFrame:
    """Map each distinct fingerprint to its `leader`, the component's document with the smallest id.

    `leads` is true for the leader's own fingerprint.
    """
    sort_key = F.struct(F.isnull("id").alias("nameless"), "id", *DOCUMENT_KEY)
    fingerprints = store(
        members.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_links(fingerprints, max_distance, tile_size)
    )
    with_roots = fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = store(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))
    leaders = (
        with_roots.groupBy("root")
        .agg(F.min("first").alias("leader"))
        .select("root", "leader.*")
    )
    return store(
        lookup(with_roots, leaders, "root").select(
            "fingerprint",
            sort_key.alias("leader"),
            (sort_key == F.col("first")).alias("leads"),
        )
    )


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(scalar.as_py(), shingle_words) for scalar in texts], pa.int64()
        )

    return simhash_udf(null_to_empty(text).cast("binary"))


def _generate_bucket_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    hasher = GolayHasher()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        indices, keys = hasher.keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[indices]})


def _verify_candidate_pairs(
    max_distance: int, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spanning links for the pairs in each tile within Hamming distance `max_distance`.

    Each member is compared with those at offsets 1, 2, 3..., vectorized over all tiles in a batch.
    """
    for batch in tiles:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        tile_ends = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        src = dst = members[:0]
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < tile_ends[indices]]
            left = members[indices]
            right = members[indices + offset]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            src = np.append(src, left[is_match])
            dst = np.append(dst, right[is_match])
            if len(src) > 2 * len(members):
                src, dst = build_spanning_stars(src, dst).values()
        yield pa.record_batch(build_spanning_stars(src, dst))
