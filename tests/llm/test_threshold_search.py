"""Tests for top-k search with the threshold algorithm against a brute-force reference."""

import math
from random import Random

import numpy as np

from tests.llm.support import create_df, collect_records, add_conflicting_columns
from tests.support import rows
from wattledger.llm import queries
from wattledger.llm.statements import NEAREST_EMBEDDINGS_SQL
from wattledger.llm.threshold_search import SortedListIndex, quantize, top_k

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        matches += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return sorted(matches)


def test_search_terminates_early_and_is_exact_with_ties():
    for bound in (3, 1000):
        vectors = np.random.default_rng(bound).integers(-bound, bound, (3000, 2))
        vectors[0] = 0
        index = SortedListIndex(np.arange(3000), vectors.astype(float))
        actual = [
            m
            for n in range(20)
            for m in index.search(np.array([n]), vectors[[n]] * 1.0, 5)
        ]
        expected = reference_top_k(dict(enumerate(vectors.tolist())), range(20), 5)
        assert sorted(actual) == sorted(
            (query_id, n, score) for query_id, _, n, score in expected
        )
        assert index.rows_scored < 20 * 3000 / 2


def test_top_k_handles_edge_case_vectors_across_blocks(spark):
    rng = Random(1)
    valid_vectors = {
        n: [rng.choice([-0.5, -0.001, 0.0, 0.5]) for _ in range(3)]
        for n in range(-9, 60)
    }
    valid_vectors |= {
        60: [],
        61: [1.0],
        62: [0.1] * 2000,
        63: [3e6 + 0.004, 1.0],
        64: [-3e6, 0.0],
    }
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [9.0]),
    ]
    input_rows = [*valid_vectors.items(), (0, valid_vectors[0]), *invalid_rows]
    vectors = quantize(
        add_conflicting_columns(
            create_df(spark, EMBEDDINGS_SCHEMA, input_rows), "vector"
        )
    )
    quantized = {
        n: [math.floor(256 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    assert rows(top_k(vectors, vectors, 5, block_size=20)) == reference_top_k(
        quantized, quantized, 5
    )


def test_top_k_handles_fewer_than_k_rows_score_overflow_and_empty_input(spark):
    vectors = quantize(create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1e30]), (2, [1.0])]))
    assert rows(top_k(vectors, vectors)) == [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)]
    assert collect_records(top_k(vectors, vectors.limit(0))) == []
    assert collect_records(top_k(vectors.limit(0), vectors.limit(0))) == []
