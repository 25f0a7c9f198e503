"""Tests for SimHash, Golay keys and connected components against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    reference_connected_components,
    reference_simhash,
    generate_text,
    collect_records,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import rows, get_sample_dir
from wattledger.llm import queries
from wattledger.llm.components import LINKS_SCHEMA, connected_components
from wattledger.llm.golay import GolayHasher
from wattledger.llm.simhash import NearDuplicates, find_near_duplicate_links, simhash


def are_close(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 3


def test_simhash_matches_reference_on_edge_case_texts():
    texts = [
        "",
        " \x0b\n",
        "One",
        "a  B",
        "É\u00a0É x\x1fy z",
        "a b c d",
        "a b c " * 70_000,
    ]
    for text in [*texts, generate_text(1, 50_003)]:
        assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_fingerprints_within_hamming_distance_three_share_a_key():
    hasher = GolayHasher()
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    for fingerprint in (
        0,
        2**64 - 1,
        *(Random(seed).getrandbits(64) for seed in range(3)),
    ):
        indices, keys = hasher.keys(
            (np.array(flip_masks, np.uint64) ^ np.uint64(fingerprint)).view(np.int64)
        )
        assert len(np.unique(indices[np.isin(keys, keys[indices == 0])])) == len(
            flip_masks
        )


def test_random_fingerprints_rarely_share_a_key():
    _, keys = GolayHasher().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 60 * 20_000 and len(keys) - len(np.unique(keys)) < 50


def test_dense_cluster_components_are_complete_with_small_tiles_and_tasks(
    spark, as_if_large
):
    rng = Random(2)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(30), 4)) - 2**63 for _ in range(400)
    }
    chain = [rng.getrandbits(63)]
    for _ in range(20):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(63), 3)))
    fingerprints = dense_cluster | set(chain) | {5 << 40, 5 << 40 | 15}
    links = find_near_duplicate_links(
        create_df(spark, "fingerprint long", zip(fingerprints)),
        max_distance=3,
        tile_size=20,
    )
    expected = reference_connected_components(fingerprints, are_close)
    assert dict(rows(connected_components(links))) == {
        n: c for n, c in expected.items() if n != c
    }


def test_keys_exceeding_broadcast_threshold_are_not_broadcast(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "10kb")
    fingerprints = spark.range(200).selectExpr(
        "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
    )
    links = find_near_duplicate_links(fingerprints, max_distance=3, tile_size=20)
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert len(rows(connected_components(links))) == 100


def test_connected_components_are_merged_across_tasks(spark):
    nodes = Random(3).sample(range(-20, 20), 24)
    links = [*zip(nodes[:11], nodes[1:12]), *((nodes[12], node) for node in nodes[12:])]
    expected = reference_connected_components(
        nodes, lambda a, b: (a, b) in links or (b, a) in links
    )
    actual = connected_components(
        create_df(spark, LINKS_SCHEMA, links * 2), links_per_task=12
    )
    assert rows(actual) == sorted((n, c) for n, c in expected.items() if n != c)


def test_report_matches_all_pairs_reference(spark):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_sample_table("documents")
    }
    component_ids = reference_connected_components(
        fingerprints, lambda a, b: are_close(fingerprints[a], fingerprints[b])
    )
    expected = sorted(
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    )
    assert rows(queries.simhash_components(spark, get_sample_dir("sf0.01"))) == expected


def test_edge_case_rows_are_deduplicated_to_one_per_component(spark, as_if_large):
    text = generate_text(4, 5000)
    other_text = generate_text(5, 50)
    unique_text = generate_text(6, 50)
    input_rows = [
        (7, text),
        (3, text + " end"),
        (None, text),
        (5, other_text),
        (5, other_text),
        (None, unique_text),
    ]
    input_rows += [(9, None), (8, ""), (10, " ")]
    duplicates = NearDuplicates(
        add_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, input_rows), "fingerprint", "copy"
        )
    )
    actual = set(rows(duplicates.components(), "doc_id", "component_id"))
    assert actual == {
        (7, 3),
        (3, 3),
        (None, 3),
        (5, 5),
        (None, None),
        (9, 8),
        (8, 8),
        (10, 8),
    }
    expected_deduplicated = [
        (*row, "extra")
        for row in [(3, text + " end"), (5, other_text), (8, ""), (None, unique_text)]
    ]
    assert (
        rows(duplicates.survivors(), "doc_id", "text", "fingerprint")
        == expected_deduplicated
    )


def test_skewed_duplicates_are_reduced_before_shuffle(spark, as_if_large, capsys):
    input_rows = [(None, None)] * 600 + [(n, generate_text(n, 30)) for n in range(50)]
    deduplicated_df = NearDuplicates(
        create_df(spark, DOCUMENTS_SCHEMA, input_rows)
    ).survivors()
    deduplicated_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    limit_index = next(
        i
        for i, line in enumerate(plan_lines)
        if "GroupLimit" in line and "Partial" in line
    )
    assert "Exchange" in plan_lines[limit_index - 1] and not any(
        "Join" in line for line in plan_lines[limit_index:]
    )
    assert rows(deduplicated_df) == [(None, None), *input_rows[600:]]


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    documents = create_df(spark, DOCUMENTS_SCHEMA, [])
    duplicates = NearDuplicates(documents)
    assert (
        collect_records(duplicates.components())
        == collect_records(duplicates.survivors())
        == []
    )
    with pytest.raises(ValueError, match="distances"):
        NearDuplicates(documents, max_distance=4)
