"""Test token ids against the reference tokenizer, and packing with an exact round trip."""

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    collect_records,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import rows, get_sample_dir
from wattledger.llm import queries
from wattledger.llm.frames import write_order_key
from wattledger.llm.packing import VectorBestFit, assemble_sequences, pack_pieces
from wattledger.llm.tokens import (
    TextEncoder,
    default_tokenizer_file,
    tokenize_into_chunks,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"))


def reference_pieces(tokenizer, text: str | None) -> list[tuple]:
    ids = np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
    )
    pieces = np.split(ids, range(len(ids) % 1024 or 1024, len(ids), 1024))
    starts = accumulate(map(len, pieces), initial=0)
    return [
        (n, start, len(p), p.tobytes())
        for n, (start, p) in enumerate(zip(starts, pieces))
    ]


def validate_packed_sequences(pieces: list[dict]) -> dict[int, list[int]]:
    lengths = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (
            piece["offset"]
            == sum(lengths[piece["sequence_id"]])
            <= 1024 - piece["length"]
        )
        lengths[piece["sequence_id"]].append(piece["length"])
    return lengths


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    text=st.text(
        st.characters(max_codepoint=0x2100) | st.sampled_from(" \n\t's1a\x1c\x85\xa0")
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(tokenizer, encoder, text):
    assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_matches_tokenizer_on_common_characters_and_edge_cases(
    tokenizer, encoder
):
    texts = [f"a{c}{c} {c}1{c}.  {c}'s" for c in map(chr, range(0x2200))]
    for text in [*texts, "a<|endoftext|>b", " " * 100_000, "z" * 100_000, "日本語 😀"]:
        assert (
            encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encoder_supports_word_bpe_tokenizer():
    file = Path(default_tokenizer_file()).with_name("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(str(file))
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert (
        TextEncoder(file.read_text(encoding="utf-8")).encode("Two  Words") == expected
    )


@pytest.mark.parametrize("fit", ["residual_norm", "dot_product"])
def test_packing_respects_all_capacity_limits(fit):
    lengths = np.sort(np.random.default_rng(1).geometric(0.03, 3000).clip(max=100))[
        ::-1
    ]
    sequences, _ = VectorBestFit(100, 4, 5000, (1, 1, 1), fit).place(lengths)
    tokens, documents, attention = (
        np.bincount(sequences, lengths**power) for power in (1, 0, 2)
    )
    assert tokens.max() <= 100 and documents.max() == 4
    assert attention[documents > 1].max() <= 5000 < attention.max()
    assert len(tokens) < 1.25 * lengths.sum() / 100


def test_weights_and_fit_metric_determine_sequence_assignment():
    def assign_last_piece(**options) -> int:
        return VectorBestFit(100, 4, **options).place(np.array([90, 40, 40, 5]))[0][-1]

    assert assign_last_piece(weights=(1, 0, 0)) == 0
    assert assign_last_piece(weights=(0, 1, 0)) == 1
    assert assign_last_piece(weights=(1, 0, 0), fit="dot_product") == 1
    assert assign_last_piece(max_attention=8110) == 1


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    input_rows = [
        (1, None),
        (2, ""),
        (3, " a" * 1023),
        (4, " a" * 1024),
        (5, generate_text(1, 20_000)),
    ]
    input_rows += [(None, "no id")] + [(6, "the same row")] * 40
    pieces = tokenize_into_chunks(
        add_conflicting_columns(
            create_df(spark, DOCUMENTS_SCHEMA, input_rows), "length"
        )
    )
    packed = pack_pieces(
        add_conflicting_columns(pieces.drop("start"), "offset", "pool"), pool_size=10
    )
    packed_rows = collect_records(packed)
    sequences = dict(rows(assemble_sequences(packed), "sequence_id", "ids"))
    validate_packed_sequences(packed_rows)
    actual = [
        (
            p["doc_id"],
            p["piece"],
            sequences[p["sequence_id"]][4 * p["offset"] :][: 4 * p["length"]],
        )
        for p in packed_rows
    ]
    expected = [
        (doc_id, p[0], p[3])
        for doc_id, text in input_rows
        for p in reference_pieces(tokenizer, text)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_packed_pieces_match_reference_with_low_padding(spark, tokenizer):
    actual = collect_records(queries.packed_pieces(spark, get_sample_dir("sf0.01")))
    expected = [
        (row["doc_id"], *piece[:3], zlib.crc32(piece[3]))
        for row in read_sample_table("documents")
        for piece in reference_pieces(tokenizer, row["text"])
    ]
    assert sorted(tuple(row.values())[:5] for row in actual) == sorted(expected)
    assert (
        len(validate_packed_sequences(actual))
        <= 1.01 * sum(row["length"] for row in actual) / 1024
    )


def test_packing_preserves_order_to_within_pool_size(spark, as_if_large):
    lengths = np.random.default_rng(2).geometric(0.003, 2000).clip(max=1024).tolist()
    input_rows = [*enumerate(lengths), *[(None, 7)] * 200]
    pieces = add_conflicting_columns(
        create_df(spark, "position long, length long", input_rows), "pool", "group_size"
    )
    packed_rows = collect_records(
        pack_pieces(pieces.repartition(5), pool_size=200, order=["position"])
    )
    assert (
        len(validate_packed_sequences(packed_rows))
        <= 1.03 * sum(length for _, length in input_rows) / 1024
    )
    packed_rows.sort(key=lambda piece: (piece["sequence_id"], piece["offset"]))
    positions = [piece["position"] for piece in packed_rows]
    assert positions[:200] == [None] * 200 and sorted(positions[200:]) == list(
        range(2000)
    )
    assert max(abs(position - i) for i, position in enumerate(positions[200:])) < 200
    first_positions = [
        piece["position"] for piece in packed_rows[200:] if piece["offset"] == 0
    ]
    assert first_positions == sorted(first_positions)


def test_write_order_key_preserves_sort_order(spark, tmp_path):
    numbers = add_conflicting_columns(
        spark.range(0, 500, numPartitions=4).toDF("n"), "_metadata"
    )
    numbers.write.option("maxRecordsPerFile", 50).parquet(str(tmp_path / "sorted"))
    for df in (numbers, spark.read.parquet(str(tmp_path / "sorted"))):
        keyed_df = df.select("n", write_order_key(df).alias("place"))
        assert [row["n"] for row in collect_records(keyed_df.orderBy("place"))] == list(
            range(500)
        )


@pytest.mark.parametrize("order", [(), ("place",)])
def test_empty_input_returns_no_rows(spark, order):
    assert (
        collect_records(
            queries.packing_layout(
                create_df(spark, f"{DOCUMENTS_SCHEMA}, place int", []), order
            )
        )
        == []
    )
