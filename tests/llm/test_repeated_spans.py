"""Test induced suffix sorting and repeated span removal against brute-force references."""

import tracemalloc
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    reference_span_removal,
    generate_text,
    collect_records,
    read_sample_table,
    sha256,
    add_conflicting_columns,
)
from tests.support import rows, get_sample_dir
from wattledger.llm import queries
from wattledger.llm.induced_sort import build_suffix_array
from wattledger.llm.repeated_spans import remove_repeated_spans
from wattledger.llm.spill import ScratchSpace

REPEATED_PHRASES = st.lists(
    st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 9)), max_size=8
)


@settings(deadline=None, max_examples=60, derandomize=True)
@given(phrases=REPEATED_PHRASES, block=st.sampled_from([3, 16, 1000]))
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path_factory, phrases, block):
    text = [symbol for phrase, repeats in phrases for symbol in phrase * repeats] + [0]
    scratch = ScratchSpace(
        str(tmp_path_factory.getbasetemp()), memory_bytes=100, block=block
    )
    suffix_array, lcp = build_suffix_array(np.array(text, np.uint16), scratch)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    assert (suffix_array.tolist(), lcp.tolist()) == (expected, [0, *expected_lcp])


def test_suffix_sort_peak_memory_is_under_half_of_output_size(tmp_path):
    raw = generate_text(1, 60_000).encode() + b"\0"
    text = np.frombuffer(raw, np.uint8).astype(np.uint16)
    build_suffix_array(text[-99:])
    tracemalloc.start()
    suffix_array, lcp = build_suffix_array(
        text, ScratchSpace(str(tmp_path), 1 << 17, block=1 << 12)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < (suffix_array.nbytes + lcp.nbytes) / 2
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
    for a, b, n in zip(
        suffix_array.tolist(), suffix_array[1:].tolist(), lcp[1:].tolist()
    ):
        assert raw[a : a + n] == raw[b : b + n] and raw[a + n] < raw[b + n]
    assert not list(tmp_path.iterdir())


def assert_matches_reference(result, window: int, count: int) -> None:
    actual = collect_records(result)
    removals = [
        ([tuple(span.values()) for span in row["removed"]], row["kept"])
        for row in actual
    ]
    assert len(actual) == count
    assert removals == reference_span_removal([row["text"] for row in actual], window)


def test_edge_case_rows_match_reference(spark):
    passage = "".join(Random(2).choices("abcdefgh", k=400))
    other = generate_text(3, 90)
    texts = [
        None,
        "",
        "short",
        "short",
        f"1{passage}2",
        f"é{passage}è",
        f"3{passage[:399]}4",
    ]
    texts += ["x" * 400, "y" * 401, "ab" * 5000, f"{other}!{other}", passage + other]
    texts += [
        f"{generate_text(4, 11_000)} {other} {generate_text(5, 11_000)}",
        generate_text(4, 11_000)[60_000:],
    ]
    input_rows = [
        *enumerate(texts),
        *[(99, generate_text(6, 99))] * 2,
        (99, generate_text(7, 99)),
        (None, other),
    ]
    documents = add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, input_rows), "kept", "bytes"
    )
    assert_matches_reference(remove_repeated_spans(documents), 400, len(input_rows))


def test_spans_near_window_length_with_arrow_batch_size_one(spark, configure):
    rng = Random(9)

    def make_noise(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnop", k=length))

    passages = [
        make_noise(length) for length in [*range(100, 440, 9), *[399, 400, 401] * 25]
    ]
    texts = [
        f"{make_noise(rng.randrange(300))}{delimiter}{passage}{delimiter}{make_noise(rng.randrange(300))}"
        for passage in passages
        for delimiter in "12"
    ]
    documents = create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    assert_matches_reference(remove_repeated_spans(documents), 400, len(texts))


@pytest.mark.parametrize("window", [5, 32])
def test_skewed_anchors_are_split_without_losing_matches(
    spark, as_if_large, tmp_path, window
):
    rng, passage = Random(window), generate_text(8, 5)

    def make_noise() -> str:
        return "".join(rng.choices("abcdef", k=rng.randrange(30)))

    texts = [
        make_noise() + passage[: rng.randint(20, 40)] + make_noise() for _ in range(150)
    ]
    options = {
        "min_bytes": window,
        "max_variants": 9,
        "scratch": ScratchSpace(str(tmp_path), 999, 256),
    }
    result = remove_repeated_spans(
        create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)), **options
    )
    assert_matches_reference(result, window, len(texts))


def test_deduplicated_bytes_matches_reference(spark):
    documents = read_sample_table("documents", "sf0.001")
    removals = reference_span_removal([row["text"] for row in documents], 400)
    sizes = [len(row["text"].encode()) for row in documents]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for row, size, (spans, remaining_bytes) in zip(documents, sizes, removals)
    ]
    assert rows(queries.deduplicated_bytes(spark, get_sample_dir("sf0.001"))) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(remove_repeated_spans(create_df(spark, DOCUMENTS_SCHEMA, [])))
        == []
    )
