"""Test each stage on the previous stage's output. Injected documents and secrets are synthetic."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    create_df,
    generate_text,
    collect_records,
    read_sample_table,
    add_conflicting_columns,
    split_words,
)
from tests.support import get_sample_dir
from wattledger.llm.frames import store

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs) -> list[list[dict]]:
    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, docs, get_sample_dir("sf0.01")))
        files = sorted(docs.inputFiles())
        results.append(
            [row for file in files for row in pq.read_table(file).to_pylist()]
        )
    return results


def test_each_stage_transforms_its_input(spark):
    injected_texts = {
        -1: None,
        -2: "",
        -3: "$$$ ".join(split_words(generate_text(1, 80))),
        -4: generate_text(2, 3000),
        -5: generate_text(2, 3000) + " end",
        -6: generate_text(3, 80) + " password: made-up-4-tests",
        None: generate_text(4, 80),
    }
    input_rows = [tuple(row.values()) for row in read_sample_table("documents")]
    input_rows += [
        (doc_id, text, None, None, None) for doc_id, text in injected_texts.items()
    ] * 2
    docs = add_conflicting_columns(
        create_df(spark, CORPUS_SCHEMA, input_rows),
        "kept",
        "findings",
        "position",
        "length",
    )
    filtered, deduplicated, redacted, mixed, packed = collect_stage_results(spark, docs)

    def count_ids(records: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in records)

    assert [count_ids(filtered)[doc_id] for doc_id in injected_texts] == [
        0,
        0,
        0,
        2,
        2,
        2,
        2,
    ]
    assert [count_ids(deduplicated)[doc_id] for doc_id in injected_texts] == [
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert len({row["text"] for row in deduplicated}) == len(deduplicated) > 700
    assert count_ids(redacted) == count_ids(deduplicated)
    changed = {row["doc_id"]: row for row in redacted if row not in deduplicated}
    assert changed[-6]["text"].endswith(" password: [REDACTED]")
    assert all(row["n_chars"] == len(row["text"]) for row in changed.values())
    assert len(changed) < 30
    word_counts = [
        sum(len(split_words(row["text"])) for row in records)
        for records in (redacted, mixed)
    ]
    assert (
        1.47 < word_counts[1] / word_counts[0] < 1.53
        and max(count_ids(mixed).values()) == 2
    )
    assert count_ids([piece for piece in packed if piece["piece"] == 0]) == count_ids(
        mixed
    )
    sampled_once = {doc_id for doc_id, count in count_ids(mixed).items() if count == 1}
    mix_positions = {
        row["doc_id"]: i for i, row in enumerate(mixed) if row["doc_id"] in sampled_once
    }
    packed.sort(key=lambda piece: piece["sequence_id"])
    first_positions = [
        mix_positions[p["doc_id"]]
        for p in packed
        if p["offset"] == 0 and p["doc_id"] in mix_positions
    ]
    assert first_positions == sorted(first_positions) and len(first_positions) > 50


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_df(spark, CORPUS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert collect_records(corpus_pipeline.run(spark, str(tmp_path))) == []
