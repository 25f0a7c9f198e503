"""Test targets against a water-filling reference, and positions against schedule integrals."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_df,
    collect_records,
    uses_python_udf,
    read_sample_table,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows, get_sample_dir
from wattledger.llm import queries
from wattledger.llm.curriculum import Curriculum, assign_schedules_round_robin
from wattledger.llm.words import word_count

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def reference_token_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = [source for source in weights if shares[source] > 2 * sizes[source]]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_mix_matches_targets(plan: list[dict], documents: list[dict]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in documents:
        sizes[row["source"]] += len(split_words(row["text"]))
    targets = reference_token_targets(sizes)
    assert len(plan) == len(documents)
    for row in plan:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        max_doc_size = max(row["size"] for row in plan if row["source"] == source)
        assert abs(sampled_sizes[source] - target) <= max_doc_size / 2 + 1e-6


def test_curriculum_mix_meets_source_targets(spark, capsys):
    mix = queries.curriculum_mix(spark, get_sample_dir("sf0.01"))
    assert_mix_matches_targets(collect_records(mix), read_sample_table("documents"))
    assert not uses_python_udf(mix, capsys)


def test_edge_case_mix_is_independent_of_partitioning(spark, as_if_large, configure):
    sources = ["b", "", None, "Z", "😀", "\uff5e"]
    input_rows = [
        (n, "w " * (n % 7 * (1 + n % 6) ** 2), sources[n % 6]) for n in range(120)
    ]
    input_rows += [
        (None, "a b", "b"),
        (5, "x y z", "Z"),
        (5, "x y z", "Z"),
        (7, None, "no words"),
    ]
    input_rows += [(8, "long " * 20_000, "b")]
    documents = add_conflicting_columns(
        create_df(spark, SOURCE_DOCUMENTS_SCHEMA, input_rows), "position", "target"
    )

    def build_curriculum(num_partitions: int) -> Curriculum:
        schedules = assign_schedules_round_robin(documents, queries.SCHEDULES)
        return Curriculum(
            documents.repartition(num_partitions), schedules, word_count("text")
        )

    baseline = build_curriculum(1)
    plan = collect_records(baseline.plan())
    order = collect_records(baseline.training_order())
    assert_mix_matches_targets(plan, collect_records(documents))
    assert sum(len(split_words(row["text"])) for row in order) == sum(
        row["taken"] for row in plan
    )
    assert list(order[0]) == documents.columns and order[0]["position"] == "extra"
    configure("spark.sql.shuffle.partitions", "17")
    assert collect_records(build_curriculum(3).training_order()) == order


def test_positions_follow_inverse_cdf_of_schedule(spark):
    documents = spark.range(3000).selectExpr("id AS doc_id", "string(id % 5) AS source")
    schedules = [
        ("0", [0.0, 2.0]),
        ("1", [1.0]),
        ("2", [0.0, 0.0, 4.0]),
        ("3", [0.0, None]),
    ]
    mix = Curriculum(
        documents, create_df(spark, SCHEDULES_SCHEMA, schedules), F.lit(1), budget=0.9
    )
    actual = rows(mix.plan().select("source", F.explode("positions")))
    inverse_cdfs = {
        "0": lambda x: x**0.5,
        "1": lambda x: x,
        "2": lambda x: 0.5 + x**0.5 / 2,
    }
    assert {source for source, _ in actual} == set(inverse_cdfs)
    for name, inverse_cdf in inverse_cdfs.items():
        expected = [inverse_cdf((n + 0.5) / 900) for n in range(900)]
        assert [
            position for source, position in actual if source == name
        ] == pytest.approx(expected)
    order = [row["source"] for row in collect_records(mix.training_order())]
    assert Counter(order[:675]) == {"0": 225, "1": 450}


def test_empty_input_returns_no_rows(spark):
    documents = create_df(spark, SOURCE_DOCUMENTS_SCHEMA, [])
    mix = Curriculum(
        documents, assign_schedules_round_robin(documents, [[1]]), word_count("text")
    )
    assert collect_records(mix.plan()) == collect_records(mix.training_order()) == []
