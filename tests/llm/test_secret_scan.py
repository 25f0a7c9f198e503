"""Tests for rule findings against reference regexes, and for the classifier on held-out data.

Every key, token and password in this file is made up for the tests.
"""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    generate_text,
    collect_records,
    read_sample_table,
    sha256,
    add_conflicting_columns,
)
from tests.support import rows, get_sample_dir
from wattledger.llm import queries
from wattledger.llm.char_cnn import CharCnn, encode
from wattledger.llm.frames import read_table
from wattledger.llm.secret_labels import bootstrap_findings
from wattledger.llm.secret_patterns import find_secrets_and_candidates
from wattledger.llm.secret_scan import redact_text, scan_secrets, train_secret_model

SECRET_NAME_PATTERN = "(?ai:password|passwd|secret|token|api_?key)"
RULES = {
    "assign": (
        SECRET_NAME_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
HEX = "0123456789abcdef" * 2
KEY = "ghp_R7kq2ZxV9mTb4LwY8cNd1HsF6gJp3EuA5oXi"
FRAGMENTS = [
    "ToKen",
    "to\u212aen",
    "api_key",
    "AKIA",
    "ABC123",
    HEX[:16],
    *"=: '\"é😀.x\n",
]


def reference_findings(text: str) -> list[tuple]:
    findings = [
        (kind, *match.span(1))
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


@pytest.fixture(scope="module")
def model(spark):
    documents = read_table(spark, get_sample_dir("sf0.01"), "documents")
    return train_secret_model(
        bootstrap_findings(add_conflicting_columns(documents, "seed"))
    )


@settings(deadline=None, max_examples=500, derandomize=True)
@given(st.lists(st.sampled_from([*FRAGMENTS, "secret="]), max_size=25).map("".join))
def test_rule_findings_match_reference_regexes(text):
    assert sorted(find_secrets_and_candidates(text)[0]) == sorted(
        reference_findings(text)
    )


def test_gradients_match_finite_differences():
    examples = [("key = ", KEY, " and"), ("the ", "a_plain_name", "")]
    labels = np.array([1, 0])
    initial_network = CharCnn.untrained(np.random.default_rng(1))
    network = CharCnn(
        *[weight.astype(float) for weight in vars(initial_network).values()]
    )

    def compute_loss() -> float:
        return np.logaddexp(0, network.logits(examples) * (1 - 2 * labels)).mean()

    gradients = network.gradients(encode(examples)[0], labels)
    for weight, gradient in zip(vars(network).values(), gradients):
        loss_before = compute_loss()
        delta = 1e-7 * np.random.default_rng(2).normal(size=weight.shape)
        weight += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )


def test_threshold_meets_target_recall_and_probabilities_are_calibrated(spark, model):
    assert model.recall >= 0.97 and model.precision >= 0.98
    holdout_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(-n, generate_text(n, 50)) for n in range(1, 500)]
    )
    baseline_findings = collect_records(bootstrap_findings(holdout_df.limit(0)))
    findings = [
        row
        for row in collect_records(bootstrap_findings(holdout_df))
        if row not in baseline_findings
    ]
    probabilities = model.probabilities([tuple(row.values())[:3] for row in findings])
    is_secret = np.array([row["secret"] for row in findings])
    assert (probabilities[is_secret] >= model.threshold).mean() > 0.93
    assert (probabilities[~is_secret] >= model.threshold).mean() < 0.01
    assert ((probabilities - is_secret) ** 2).mean() < 0.02


def test_edge_case_texts_are_fully_scanned_and_redacted(spark, model):
    long_text = generate_text(1, 100_000)
    clean_text = "see docs/getting-started/installation or 4111111111111111"
    expected_redactions = {
        None: None,
        "": "",
        clean_text: clean_text,
        f'😀 token = "{HEX}"': '😀 token = "[REDACTED]"',
        f"{HEX} and {KEY}.": "[REDACTED] and [REDACTED].",
        f"{long_text} {KEY}": f"{long_text} [REDACTED]",
        "plain_" * 5000 + KEY * 2: "[REDACTED]",
    }
    input_rows = [*enumerate(expected_redactions), *[(None, f"x {KEY}")] * 2]
    documents = add_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, input_rows), "findings"
    )
    actual = collect_records(documents.select(redact_text("text", model).alias("text")))
    assert [row["text"] for row in actual] == [
        *expected_redactions.values(),
        *["x [REDACTED]"] * 2,
    ]
    spans = (
        scan_secrets(documents, model)
        .filter("doc_id IN (3, 4)")
        .selectExpr("inline(findings)")
    )
    expected = [("assign", 11, 43), ("hex", 0, 32), ("hex", 11, 43), ("model", 37, 77)]
    assert rows(spans, "kind", "start", "end") == expected


def test_report_lists_all_rule_findings_and_none_for_clean_documents(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_table("documents")}
    actual = rows(queries.secret_findings(spark, get_sample_dir("sf0.01")))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = reference_findings(texts[doc_id])
        expected_spans = ",".join(":".join(map(str, finding)) for finding in expected)
        assert counts == [
            sum(finding[0] == kind for finding in expected) for kind in RULES
        ]
        assert (digest, spans) == (sha256(expected_spans), expected_spans)


def test_training_accepts_empty_corpus_but_rejects_single_class_labels(spark):
    documents = create_df(spark, DOCUMENTS_SCHEMA, [])
    findings = bootstrap_findings(documents)
    assert collect_records(scan_secrets(documents, train_secret_model(findings))) == []
    with pytest.raises(ValueError, match="too few"):
        train_secret_model(findings.filter("secret"))
