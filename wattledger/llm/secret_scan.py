"""Secret detection and redaction using fixed rules and a character-level CNN."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.char_cnn import (
    AFTER,
    BEFORE,
    CharCnn,
    Example,
    fit_char_cnn,
    sigmoid,
)
from wattledger.llm.frames import bounded_sample, store
from wattledger.llm.secret_patterns import (
    KINDS,
    MODEL_KIND,
    find_secrets_and_candidates,
)
from wattledger.llm.words import null_to_empty

# (kind, start, end, probability); the probability is None for rule findings.
Finding = tuple[str, int, int, float | None]

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, probability: double>>"
)
_FINDING_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "probability": pa.float64(),
}
_CANDIDATE_BATCH_SIZE = 4096
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling parameters and decision threshold.

    `recall` and `precision` are measured at that threshold on the holdout set.
    """

    network: CharCnn
    slope: float
    intercept: float
    threshold: float
    recall: float
    precision: float

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the probability that each value is a secret, assuming the training class balance."""
        return sigmoid(self.slope * self.network.logits(examples) + self.intercept)


def train_secret_model(
    findings: DataFrame,
    *,
    min_recall: float = 0.97,
    max_examples: int = 16_000,
    max_value_chars: int = 500,
    seed: int = 0,
) -> SecretModel:
    """Train on at most `max_examples` labelled findings: `before`, `value`, `after`, `secret`.

    A quarter of each class is held out to calibrate the logits with Platt scaling and to select the
    highest threshold that achieves `min_recall`. Rows are deduplicated, and null text is treated as
    empty. Unlabelled rows are dropped. Values longer than `max_value_chars` are also dropped to
    bound the sample size; scanning has no such limit. Raises ValueError if either class has fewer
    than four examples.
    """
    valid_findings = findings.select(
        F.right(null_to_empty("before"), F.lit(BEFORE)).alias("before"),
        null_to_empty("value").alias("value"),
        F.left(null_to_empty("after"), F.lit(AFTER)).alias("after"),
        "secret",
    ).filter(F.isnotnull("secret") & (F.length("value") <= max_value_chars))
    rows = bounded_sample(store(valid_findings.distinct()), max_examples).collect()
    is_secret = np.array([row.secret for row in rows], dtype=bool)
    if min(is_secret.sum(), (~is_secret).sum()) < _HOLDOUT_INTERVAL:
        raise ValueError("too few labelled secrets or harmless values to train on")
    examples = np.array([row[:3] for row in rows], dtype=object)
    is_holdout = (
        np.where(is_secret, np.cumsum(is_secret), np.cumsum(~is_secret))
        % _HOLDOUT_INTERVAL
        == 0
    )
    network = fit_char_cnn(examples[~is_holdout], is_secret[~is_holdout], seed=seed)
    return _calibrate(network, examples[is_holdout], is_secret[is_holdout], min_recall)


def scan_secrets(
    documents: DataFrame, model: SecretModel, text_column: str = "text"
) -> DataFrame:
    """Add a `findings` array of (`kind`, `start`, `end`, `probability`), sorted by start and kind.

    Rule findings are always reported and have a null probability. The model scores all other
    candidates in the full text. Rows are scanned independently without a shuffle, so duplicate rows
    get the same findings and other columns may be null. Null or empty text has no findings.
    """

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_secrets(texts, model), pa.list_(pa.struct(_FINDING_FIELDS))
        )

    return documents.withColumn("findings", scan_udf(null_to_empty(text_column)))


def redact_text(
    text: Column | str, model: SecretModel, placeholder: str = "[REDACTED]"
) -> Column:
    """Replace each merged span of `scan_secrets` findings with `placeholder`, preserving nulls."""

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _detect_secrets(texts, model))
        redacted = [
            _redact_findings(t.as_py(), findings, placeholder) if findings else None
            for t, findings in scanned
        ]
        return pa.array(redacted, pa.string())

    return F.coalesce(redact_udf(null_to_empty(text)), text)


def extract_span_with_context(text: str, start: int, end: int) -> Example:
    """Return (before, value, after) for a span, limited to the network's context window."""
    return (
        text[max(start - BEFORE, 0) : start],
        text[start:end],
        text[end : end + AFTER],
    )


def _detect_secrets(texts: pa.Array, model: SecretModel) -> list[list[Finding]]:
    findings_by_text = [[] for _ in range(len(texts))]

    def iter_candidates() -> Iterator[tuple]:
        for findings, scalar in zip(findings_by_text, texts):
            text = scalar.as_py()
            rule_findings, spans = find_secrets_and_candidates(text)
            findings.extend((*finding, None) for finding in rule_findings)
            for span in set(spans) - {finding[1:] for finding in rule_findings}:
                yield findings, span, extract_span_with_context(text, *span)

    candidates = iter_candidates()
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        probabilities = model.probabilities([example for _, _, example in batch])
        for (findings, span, _), probability in zip(batch, probabilities.tolist()):
            if probability >= model.threshold:
                findings.append((MODEL_KIND, *span, probability))
    return [
        sorted(findings, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))
        for findings in findings_by_text
    ]


def _redact_findings(text: str, findings: list[Finding], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end, _ in findings:
        if start > cursor or not parts:
            parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*parts, text[cursor:]])


def _calibrate(
    network: CharCnn,
    examples: Sequence[Example],
    is_secret: np.ndarray,
    min_recall: float,
) -> SecretModel:
    logits = network.logits(examples)
    slope, intercept = _fit_platt_scaling(logits, is_secret)
    probabilities = sigmoid(slope * logits + intercept)
    threshold = float(
        np.sort(probabilities[is_secret])[
            -max(math.ceil(min_recall * is_secret.sum()), 1)
        ]
    )
    is_flagged = probabilities >= threshold
    recall = float(is_flagged[is_secret].mean())
    precision = float(is_secret[is_flagged].mean())
    return SecretModel(network, slope, intercept, threshold, recall, precision)


def _fit_platt_scaling(
    logits: np.ndarray, is_positive: np.ndarray, steps: int = 2000
) -> list[float]:
    """Fit the Platt scaling slope and intercept, using label smoothing to keep the slope finite.

    Each step uses an upper bound on the Hessian, so unlike Newton's method it cannot overshoot.
    """
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    design_matrix = np.column_stack([logits, np.ones(len(logits))])
    update_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.zeros(2)
    for _ in range(steps):
        coefficients += update_matrix @ (
            targets - sigmoid(design_matrix @ coefficients)
        )
    return coefficients.tolist()
