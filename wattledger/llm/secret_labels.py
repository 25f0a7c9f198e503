"""Weakly supervised training data for the secret model, built from an unlabelled corpus.

The corpus provides the high-confidence labels: rule matches are positives, and candidates that look
like words or numbers are negatives. Synthetic keys and hard negatives, embedded in words from the
corpus, cover formats that no rule matches. None of the generated values is a real credential.
"""

import re
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import bounded_sample
from wattledger.llm.secret_patterns import find_secrets_and_candidates
from wattledger.llm.secret_scan import extract_span_with_context
from wattledger.llm.words import null_to_empty

_COLUMN_TYPES = {
    "before": pa.string(),
    "value": pa.string(),
    "after": pa.string(),
    "secret": pa.bool_(),
}

# Alphabets and public prefixes of common key formats.
_ALPHANUMERIC = string.ascii_letters + string.digits
_KEY_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    "0123456789ABCDEF",
)
_KEY_PREFIXES = (
    "ghp_",
    "glpat-",
    "sk_live_",
    "sk-",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
)

# Variable names for secret and non-secret values, and assignment formats as (prefix, suffix).
_SECRET_NAMES = (
    "password",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "auth",
    "credential",
    "key",
)
_NON_SECRET_NAMES = (
    "name",
    "id",
    "url",
    "path",
    "date",
    "version",
    "title",
    "phone",
    "see",
    "order",
)
_ASSIGNMENT_FORMATS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ('": "', '",'),
    ("='", "'"),
)

# Filler for documents that have too few words of their own.
_FILLER_TEXT = "the annual report describes general information about international electricity markets"

_LETTER_BESIDE_DIGIT_OR_CAPITAL = re.compile(
    r"(?=[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z])"
)


def bootstrap_findings(
    documents: DataFrame,
    *,
    max_documents: int = 3000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build labelled findings (`before`, `value`, `after`, `secret`) from up to `max_documents` ids.

    Also adds `max_documents // 6` synthetic positive/negative pairs that need no source document, so
    even an empty corpus yields enough training data. Rows with a null id are not sampled.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    sampled_ids = F.broadcast(
        bounded_sample(texts.select("id").dropna(), max_documents)
    )
    seeded_texts = texts.join(sampled_ids, "id", "semi").select(
        F.xxhash64("id").alias("seed"), "text"
    )
    empty_texts = documents.sparkSession.range(0, max_documents // 6, 1, 1).withColumn(
        "text", F.lit("")
    )
    schema = "before string, value string, after string, secret boolean"
    return seeded_texts.union(empty_texts).mapInArrow(_label_batches, schema)


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for seed, text in zip(batch["seed"].to_pylist(), batch["text"].to_pylist()):
            rows += [
                *_extract_observed_examples(text),
                *_generate_synthetic_examples(text, Random(seed)),
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_COLUMN_TYPES)))


def _extract_observed_examples(text: str) -> Iterator[tuple]:
    """Yield labelled examples, skipping ambiguous candidates that look random but match no rule."""
    rule_findings, candidates = find_secrets_and_candidates(text)
    secret_spans = {finding[1:] for finding in rule_findings}
    for span in secret_spans | set(candidates):
        example = extract_span_with_context(text, *span)
        if (
            span in secret_spans
            or len(_LETTER_BESIDE_DIGIT_OR_CAPITAL.findall(example[1])) < 3
        ):
            yield *example, span in secret_spans


def _generate_synthetic_examples(text: str, rng: Random) -> Iterator[tuple]:
    """Yield one positive and one negative, each bare or assigned, with context sampled from `text`."""
    vocabulary = text.split() + _FILLER_TEXT.split()
    for is_secret in (True, False):
        before = " ".join([*rng.choices(vocabulary, k=rng.choice((0, 1, 6, 6, 6))), ""])
        after = " ".join(["", *rng.choices(vocabulary, k=rng.choice((0, 3, 3, 3)))])
        is_assigned = rng.random() < 0.5
        if is_assigned:
            name = rng.choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES)
            prefix, suffix = rng.choice(_ASSIGNMENT_FORMATS)
            before += rng.choice((name, name, name.upper())) + prefix
            after = suffix + after
        value = (
            _generate_random_key(rng, is_assigned)
            if is_secret
            else _generate_hard_negative(rng, vocabulary)
        )
        yield before, value, after, is_secret


def _generate_random_key(rng: Random, allow_short: bool) -> str:
    if allow_short and rng.random() < 0.25:
        return "".join(rng.choices(_ALPHANUMERIC + "!#$%&*", k=rng.randint(8, 20)))
    body = "".join(rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(20, 48)))
    return rng.choice(_KEY_PREFIXES) + body if rng.random() < 0.4 else body


def _generate_hard_negative(rng: Random, vocabulary: list[str]) -> str:
    """Generate a non-secret value such as an identifier, path, URL, number, date or version."""
    ascii_words = [
        word
        for word in rng.choices(vocabulary, k=12)
        if word.isascii() and word.isalpha()
    ]
    words = (ascii_words + _FILLER_TEXT.split())[: rng.randint(3, 5)]

    def random_digits(*widths: int) -> list[str]:
        return ["".join(rng.choices(string.digits, k=width)) for width in widths]

    return rng.choice(
        (
            rng.choice(("", "_", "-", ".", "/")).join(words),
            rng.choice(("", "_")).join(words).upper(),
            "".join(word.capitalize() for word in words),
            "-".join(words + random_digits(4)) + rng.choice(("", ".html", ".pdf")),
            f"//{words[0]}.example.org/{'/'.join(words[1:] + random_digits(rng.randint(1, 6)))}",
            rng.choice(("", "-")).join(random_digits(4, 4, 4, 4)),
            "+" + "-".join(random_digits(2, 3, 3, 4)),
            "-".join(random_digits(4, 2, 2)),
            ".".join(random_digits(3, 2, 3, 2)),
            rng.choice("-_x0") * rng.randint(16, 48),
        )
    )
