"""Column expressions for document-level text statistics, all near-linear in text length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.binding import let
from wattledger.llm.words import WORD_PATTERN, null_to_empty, split_words

NGRAM_SIZE = 5

# The regex character class matched by each count.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
}

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

# Maps each feature to its (numerator, denominator) count columns.
RATIO_DEFINITIONS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct with one field for each of the `COUNT_COLUMNS`.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier one. Repeated words
    are those covered by an n-gram of `NGRAM_SIZE` words that occurs more than once in the text.
    """
    text = null_to_empty(text)

    def build_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_ngram_hashes(tokens), _count_repeated_ngram_words),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_lines": F.size(lines),
        }
        for name, pattern in _CHARACTER_CLASSES.items():
            counts[name] = F.regexp_count(text, F.lit(pattern))
        return F.struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda tokens: let(nonblank_lines, lambda lines: build_counts(tokens, lines)),
    )


def ratio_columns() -> dict[str, Column]:
    """Build the `RATIO_DEFINITIONS` expressions over `COUNT_COLUMNS`; division by zero gives 0."""
    return {
        name: F.zeroifnull(F.try_divide(*counts))
        for name, counts in RATIO_DEFINITIONS.items()
    }


def _ngram_hashes(tokens: Column) -> Column:
    first_words = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - NGRAM_SIZE + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *[tokens[i + k] for k in range(1, NGRAM_SIZE)]
        ),
    )


def _count_repeated_ngram_words(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate hashes adjacent. The sort is skipped if all hashes are distinct.
    """
    ngrams = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))
    )
    num_covered = let(
        let(F.sort_array(ngrams), _repeated_ngram_offsets), _count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), num_covered
    ).otherwise(0)


def _repeated_ngram_offsets(windows: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["hash"].isin(
            *[F.get(windows, i + delta)["hash"] for delta in (-1, 1)]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    newly_covered = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(NGRAM_SIZE)),
    )
    return F.aggregate(newly_covered, F.lit(0), lambda acc, x: acc + x)
