"""Quality filtering with fixed base rules, followed by a decision list learned from labels.

Evaluation is a single projection of Spark expressions, so no text is shuffled or leaves the JVM.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.decision_list import DecisionList, learn_decision_list
from wattledger.llm.frames import (
    ROW_COLUMN,
    bounded_sample,
    store,
    unwrap_rows,
    wrap_rows,
)
from wattledger.llm.text_statistics import (
    COUNT_COLUMNS,
    RATIO_DEFINITIONS,
    ratio_columns,
    text_counts,
)


@dataclass(frozen=True)
class BaseRules:
    """Label-independent thresholds that reject documents with too few words or too much repetition."""

    min_words: int = 10
    max_repeat_percent: int = 20

    def failed(self) -> Column:
        """Return a boolean column that is true when a row's text counts violate a rule."""
        num_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * num_words
        )
        return (num_words < self.min_words) | is_repetitive


def learn_quality_rules(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    base: BaseRules = BaseRules(),
    max_examples: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Learn rules that identify the documents labeled 0 among those that pass the `base` rules.

    At most `max_examples` labels are used, which bounds both the broadcast size and the statistics
    collected to the driver. Labels with a null id or value are ignored, and duplicate rows count as
    separate examples. Without enough examples of both classes, the list is empty and rejects nothing.
    """
    targets_df = labels_df.select(
        F.col(id_column).alias("id"), (F.col(label_column) == 0).alias("bad")
    )
    sampled_df = F.broadcast(bounded_sample(targets_df.dropna(), max_examples))
    texts_df = documents_df.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text")
    )
    stats_df = _compute_text_stats(texts_df.join(sampled_df, "id"), "id", "bad").filter(
        ~base.failed()
    )
    examples = bounded_sample(
        store(stats_df.select("id", "bad", *RATIO_DEFINITIONS)), max_examples
    ).collect()
    features = {
        name: np.array([row[name] for row in examples]) for name in RATIO_DEFINITIONS
    }
    return learn_decision_list(
        features, np.array([row.bad for row in examples], dtype=bool)
    )


def evaluate_quality(
    documents_df: DataFrame,
    rules: DecisionList,
    *,
    base: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add the text count columns, `base_failed`, `kept` and the first matching learned `rule`.

    Each row is evaluated independently on its full text, so duplicate rows get the same result and
    other columns may be null. Null or empty text has no words and fails the base rules.
    """
    evaluated_df = _apply_quality_rules(documents_df, rules, base, text_column)
    return unwrap_rows(evaluated_df, *COUNT_COLUMNS, "base_failed", "kept", "rule")


def drop_low_quality(
    documents_df: DataFrame,
    rules: DecisionList,
    *,
    base: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with their columns unchanged."""
    return unwrap_rows(
        _apply_quality_rules(documents_df, rules, base, text_column).filter("kept")
    )


def _apply_quality_rules(
    documents_df: DataFrame, rules: DecisionList, base: BaseRules, text_column: str
) -> DataFrame:
    stats_df = _compute_text_stats(
        wrap_rows(documents_df, text=F.col(text_column)), ROW_COLUMN
    )
    evaluated_df = stats_df.withColumns(
        {"base_failed": base.failed(), "rule": rules.first_match()}
    )
    return evaluated_df.withColumn("kept", ~F.col("base_failed") & F.isnull("rule"))


def _compute_text_stats(texts_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Compute the count and ratio columns for `text`.

    The generator blocks predicate pushdown, so later filters cannot make Spark recompute the counts.
    """
    counts = F.inline_outer(F.array(text_counts("text")))
    return texts_df.select(*passthrough_columns, counts).withColumns(ratio_columns())
