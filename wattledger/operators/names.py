"""Name normalization rules for source aliases, map labels and non-state entities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.joins import lookup

HISTORY_ALIAS = "history_alias"
REPORT_ALIAS = "report_alias"
MAP_LABEL = "map_label"
NON_STATE = "non_state"


def normalize_names(
    df: DataFrame,
    rules: DataFrame,
    rule_kind: str,
    source_column: str,
    target_column: str = "state_name",
) -> DataFrame:
    """Map `source_column` to `target_column` using `rule_kind` rules; unmatched names pass through.

    Matching is exact and case-sensitive, and rules are not chained.
    """
    name_mapping = rules.filter(F.col("rule_kind") == rule_kind).select(
        F.col("raw_name").alias(source_column), "target_name"
    )
    joined = lookup(df, name_mapping, source_column, "left")
    return joined.withColumn(
        target_column, F.coalesce("target_name", source_column)
    ).drop("target_name")


def resolve_history_names(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Map a historical `raw_name` to `state_name`; set `is_non_state` for utilities and plants."""
    rule_kind = F.col("rule_kind")
    rules_by_name = rules.groupBy("raw_name").agg(
        F.max(F.when(rule_kind == HISTORY_ALIAS, F.col("target_name"))).alias(
            "state_name"
        ),
        F.bool_or(rule_kind == NON_STATE).alias("is_non_state"),
    )
    return (
        lookup(df, rules_by_name, "raw_name", "left")
        .withColumn("state_name", F.coalesce("state_name", "raw_name"))
        .fillna(False, ["is_non_state"])
    )


def find_unmatched_state_rows(df: DataFrame, states: DataFrame) -> DataFrame:
    """Return rows whose `state_name` is not in `states`, which may be a roster or a dimension."""
    return lookup(df, states.select("state_name"), "state_name", "anti")
