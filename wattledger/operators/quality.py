"""Data quality checks and summaries for stored tables, since Parquet enforces no constraints."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import materialize
from wattledger.functions import day_sets
from wattledger.operators.dimensions import date_bounds
from wattledger.schemas import FACT_KEY, STAGING_KEY

ALL = "ALL"

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 500


def check_constraints(
    states: DataFrame, facts: DataFrame, weather: DataFrame, staged: DataFrame
) -> DataFrame:
    """Count violations of each primary key, unique, not-null and foreign key rule (0 if none)."""
    checks = [
        _check_state_dim(states),
        _check_daily_facts("fact_state_daily", facts, FACT_KEY, "state_id", states),
        _check_daily_facts("fact_weather_daily", weather, FACT_KEY, "state_id", states),
        _check_daily_facts("staged_rows", staged, STAGING_KEY, "state_name", states),
    ]
    return reduce(lambda acc, check: acc.union(check), checks)


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*map(F.isnull, columns))


def _count_violations(
    table_name: str, df: DataFrame, rows_checked: Column, **rules: Column
) -> DataFrame:
    counts = {"rows_checked": rows_checked, **rules}
    return (
        df.agg(*(F.zeroifnull(count).alias(name) for name, count in counts.items()))
        .unpivot("rows_checked", list(rules), "rule", "violations")
        .select(
            F.lit(table_name).alias("table_name"), "rule", "rows_checked", "violations"
        )
    )


def _check_state_dim(states: DataFrame) -> DataFrame:
    return _count_violations(
        "dim_state",
        states,
        F.count("*"),
        primary_key=F.count("*") - F.count_distinct(F.struct("state_id")),
        unique_name=F.count("*") - F.count_distinct(F.struct("state_name")),
        not_null=F.count_if(_any_null(["state_id", "state_name", "region_code"])),
    )


def _check_daily_facts(
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    state_key: str,
    states: DataFrame,
) -> DataFrame:
    """Check a daily table's constraints, shuffling dates as bitmasks instead of one row each."""
    epoch_day = F.unix_date("report_date")
    row_count = F.col("size")
    day_bit = day_sets.day_bitmask(F.zeroifnull(epoch_day))
    known_states = states.select(state_key, F.lit(True).alias("is_known")).distinct()
    block_counts = (
        df.groupBy(
            state_key, day_sets.block(epoch_day), _any_null(key_cols).alias("has_null")
        )
        .agg(F.count("*").alias("size"), F.bit_count(F.bit_or(day_bit)).alias("keys"))
        .join(known_states, state_key, "left")
    )
    return _count_violations(
        table_name,
        block_counts,
        F.sum(row_count),
        primary_key=F.sum(row_count - F.col("keys")),
        not_null=F.sum(F.when(F.col("has_null"), row_count)),
        state_reference=F.sum(F.when(F.isnull("is_known"), row_count)),
    )


def load_summary(table_name: str, df: DataFrame, states: DataFrame) -> DataFrame:
    """Return a fact table's row count, state count and date range by region and overall (`ALL`)."""
    per_state = df.groupBy("state_id").agg(
        F.count("*").alias("row_count"), *date_bounds()
    )
    grouped_by_region = per_state.join(states, "state_id", "left").groupBy(
        "grid_code", "region_code"
    )

    def build_aggregates(state_count: Column) -> list[Column]:
        return [
            F.zeroifnull(F.sum("row_count")).alias("row_count"),
            F.zeroifnull(state_count).alias("state_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]

    region_totals = materialize(
        grouped_by_region.agg(*build_aggregates(F.count("state_id")))
    )
    grand_total = region_totals.agg(
        F.lit(ALL).alias("grid_code"),
        F.lit(ALL).alias("region_code"),
        *build_aggregates(F.sum("state_count")),
    )
    return (
        region_totals.filter(F.col("grid_code").isNotNull())
        .union(grand_total)
        .select(F.lit(table_name).alias("table_name"), "*")
    )


def approx_peak_shortfall(facts: DataFrame) -> DataFrame:
    """Summarize how often and how far peak demand exceeds peak met, by grid and overall (`ALL`)."""
    shortfall = (F.col("peak_demand_mw") - F.col("peak_met_mw")).cast("double")
    shortfalls = facts.select("grid_code", shortfall.alias("shortfall"))
    positive_shortfall = F.when(F.col("shortfall") > 0, F.col("shortfall"))
    quantiles = F.percentile_approx(positive_shortfall, [0.5, 0.95], _QUANTILE_ACCURACY)
    aggregates = [
        F.count("shortfall").alias("rows_with_peak"),
        F.count(positive_shortfall).alias("rows_with_shortfall"),
        F.max(positive_shortfall).alias("max_shortfall_mw"),
        quantiles[0].alias("p50_shortfall_mw"),
        quantiles[1].alias("p95_shortfall_mw"),
    ]
    grand_total = shortfalls.agg(F.lit(ALL).alias("grid_code"), *aggregates)
    return shortfalls.groupBy("grid_code").agg(*aggregates).union(grand_total)
