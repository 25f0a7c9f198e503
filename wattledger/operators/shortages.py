"""Identify recurring energy shortages and rank candidate states for energy storage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.quantities import rounded_ratio
from wattledger.operators.dimensions import with_state
from wattledger.operators.ordering import number_rows, rank_rows
from wattledger.operators.peaks import load_factor_aggregates, load_factor_value

HOTSPOT_THRESHOLD_PCT = 15


def _aggregate_state_quarters(
    facts: DataFrame, min_pct: float, *aggregates: Column
) -> DataFrame:
    """Aggregate by state and quarter. A null shortage counts as a day without shortage."""
    return (
        facts.groupBy("state_id", F.trunc("report_date", "quarter").alias("quarter"))
        .agg(
            F.count("*").alias("days_in_quarter"),
            F.count_if(F.col("energy_shortage_mu") > 0).alias("shortage_days"),
            *aggregates,
        )
        .withColumn(
            "is_hotspot",
            F.col("shortage_days") * 100 >= F.col("days_in_quarter") * min_pct,
        )
    )


def shortage_hotspots(
    facts: DataFrame, states: DataFrame, min_pct: float = HOTSPOT_THRESHOLD_PCT
) -> DataFrame:
    """Return states and quarters with a shortage on at least `min_pct` percent of reported days."""
    reported_days = F.col("days_in_quarter")
    shortage_days = F.col("shortage_days")
    return with_state(
        _aggregate_state_quarters(facts, min_pct).filter("is_hotspot"), states
    ).select(
        "state_name",
        "quarter",
        reported_days,
        shortage_days,
        rounded_ratio(shortage_days * 100, reported_days, 1).alias(
            "pct_days_with_shortage"
        ),
    )


def shortage_persistence(
    facts: DataFrame, states: DataFrame, min_pct: float = HOTSPOT_THRESHOLD_PCT
) -> DataFrame:
    """Count each state's hotspot quarters and find its longest consecutive streak.

    Together these distinguish structural shortages from occasional ones.
    """
    quarter_window = Window.partitionBy("state_id").orderBy("quarter")
    quarter_index = F.year("quarter") * 4 + F.quarter("quarter")
    hotspot_index = F.col("hot_no")
    is_streak_start = (
        ~F.lag(hotspot_index).over(quarter_window).eqNullSafe(hotspot_index - 1)
    )
    per_state = (
        _aggregate_state_quarters(facts, min_pct)
        .withColumn("hot_no", F.when(F.col("is_hotspot"), quarter_index))
        .withColumn("run_start", F.when(is_streak_start, hotspot_index))
        .withColumn(
            "run_length", hotspot_index - F.max("run_start").over(quarter_window) + 1
        )
        .groupBy("state_id")
        .agg(
            F.count("*").alias("quarters_observed"),
            F.count(hotspot_index).alias("hotspot_quarters"),
            F.zeroifnull(F.max("run_length")).cast("long").alias("longest_run"),
        )
        .transform(with_state, states, "grid_code")
    )
    return rank_rows(
        per_state, ["grid_code"], "hotspot_quarters", descending=True
    ).select(
        "grid_code",
        "state_name",
        "quarters_observed",
        "hotspot_quarters",
        "longest_run",
        F.col("rank").cast("int").alias("rank"),
    )


def storage_candidates(
    facts: DataFrame, states: DataFrame, min_pct: float = HOTSPOT_THRESHOLD_PCT
) -> DataFrame:
    """Rank each grid's states with at least one hotspot quarter, lowest load factor first."""
    load_factor_cols = ("energy_sum", "energy_count", "peak_sum", "peak_count")
    candidates = (
        _aggregate_state_quarters(facts, min_pct, *load_factor_aggregates())
        .groupBy("state_id")
        .agg(
            F.count_if("is_hotspot").alias("hotspot_quarters"),
            *(F.sum(name).alias(name) for name in load_factor_cols),
        )
        .select(
            "state_id", load_factor_value().alias("load_factor"), "hotspot_quarters"
        )
        .filter(F.col("load_factor").isNotNull() & (F.col("hotspot_quarters") > 0))
        .transform(with_state, states, "grid_code")
    )
    sort_keys = ["load_factor", F.desc("hotspot_quarters"), "state_name"]
    return number_rows(candidates, ["grid_code"], sort_keys).select(
        "grid_code",
        "state_name",
        "load_factor",
        "hotspot_quarters",
        F.col("position").cast("int").alias("priority"),
    )
