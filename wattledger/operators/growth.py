"""Energy consumption and growth metrics for grids and states."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattledger.cluster import materialize
from wattledger.functions import dates
from wattledger.functions.quantities import ratio, rounded_ratio
from wattledger.operators.completeness import MIN_REPORTING_SHARE, aggregate_grid_days
from wattledger.operators.dimensions import with_state
from wattledger.operators.joins import lookup
from wattledger.operators.ordering import rank_rows, top_n_per_group

MIN_FULL_YEAR_ROWS = 350

# Just enough precision for a yearly total, so that dividing two totals keeps 16 decimal places.
_YEAR_TOTAL_TYPE = DecimalType(21, 4)
_GROWTH_SCALE = 15


def national_trend(facts: DataFrame) -> DataFrame:
    """Compute each grid's monthly energy and year-on-year growth.

    The baseline is a 12-row lag, so months without facts do not count toward the offset.
    """
    total = F.col("national_energy_met_mu")
    prior = F.col("prior_year_mu")
    grid_window = Window.partitionBy("grid_code").orderBy("month")
    return (
        facts.groupBy("grid_code", F.trunc("report_date", "month").alias("month"))
        .agg(F.sum("energy_met_mu").alias("national_energy_met_mu"))
        .withColumn("prior_year_mu", F.lag(total, 12).over(grid_window))
        .withColumn("yoy_growth_pct", rounded_ratio((total - prior) * 100, prior, 2))
    )


def complete_day_monthly_trend(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Compute the monthly trend per complete day, so that data gaps do not understate growth."""
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy("grid_code").orderBy(month_index).rangeBetween(-12, -12)
    )
    # Cross-multiply the two averages so that equal averages give exactly 0.
    current = F.col("gated_mu") * F.first("complete_days").over(prior_year_window)
    prior = F.first("gated_mu").over(prior_year_window) * F.col("complete_days")
    return (
        aggregate_grid_days(facts, states, min_share=min_share)
        .groupBy("grid_code", F.trunc("report_date", "month").alias("month"))
        .agg(
            F.sum("ungated_mu").alias("ungated_mu"),
            F.sum("national_energy_met_mu").alias("gated_mu"),
            F.count_if("is_complete_day").alias("complete_days"),
        )
        .withColumn("avg_daily_mu", ratio(F.col("gated_mu"), F.col("complete_days")))
        .withColumn("yoy_growth_pct", ratio((current - prior) * 100, prior))
    )


def state_ranking(facts: DataFrame, states: DataFrame, top: int = 10) -> DataFrame:
    """Return each grid's top states by energy consumption, with their share of the grid total.

    States with a null total rank first so that missing data is visible. `top` limits the number of
    rows, not ranks.
    """
    totals = facts.groupBy("state_id").agg(
        F.sum("energy_met_mu").alias("total_energy_met_mu")
    )
    totals = with_state(totals, states, "grid_code")
    energy_desc = F.desc_nulls_first("total_energy_met_mu")
    return (
        top_n_per_group(totals, ["grid_code"], [energy_desc, "state_name"], top)
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("grid_code").orderBy(energy_desc))
        )
        .join(_grid_totals(totals), "grid_code")
        .select(
            "grid_code", "rank", "state_name", "total_energy_met_mu", _national_share()
        )
    )


def _grid_totals(state_totals: DataFrame) -> DataFrame:
    return state_totals.groupBy("grid_code").agg(
        F.sum("total_energy_met_mu").alias("grid_total")
    )


def _national_share() -> Column:
    share = rounded_ratio(F.col("total_energy_met_mu") * 100, F.col("grid_total"), 2)
    return share.alias("pct_share_national")


def growth_leaders(
    facts: DataFrame, states: DataFrame, min_rows: int = MIN_FULL_YEAR_ROWS
) -> DataFrame:
    """Compute each state's mean energy growth between consecutive full financial years."""
    return (
        _state_growth(facts, states, min_rows)
        .filter(F.col("fy_pairs_used") > 0)
        .select("state_name", "fy_pairs_used", "avg_yoy_growth_pct")
    )


def growth_outlook(
    facts: DataFrame, states: DataFrame, min_rows: int = MIN_FULL_YEAR_ROWS
) -> DataFrame:
    """Compute each state's growth rate and rank, doubling time and share of the grid total."""
    growth = F.col("avg_yoy_growth_pct")
    all_states = materialize(_state_growth(facts, states, min_rows))
    rankable_states = lookup(
        all_states.filter(growth.isNotNull()), _grid_totals(all_states), "grid_code"
    )
    return rank_rows(
        rankable_states, ["grid_code"], "avg_yoy_growth_pct", descending=True
    ).select(
        "grid_code",
        "state_name",
        growth,
        F.col("rank").cast("int").alias("growth_rank"),
        F.when(growth > 0, math.log(2) / F.log1p(growth / 100)).alias("doubling_years"),
        _national_share(),
    )


def _state_growth(facts: DataFrame, states: DataFrame, min_rows: int) -> DataFrame:
    """Compute total energy, consecutive full-year pairs and mean growth per state with facts."""

    def previous_value(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy("state_id").orderBy("year"))

    is_pair = (
        F.col("is_full")
        & previous_value("is_full")
        & (previous_value("year") == F.col("year") - 1)
    )
    growth = F.try_divide(
        F.col("energy") - previous_value("energy"), previous_value("energy")
    )
    # Round off the last digit first, so that repeating decimals can sum to an exact rounding tie.
    growth_sum = F.round(F.sum("growth"), _GROWTH_SCALE) * 10**_GROWTH_SCALE
    growth_count = F.count("growth").cast(_YEAR_TOTAL_TYPE) * 10**_GROWTH_SCALE
    return (
        facts.groupBy("state_id", dates.fin_year_start("report_date").alias("year"))
        .agg(
            F.sum("energy_met_mu").cast(_YEAR_TOTAL_TYPE).alias("energy"),
            (F.count("*") >= min_rows).alias("is_full"),
        )
        .withColumns({"is_pair": is_pair, "growth": F.when(is_pair, growth)})
        .groupBy("state_id")
        .agg(
            F.sum("energy").alias("total_energy_met_mu"),
            F.count_if("is_pair").alias("fy_pairs_used"),
            rounded_ratio(growth_sum * 100, growth_count, 2).alias(
                "avg_yoy_growth_pct"
            ),
        )
        .transform(with_state, states, "grid_code")
    )
