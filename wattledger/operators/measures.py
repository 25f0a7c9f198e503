"""The six dashboard measures, each at the grain of its dashboard page.

Sums include complete days only, and completeness is evaluated on the whole grid before grouping.
Missing states do not dilute a maximum, so peaks include incomplete days. A measure without a value
is null, never 0.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import dates
from wattledger.functions.quantities import HOURS_PER_DAY, MWH_PER_MU, ratio
from wattledger.operators.completeness import (
    GRID_DAY_KEY,
    MIN_REPORTING_SHARE,
    mask_incomplete_days,
    national_daily,
)
from wattledger.operators.dimensions import calendar_span, with_state
from wattledger.operators.names import MAP_LABEL, normalize_names

ROLLING_DAYS = 30


def growth_fraction(current: Column, prior: Column) -> Column:
    """Return the relative change: null without a baseline, and -1 if only `current` is null."""
    return ratio(F.zeroifnull(current) - prior, prior)


def unmet_fraction(shortage: Column, energy: Column) -> Column:
    """Return the fraction of energy demand that was not supplied."""
    return ratio(shortage, F.zeroifnull(energy) + shortage)


def average_demand(energy: Column, day_count: Column) -> Column:
    """Convert `energy` over `day_count` days to average demand in MW."""
    return ratio(energy * MWH_PER_MU, day_count * HOURS_PER_DAY)


def get_latest_fact_date(facts: DataFrame) -> date:
    """Return the latest `report_date`, or today if the table is empty.

    The fallback is arbitrary, since an empty table produces no output rows.
    """
    return facts.agg(F.max("report_date")).first()[0] or date.today()


def _month() -> Column:
    return F.trunc("report_date", "month").alias("month")


def _financial_year() -> Column:
    return dates.fin_year_start("report_date").alias("year")


def total_energy_met(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Sum the energy supplied on complete days, by region and month."""
    return (
        mask_incomplete_days(facts, states, min_share)
        .groupBy("grid_code", "state_id", _month())
        .agg(F.sum("gated_energy").alias("energy"))
        .transform(with_state, states, "region_code")
        .groupBy("grid_code", "region_code", "month")
        .agg(F.sum("energy").alias("total_energy_met_mu"))
    )


def peak_demand_max(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Return the highest daily peak demand of any single state, by region and financial year."""
    return (
        facts.groupBy("grid_code", "state_id", _financial_year())
        .agg(F.max("peak_demand_mw").alias("peak"))
        .transform(with_state, states, "region_code")
        .groupBy(
            "grid_code",
            "region_code",
            dates.fin_year_label(F.col("year")).alias("fin_year"),
        )
        .agg(F.max("peak").alias("peak_demand_max_mw"))
    )


def energy_yoy(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Compare each state's monthly energy with the same calendar days a year earlier.

    If the data ends mid-month, that month's baseline ends on the same day of the prior year.
    """
    baseline_end = dates.subtract_year(get_latest_fact_date(facts), keep_month_end=True)
    baseline_energy = F.when(
        F.col("report_date") <= baseline_end, F.col("gated_energy")
    )
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy("state_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    current = F.col("current_mu")
    prior = F.col("prior_year_mu")
    return (
        mask_incomplete_days(facts, states, min_share)
        .groupBy("state_id", _month())
        .agg(
            F.sum("gated_energy").alias("current_mu"),
            F.sum(baseline_energy).alias("base"),
        )
        .withColumn("prior_year_mu", F.first("base").over(prior_year_window))
        .transform(with_state, states)
        .select("state_name", "month", current, prior)
        .withColumn("energy_yoy", growth_fraction(current, prior))
    )


def shortage_rate(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Compute the fraction of energy demand that went unmet, by state and financial year."""
    shortage = F.col("shortage_mu")
    energy = F.col("total_energy_met_mu")
    return (
        mask_incomplete_days(facts, states, min_share)
        .groupBy("state_id", _financial_year())
        .agg(
            F.sum("gated_shortage").alias("shortage_mu"),
            F.sum("gated_energy").alias("total_energy_met_mu"),
        )
        .transform(with_state, states)
        .select(
            "state_name",
            dates.fin_year_label(F.col("year")).alias("fin_year"),
            shortage,
            energy,
            unmet_fraction(shortage, energy).alias("shortage_rate"),
        )
    )


def peak_to_avg_ratio(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Compute the ratio of maximum peak demand to average demand, by state and season.

    The average's denominator counts all days with facts, including incomplete ones.
    """
    avg_demand = average_demand(F.col("energy"), F.col("day_count"))
    return (
        mask_incomplete_days(facts, states, min_share)
        .groupBy("state_id", dates.season("report_date").alias("season"))
        .agg(
            F.count("*").alias("day_count"),
            F.sum("gated_energy").alias("energy"),
            F.max("peak_demand_mw").alias("peak_demand_max_mw"),
        )
        .transform(with_state, states)
        .select(
            "state_name",
            "season",
            "day_count",
            avg_demand.alias("avg_demand_mw"),
            "peak_demand_max_mw",
            ratio(F.col("peak_demand_max_mw"), avg_demand).alias("peak_to_avg_ratio"),
        )
    )


def rolling_avg_30d(
    facts: DataFrame,
    states: DataFrame,
    min_share: Fraction = MIN_REPORTING_SHARE,
    window_days: int = ROLLING_DAYS,
) -> DataFrame:
    """Compute each grid's rolling average energy for every calendar day in the table's range."""
    first_date, last_date = calendar_span(facts)
    day = F.col("report_date")
    grid_window = Window.partitionBy("grid_code").orderBy("report_date")
    rolling_window = grid_window.rowsBetween(1 - window_days, Window.currentRow)
    # Fill date gaps: each row generates the missing dates after it, and a grid's first row also
    # generates those before it.
    range_start = F.when(F.lag(day).over(grid_window).isNotNull(), day)
    range_end = F.date_sub(F.lead(day).over(grid_window), 1)
    total = F.when(F.col("day") == day, F.col("national_energy_met_mu").cast("double"))
    return (
        national_daily(facts, states, min_share)
        .withColumns({"starts": range_start, "ends": range_end})
        .withColumns(
            {
                "starts": F.coalesce("starts", first_date),
                "ends": F.coalesce("ends", last_date),
            }
        )
        .withColumn("day", dates.explode_date_range(F.col("starts"), F.col("ends")))
        .select("grid_code", F.col("day").alias("report_date"), total.alias("total"))
        .select(
            *GRID_DAY_KEY,
            F.avg("total").over(rolling_window).alias("rolling_avg_30d_mu"),
            F.count("total").over(rolling_window).alias("days_used"),
        )
    )


def map_display_name(
    facts: DataFrame,
    states: DataFrame,
    rules: DataFrame,
    min_share: Fraction = MIN_REPORTING_SHARE,
) -> DataFrame:
    """Return each state's total energy with its display name on the map."""
    totals = (
        mask_incomplete_days(facts, states, min_share)
        .groupBy("state_id")
        .agg(F.sum("gated_energy").alias("total_energy_met_mu"))
    )
    return (
        normalize_names(states, rules, MAP_LABEL, "state_name", "map_display_name")
        .join(totals, "state_id", "left")
        .select("state_name", "grid_code", "map_display_name", "total_energy_met_mu")
    )
