"""The daily completeness check and audits that explain missing data.

A national total from too few states is misleadingly low, so a grid's day is complete only when
enough of its states reported an energy value. Zero counts as reported; null does not.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.cluster import materialize
from wattledger.functions import day_sets
from wattledger.functions.quantities import rounded_ratio
from wattledger.operators.dimensions import calendar_span, date_bounds, with_state
from wattledger.operators.joins import lookup

MIN_REPORTING_SHARE = Fraction(30, 34)
GRID_DAY_KEY = ["grid_code", "report_date"]


def aggregate_grid_days(
    facts: DataFrame,
    states: DataFrame,
    *aggregates: Column,
    min_share: Fraction = MIN_REPORTING_SHARE,
) -> DataFrame:
    """Aggregate by grid and date into `states_reporting`, `is_complete_day` and the energy total.

    The total, `national_energy_met_mu`, is null on incomplete days. `states` is any table with one
    row per state and its `grid_code`.
    """
    grid_sizes = states.groupBy("grid_code").agg(F.count("*").alias("grid_size"))
    threshold = F.zeroifnull("grid_size") * min_share.numerator
    return (
        facts.groupBy(*GRID_DAY_KEY)
        .agg(
            F.sum("energy_met_mu").alias("ungated_mu"),
            F.count("energy_met_mu").alias("states_reporting"),
            *aggregates,
        )
        .join(grid_sizes, "grid_code", "left")
        .withColumn(
            "is_complete_day",
            F.col("states_reporting") * min_share.denominator >= threshold,
        )
        .withColumn(
            "national_energy_met_mu",
            F.when(F.col("is_complete_day"), F.col("ungated_mu")),
        )
    )


def national_daily(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Return each grid's daily energy total, or null when too few states reported."""
    return aggregate_grid_days(facts, states, min_share=min_share).select(
        *GRID_DAY_KEY, "national_energy_met_mu", "states_reporting"
    )


def _find_gap_days(
    facts: DataFrame, states: DataFrame, min_share: Fraction
) -> DataFrame:
    """Return each grid's incomplete days as one `gaps` bitmask per block of days that has any.

    The result is usually small enough to broadcast. Otherwise, shuffling by block keeps a state's
    consecutive days in one partition, which still allows partial aggregation before the next
    shuffle.
    """
    day_number = F.unix_date("report_date")
    return (
        aggregate_grid_days(facts, states, min_share=min_share)
        .filter(~F.col("is_complete_day"))
        .groupBy("grid_code", day_sets.block(day_number).alias("block"))
        .agg(F.bit_or(day_sets.day_bitmask(day_number)).alias("gaps"))
    )


def _flag_gap_days(facts: DataFrame, gaps: DataFrame) -> DataFrame:
    day_number = F.unix_date("report_date")
    return (
        facts.withColumn("block", day_sets.block(day_number))
        .transform(lookup, gaps, ["grid_code", "block"], "left")
        .withColumn("is_gap_day", day_sets.contains_day(F.col("gaps"), day_number))
    )


def mask_incomplete_days(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Add `gated_energy` and `gated_shortage`: the fact values, set to null on incomplete days.

    Pass whole grids and filter by state afterwards, or complete days will appear incomplete.
    """
    is_complete = ~F.col("is_gap_day")
    return _flag_gap_days(facts, _find_gap_days(facts, states, min_share)).select(
        *facts.columns,
        F.when(is_complete, F.col("energy_met_mu")).alias("gated_energy"),
        F.when(is_complete, F.col("energy_shortage_mu")).alias("gated_shortage"),
    )


def reporting_distribution(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Count each grid's days by number of reporting states, to validate the threshold."""
    total_days = F.sum("day_count").over(Window.partitionBy("grid_code"))
    return (
        aggregate_grid_days(facts, states, min_share=min_share)
        .groupBy("grid_code", "states_reporting", "is_complete_day")
        .agg(F.count("*").alias("day_count"))
        .select(
            "grid_code",
            "states_reporting",
            "day_count",
            (F.col("day_count") / total_days).alias("share_of_days"),
            F.col("is_complete_day").alias("is_complete"),
        )
    )


def find_states_reporting_on_gap_days(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Return the states that reported an energy value on their grid's incomplete days."""
    gaps = materialize(_find_gap_days(facts, states, min_share))
    reporting_states = (
        _flag_gap_days(facts, gaps)
        .filter(F.col("is_gap_day") & F.col("energy_met_mu").isNotNull())
        .groupBy("grid_code", "state_id")
        .agg(
            F.count("*").alias("days_survived"),
            F.count_if(F.col("energy_met_mu") == 0).alias("zero_value_days"),
        )
    )
    gap_counts = gaps.groupBy("grid_code").agg(
        F.sum(F.bit_count("gaps")).alias("gap_days")
    )
    return (
        materialize(with_state(reporting_states, states))
        .transform(lookup, gap_counts, "grid_code")
        .select(
            "grid_code",
            "state_name",
            "gap_days",
            "days_survived",
            "zero_value_days",
            (F.col("days_survived") / F.col("gap_days")).alias("survival_share"),
        )
    )


def coverage_audit(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each state's row count with the number of days in the fact table's date range."""
    start_date, end_date = calendar_span(facts)
    expected = F.col("expected_days")
    actual = F.zeroifnull("count")
    return (
        states.join(facts.groupBy("state_id").count(), "state_id", "left")
        .withColumn(
            "expected_days", (F.datediff(end_date, start_date) + 1).cast("long")
        )
        .filter(expected.isNotNull())
        .select(
            "state_name",
            expected,
            actual.alias("actual_days"),
            (expected - actual).alias("missing_days"),
            rounded_ratio((expected - actual) * 100, expected, 2).alias("pct_missing"),
        )
    )


def missing_data_breakdown(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Count each state's absent, null, masked and usable days, and find its longest gap.

    Gaps are derived from consecutive reported dates to avoid cross joining states with a calendar.
    """
    reported_date = F.when(F.col("energy_met_mu").isNotNull(), F.col("report_date"))
    state_stats = (
        mask_incomplete_days(facts, states, min_share)
        .groupBy("state_id")
        .agg(
            F.count("*").alias("present"),
            F.count("energy_met_mu").alias("known"),
            F.count("gated_energy").alias("usable"),
            *date_bounds(reported_date),
            F.sort_array(F.collect_list(F.unix_date(reported_date))).alias(
                "known_days"
            ),
        )
        .withColumn("inner_gap", _max_consecutive_diff(F.col("known_days")) - 1)
    )
    start_date, end_date = calendar_span(facts)
    total_days = F.datediff("table_last", "table_first") + 1
    present, non_null, usable = (
        F.zeroifnull(name) for name in ("present", "known", "usable")
    )
    longest_gap = F.greatest(
        F.datediff("first_date", "table_first"),
        "inner_gap",
        F.datediff("table_last", "last_date"),
    )
    return (
        states.join(state_stats, "state_id", "left")
        .withColumns({"table_first": start_date, "table_last": end_date})
        .filter(total_days.isNotNull())
        .select(
            "state_name",
            (total_days - present).alias("absent_days"),
            (present - non_null).alias("null_energy_days"),
            (non_null - usable).alias("gated_days"),
            usable.alias("usable_days"),
            F.coalesce(longest_gap, total_days).cast("long").alias("longest_gap_days"),
        )
    )


def _max_consecutive_diff(sorted_values: Column) -> Column:
    next_values = F.slice(sorted_values, 2, F.size(sorted_values))
    return F.array_max(
        F.zip_with(sorted_values, next_values, lambda prev, curr: curr - prev)
    )
