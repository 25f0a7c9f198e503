"""Peak demand metrics: rolling maxima, spikes, weekend effect, seasonal profile and load factor.

Windows are partitioned by state. A state has at most one fact row per day, so partition size is
bounded by the date range regardless of the number of states.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattledger.functions import dates
from wattledger.functions.quantities import (
    HOURS_PER_DAY,
    MWH_PER_MU,
    SCALE_FACTOR,
    get_sum_and_count_columns,
    ratio,
    rounded_ratio,
    sum_and_count,
    to_unscaled,
)
from wattledger.operators.dimensions import with_state

ROLLING_WINDOW_REPORTS = 30
BASELINE_WINDOW_REPORTS = 90
SPIKE_THRESHOLD_STDDEVS = 2

_WIDE_INTEGER_TYPE = DecimalType(38, 0)


def _state_date_window() -> WindowSpec:
    return Window.partitionBy("state_id").orderBy("report_date")


def rolling_max(reports: int = ROLLING_WINDOW_REPORTS) -> Column:
    """Return the maximum peak over a state's last `reports` rows, including the current row."""
    return F.max("peak_demand_mw").over(
        _state_date_window().rowsBetween(1 - reports, Window.currentRow)
    )


def rolling_peaks(
    facts: DataFrame, states: DataFrame, reports: int = ROLLING_WINDOW_REPORTS
) -> DataFrame:
    """Compute each state's rolling maximum peak. The window counts rows, not calendar days."""
    peaks = facts.withColumn("peak_demand_mw", F.col("peak_demand_mw").cast("double"))
    return with_state(
        peaks.withColumn("rolling_30d_max_mw", rolling_max(reports)), states
    ).select("state_name", "report_date", "peak_demand_mw", "rolling_30d_max_mw")


def detect_spikes(
    peaks: DataFrame,
    reports: int = BASELINE_WINDOW_REPORTS,
    deviations: int = SPIKE_THRESHOLD_STDDEVS,
) -> DataFrame:
    """Add `is_spike` and `threshold_mw` based on each state's preceding `reports` rows.

    The threshold is the baseline mean plus `deviations` sample standard deviations. Both columns
    are null if the baseline has fewer than two values.

    The check compares squared integers, so rounding errors cannot flag spikes in a constant series.
    """
    n = F.col("baseline_n")
    total = F.col("baseline_sum")
    scaled_variance = F.col("baseline_spread")
    excess = F.col("ticks") * n - total
    squared_excess = F.try_multiply(F.try_multiply(excess, excess), n - 1)
    is_spike_exact = (excess > 0) & (
        squared_excess > F.try_multiply(scaled_variance, n * deviations**2)
    )
    # Fall back to floating point when extreme peaks overflow the 38-digit decimal precision.
    is_spike_approx = F.col("peak_demand_mw") > F.col("threshold_mw")
    threshold = (ratio(total, n) + deviations * F.col("baseline_stddev")) / SCALE_FACTOR
    return (
        _with_baseline(peaks, reports)
        .withColumn("threshold_mw", threshold)
        .withColumn(
            "is_spike", F.when(n >= 2, F.coalesce(is_spike_exact, is_spike_approx))
        )
    )


def _with_baseline(peaks: DataFrame, reports: int) -> DataFrame:
    """Add the count, sum, standard deviation and scaled variance of the preceding peaks.

    The scaled variance, `baseline_spread`, is n * (n - 1) * variance.

    Spark recomputes a sliding frame for every row. A running sum of incoming minus outgoing values
    makes the cost independent of the frame size.
    """

    def sliding_sum(incoming_value: Column, outgoing_value: Column) -> Column:
        preceding_window = _state_date_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.sum(F.zeroifnull(incoming_value) - F.zeroifnull(outgoing_value)).over(
            preceding_window
        )

    incoming = F.col("ticks")
    outgoing = F.col("leaving")
    n = F.col("baseline_n")
    total = F.col("baseline_sum")
    sum_of_squares = F.col("baseline_squares")
    scaled_variance = F.try_multiply(sum_of_squares, n) - F.try_multiply(total, total)
    approx_scaled_variance = F.greatest(
        sum_of_squares.cast("double") * n - total.cast("double") ** 2, F.lit(0.0)
    )
    variance = ratio(
        F.coalesce(F.col("baseline_spread").cast("double"), approx_scaled_variance),
        n * (n - 1),
    )
    return (
        peaks.withColumn("ticks", to_unscaled("peak_demand_mw"))
        .withColumn("leaving", F.lag("ticks", reports).over(_state_date_window()))
        .withColumns(
            {
                "baseline_n": sliding_sum(
                    incoming.isNotNull().cast("int"), outgoing.isNotNull().cast("int")
                ),
                "baseline_sum": sliding_sum(incoming, outgoing),
                "baseline_squares": sliding_sum(
                    incoming * incoming, outgoing * outgoing
                ),
            }
        )
        .withColumn("baseline_spread", scaled_variance)
        .withColumn("baseline_stddev", F.sqrt(variance))
    )


def demand_spikes(
    facts: DataFrame,
    states: DataFrame,
    reports: int = BASELINE_WINDOW_REPORTS,
    deviations: int = SPIKE_THRESHOLD_STDDEVS,
) -> DataFrame:
    """Return heatwave candidates: days when a state's peak exceeds its trailing spike threshold."""
    n = F.col("baseline_n")
    unscaled_tenth = SCALE_FACTOR // 10
    stddev_tenths = F.floor(F.col("baseline_stddev") / unscaled_tenth)
    midpoint = (
        stddev_tenths.cast(_WIDE_INTEGER_TYPE) * unscaled_tenth + unscaled_tenth // 2
    )
    should_round_up = F.coalesce(
        F.try_multiply(midpoint * midpoint, n * (n - 1)) <= F.col("baseline_spread"),
        midpoint <= F.col("baseline_stddev"),
    )
    spikes = detect_spikes(facts, reports, deviations).filter("is_spike")
    return with_state(spikes, states).select(
        "state_name",
        "report_date",
        "peak_demand_mw",
        rounded_ratio(F.col("baseline_sum"), n * SCALE_FACTOR, 1).alias(
            "trailing_90d_mean_mw"
        ),
        ((stddev_tenths + should_round_up.cast("int")) / 10).alias(
            "trailing_90d_stddev_mw"
        ),
        F.lit(True).alias("is_outlier"),
    )


def weekend_effect(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compare the mean state peak demand on weekends and weekdays for each region."""
    per_state = facts.groupBy(
        "state_id", dates.is_weekend("report_date").alias("on_weekend")
    ).agg(*sum_and_count(F.col("peak_demand_mw"), "peak"))
    is_weekend = F.col("on_weekend")
    weekday_sum, weekday_count = (
        F.sum(F.when(~is_weekend, col)) for col in get_sum_and_count_columns("peak")
    )
    weekend_sum, weekend_count = (
        F.sum(F.when(is_weekend, col)) for col in get_sum_and_count_columns("peak")
    )
    scaled_difference = weekend_sum * weekday_count - weekday_sum * weekend_count
    return (
        with_state(per_state, states, "grid_code", "region_code")
        .groupBy("grid_code", "region_code")
        .agg(
            rounded_ratio(weekday_sum, weekday_count, 1).alias("avg_weekday_demand_mw"),
            rounded_ratio(weekend_sum, weekend_count, 1).alias("avg_weekend_demand_mw"),
            rounded_ratio(
                scaled_difference * 100, weekday_sum * weekend_count, 2
            ).alias("pct_difference"),
            (F.min(is_weekend) != F.max(is_weekend)).alias("has_both"),
        )
        .filter("has_both")
        .drop("has_both")
    )


def seasonal_profile(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's mean peak demand in summer, monsoon and winter across all years."""

    def aggregate_season(season: str) -> list[Column]:
        return [
            F.sum(F.when(F.col("season") == season, col))
            for col in get_sum_and_count_columns("peak")
        ]

    (summer_sum, summer_count), (winter_sum, winter_count) = aggregate_season(
        "Summer"
    ), aggregate_season("Winter")
    summer_to_winter = rounded_ratio(
        summer_sum * winter_count, winter_sum * summer_count, 2
    )
    profile = (
        facts.groupBy("state_id", dates.season("report_date").alias("season"))
        .agg(*sum_and_count(F.col("peak_demand_mw"), "peak"))
        .groupBy("state_id")
        .agg(
            rounded_ratio(summer_sum, summer_count, 1).alias("avg_summer_mw"),
            rounded_ratio(*aggregate_season("Monsoon"), 1).alias("avg_monsoon_mw"),
            rounded_ratio(winter_sum, winter_count, 1).alias("avg_winter_mw"),
            summer_to_winter.alias("summer_to_winter_ratio"),
        )
    )
    return with_state(profile, states).select("state_name", *profile.columns[1:])


def load_factor_aggregates() -> list[Column]:
    """Return the aggregate expressions required by `load_factor_value`."""
    return [
        *sum_and_count(F.col("energy_met_mu"), "energy"),
        *sum_and_count(F.col("peak_met_mw"), "peak"),
    ]


def load_factor_value() -> Column:
    """Return mean demand / mean peak met to three decimals. Each mean ignores its own nulls."""
    (energy_sum, energy_count), (peak_sum, peak_count) = get_sum_and_count_columns(
        "energy"
    ), get_sum_and_count_columns("peak")
    return rounded_ratio(
        energy_sum * peak_count * MWH_PER_MU, peak_sum * energy_count * HOURS_PER_DAY, 3
    )


def load_factor(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's load factor. Low values mean high peaks relative to average demand."""
    energy_sum, energy_count = get_sum_and_count_columns("energy")
    return with_state(
        facts.groupBy("state_id").agg(*load_factor_aggregates()), states
    ).select(
        "state_name",
        rounded_ratio(*get_sum_and_count_columns("peak"), 1).alias("avg_peak_met_mw"),
        rounded_ratio(energy_sum * MWH_PER_MU, energy_count * HOURS_PER_DAY, 1).alias(
            "avg_demand_mw"
        ),
        load_factor_value().alias("load_factor"),
    )
