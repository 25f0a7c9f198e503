"""Seasonality analysis: decompose each series into trend, weekly seasonality and residual."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions import dates, stl
from wattledger.operators.dimensions import with_state
from wattledger.operators.series import FITTED, pack_series, daily_state_energy

MIN_DAYS = 2 * stl.PERIOD


def _decompose_series(series: DataFrame, key: str) -> DataFrame:
    """Return daily components for each fitted series, and one null-component row for any other."""
    daily_components = F.arrays_zip("values", "parts.trend", "parts.seasonal")
    return (
        pack_series(series, key, MIN_DAYS)
        .withColumn("parts", stl.weekly_components(F.col("values")))
        .select("*", F.posexplode_outer(daily_components).alias("no", "day"))
        .select(
            key,
            "status",
            "day_count",
            F.date_add("first_date", "no").alias("report_date"),
            F.col("day.values").alias("energy_mu"),
            F.col("day.trend").alias("trend_mu"),
            F.col("day.seasonal").alias("seasonal_mu"),
        )
    )


def seasonal_decompose(series: DataFrame, key: str) -> DataFrame:
    """Decompose every series that can be fitted into trend, weekly seasonality and residual."""
    residual = F.col("energy_mu") - F.col("trend_mu") - F.col("seasonal_mu")
    return (
        _decompose_series(series, key)
        .filter(F.col("status") == FITTED)
        .drop("status", "day_count")
        .withColumn("residual_mu", residual)
    )


def trend_slope() -> Column:
    """Return an aggregate for the least-squares slope of the trend component, in MU per year."""
    daily_slope = F.regr_slope("trend_mu", F.unix_date("report_date"))
    return (daily_slope * dates.DAYS_PER_YEAR).alias("trend_slope_mu_per_year")


def weekday_profile(components: DataFrame, key: str) -> DataFrame:
    """Average the seasonal component by weekday and rank the weekdays from lowest to highest."""
    rank_window = Window.partitionBy(key).orderBy("mean_seasonal_mu", "weekday_no")
    return (
        components.groupBy(key, F.weekday("report_date").alias("weekday_no"))
        .agg(
            F.count("*").alias("day_count"),
            F.avg("seasonal_mu").alias("mean_seasonal_mu"),
        )
        .select(
            key,
            dates.weekday_name(F.col("weekday_no")).alias("weekday"),
            "day_count",
            "mean_seasonal_mu",
            F.row_number().over(rank_window).alias("position"),
        )
    )


def seasonality_study(series: DataFrame, key: str) -> DataFrame:
    """Return one row per series with its trend slope and its lowest and highest weekdays.

    Series that cannot be fitted are included, with the reason in `status`.
    """
    weekday_means = F.array(
        *(
            F.avg(
                F.when(F.weekday("report_date") == weekday_index, F.col("seasonal_mu"))
            )
            for weekday_index in range(len(dates.WEEKDAYS))
        )
    )

    def find_weekday(mean: Column) -> Column:
        return dates.weekday_name(F.array_position(weekday_means, mean).cast("int") - 1)

    return (
        _decompose_series(series, key)
        .groupBy(key, "status", "day_count")
        .agg(
            trend_slope(),
            find_weekday(F.array_min(weekday_means)).alias("lowest_weekday"),
            find_weekday(F.array_max(weekday_means)).alias("highest_weekday"),
        )
    )


def state_trend_slopes(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each state's trend slope and mean daily energy."""
    slopes = (
        _decompose_series(daily_state_energy(facts), "state_id")
        .groupBy("state_id", "status", "day_count")
        .agg(F.avg("energy_mu").alias("mean_energy_mu"), trend_slope())
    )
    return with_state(slopes, states).select("state_name", *slopes.columns[1:])
