"""Build, gap-fill and pack daily time series (one `observed_mu` per key and date) for modeling.

There is one series per grid or state, and its length is bounded by the date range. Series are
partitioned by key, so a row never has to hold more than one series.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.cluster import get_parallelism
from wattledger.functions import dates

FILL_DAYS = 3
FITTED = "fitted"


def daily_grid_energy(facts: DataFrame) -> DataFrame:
    """Sum each grid's daily energy without applying the completeness check."""
    total = F.sum("energy_met_mu").cast("double")
    return facts.groupBy("grid_code", "report_date").agg(total.alias("observed_mu"))


def daily_state_energy(facts: DataFrame) -> DataFrame:
    """Return each state's daily energy."""
    energy = F.col("energy_met_mu").cast("double")
    return facts.select("state_id", "report_date", energy.alias("observed_mu"))


def regularize_series(
    series: DataFrame, key: str, fill_days: int | None = FILL_DAYS
) -> DataFrame:
    """Resample each series to one row per day of its date range, with gaps filled in `filled_mu`.

    Only the first `fill_days` days of a gap are filled (no limit if None). Values are linearly
    interpolated across the whole gap, or forward-filled if there is no later observation. Days
    before the first observation stay null.
    """
    date_window = Window.partitionBy(key).orderBy("report_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    report_date = F.col("report_date")
    is_observed = F.col("observed_mu").isNotNull()
    # Each row also covers the missing dates after it, which share its interpolation endpoints.
    intervals = series.withColumn("known_on", F.when(is_observed, report_date)).select(
        key,
        report_date.alias("row_date"),
        "observed_mu",
        F.coalesce(
            F.date_sub(F.lead(report_date).over(date_window), 1), report_date
        ).alias("stands_until"),
        F.last("known_on", ignorenulls=True).over(cumulative_window).alias("from_date"),
        F.last("observed_mu", ignorenulls=True)
        .over(cumulative_window)
        .alias("from_mu"),
        F.expr("lead(known_on) IGNORE NULLS").over(date_window).alias("to_date"),
        F.expr("lead(observed_mu) IGNORE NULLS").over(date_window).alias("to_mu"),
    )
    days_into_gap = F.datediff(report_date, "from_date")
    delta = (
        (F.col("to_mu") - F.col("from_mu"))
        * days_into_gap
        / F.datediff("to_date", "from_date")
    )
    filled_value = F.col("from_mu") + F.zeroifnull(delta)
    return intervals.withColumn(
        "report_date",
        dates.explode_date_range(F.col("row_date"), F.col("stands_until")),
    ).select(
        key,
        report_date,
        F.when(report_date == F.col("row_date"), F.col("observed_mu")).alias(
            "observed_mu"
        ),
        (
            filled_value
            if fill_days is None
            else F.when(days_into_gap <= fill_days, filled_value)
        ).alias("filled_mu"),
    )


def pack_series(
    series: DataFrame, key: str, min_days: int, fill_days: int | None = FILL_DAYS
) -> DataFrame:
    """Pack each regularized series into one row: `first_date`, `day_count`, `status` and `values`.

    The status is too_short, has_gaps or fitted. `values` is null unless the status is fitted.
    """
    # An explicit partition count stops AQE coalescing partitions that are small but costly to fit.
    repartitioned = series.repartition(get_parallelism(series.sparkSession), key)
    status = (
        F.when(F.col("day_count") < min_days, "too_short")
        .when(F.col("known_days") < F.col("day_count"), "has_gaps")
        .otherwise(FITTED)
    )
    return (
        regularize_series(repartitioned, key, fill_days)
        .groupBy(key)
        .agg(
            F.min("report_date").alias("first_date"),
            F.count("*").alias("day_count"),
            F.count("filled_mu").alias("known_days"),
            collect_in_date_order("filled_mu").alias("values"),
        )
        .select(
            key,
            "first_date",
            "day_count",
            status.alias("status"),
            F.when(status == FITTED, F.col("values")).alias("values"),
        )
    )


def collect_in_date_order(value_col: str) -> Column:
    """Return an aggregate that collects `value_col` into an array ordered by `report_date`."""
    return F.sort_array(F.collect_list(F.struct("report_date", value_col))).getField(
        value_col
    )
