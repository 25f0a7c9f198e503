"""Forecasting with weekly seasonality: backtests, error metrics, drill-downs and projections.

A *fit* is one row per series with its `status`, forecast `origin` date and `predicted` daily
values. Series that were skipped or did not converge keep their row so they can be reported.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import materialize, materialize_observing
from wattledger.functions.sarima import weekly_forecast
from wattledger.operators.completeness import MIN_REPORTING_SHARE, national_daily
from wattledger.operators.joins import lookup
from wattledger.operators.ordering import top_n_per_group
from wattledger.operators.series import FITTED, collect_in_date_order, pack_series
from wattledger.schemas import FACT_KEY

HORIZON_DAYS = 30
MIN_TRAINING_DAYS = 60
RECENT_WINDOW_SIZE = 28
GAP_DAY_FLOOR_MU = 1000


def _fit_status() -> Column:
    return F.when(~F.col("fit.converged"), "not_converged").otherwise(F.col("status"))


def fit_holdout(
    series: DataFrame,
    key: str,
    horizon: int = HORIZON_DAYS,
    min_training_days: int = MIN_TRAINING_DAYS,
) -> DataFrame:
    """Fit each series, holding out its last `horizon` days as `actual`."""
    training_days = (F.col("day_count") - horizon).cast("int")
    return (
        pack_series(series, key, min_training_days + horizon)
        .withColumn(
            "fit", weekly_forecast(F.slice("values", 1, training_days), horizon)
        )
        .select(
            key,
            _fit_status().alias("status"),
            "day_count",
            F.date_add("first_date", training_days - 1).alias("origin"),
            "fit.predicted",
            F.slice("values", -horizon, horizon).alias("actual"),
        )
    )


def get_unfitted_series(fits: DataFrame, key: str) -> DataFrame:
    """Return the series that were skipped or did not converge."""
    return fits.filter(F.col("status") != FITTED).select(
        F.col(key).cast("string").alias("series"), "status", "day_count"
    )


def seasonal_forecast(fits: DataFrame, key: str) -> DataFrame:
    """Explode each fit into one row per holdout day, with predicted and actual values."""
    step = F.col("step")
    return fits.select(
        "*", F.posexplode("predicted").alias("step", "predicted_mu")
    ).select(
        key,
        F.date_add("origin", step + 1).alias("report_date"),
        (step + 1).alias("horizon"),
        F.get("actual", step).alias("actual_mu"),
        "predicted_mu",
        (F.col("status") == FITTED).alias("converged"),
    )


def _absolute_error() -> Column:
    return F.abs(F.col("actual_mu") - F.col("predicted_mu"))


def compute_forecast_mape(
    holdout: DataFrame, key: str, floor: float = GAP_DAY_FLOOR_MU
) -> DataFrame:
    """Compute each series' MAPE over all days and over days with an actual above `floor`.

    A day with mostly missing data has a tiny actual whose percentage error dominates the raw MAPE.
    """
    pct_error = F.try_divide(100 * _absolute_error(), F.abs("actual_mu"))
    clean_pct_error = F.when(F.col("actual_mu") > floor, pct_error)
    return holdout.groupBy(key).agg(
        F.count(pct_error).alias("days_raw"),
        F.avg(pct_error).alias("mape_raw"),
        F.count(clean_pct_error).alias("days_clean"),
        F.avg(clean_pct_error).alias("mape_clean"),
        F.min_by("report_date", F.struct(-_absolute_error(), "report_date")).alias(
            "worst_date"
        ),
    )


def max_error_drilldown(
    holdout: DataFrame, facts: DataFrame, states: DataFrame
) -> DataFrame:
    """Return state-level rows for the day with each grid's largest absolute forecast error.

    This helps distinguish missing data from model error.
    """
    worst_days = top_n_per_group(
        holdout, ["grid_code"], [_absolute_error().desc(), "report_date"], 1
    )
    worst_days, metrics = materialize_observing(
        worst_days, days=F.collect_set("report_date")
    )
    worst_day_facts = facts.filter(F.col("report_date").isin(metrics["days"])).select(
        *FACT_KEY, "energy_met_mu", F.lit(True).alias("has_fact")
    )
    state_rows = materialize(
        lookup(states, worst_days, "grid_code").join(
            worst_day_facts, list(FACT_KEY), "left"
        )
    )
    reporting_counts = state_rows.groupBy("grid_code").agg(
        F.count("energy_met_mu").alias("states_reporting")
    )
    return lookup(state_rows, reporting_counts, "grid_code").select(
        "grid_code",
        "state_name",
        F.col("report_date").alias("worst_date"),
        "actual_mu",
        "predicted_mu",
        F.col("has_fact").isNotNull().alias("has_fact"),
        F.col("energy_met_mu").cast("double"),
        "states_reporting",
    )


def fit_on_complete_days(
    facts: DataFrame,
    states: DataFrame,
    horizon: int = HORIZON_DAYS,
    min_training_days: int = MIN_TRAINING_DAYS,
    min_share: Fraction = MIN_REPORTING_SHARE,
) -> DataFrame:
    """Fit each grid on all its complete days and forecast the days after its latest fact.

    Incomplete days between complete ones are linearly interpolated. Trailing incomplete days are
    covered by extra forecast steps before the horizon starts.
    """
    daily_totals = materialize(
        national_daily(facts, states, min_share).select(
            "grid_code",
            "report_date",
            F.col("national_energy_met_mu").cast("double").alias("observed_mu"),
        )
    )
    recent_values = F.slice(
        F.reverse(F.array_compact(collect_in_date_order("observed_mu"))),
        1,
        RECENT_WINDOW_SIZE,
    )
    recent_sum = F.aggregate(recent_values, F.lit(0.0), lambda acc, value: acc + value)
    grid_stats = daily_totals.groupBy("grid_code").agg(
        F.max("report_date").alias("origin"),
        F.count("observed_mu").alias("days_trained"),
        F.try_divide(recent_sum, F.size(recent_values)).alias("recent_mean_mu"),
    )
    interpolated = pack_series(
        daily_totals.dropna(), "grid_code", min_training_days, fill_days=None
    )
    has_enough_days = F.col("days_trained") >= min_training_days
    trailing_gap = F.datediff("origin", "first_date") + 1 - F.col("day_count")
    return (
        interpolated.join(grid_stats, "grid_code", "right")
        .withColumn("status", F.when(has_enough_days, FITTED).otherwise("too_short"))
        .withColumn(
            "fit",
            weekly_forecast(
                F.when(has_enough_days, F.col("values")), horizon, trailing_gap
            ),
        )
        .select(
            "grid_code",
            _fit_status().alias("status"),
            F.col("days_trained").alias("day_count"),
            "origin",
            "fit.predicted",
            "recent_mean_mu",
        )
    )


def capacity_forecast(fits: DataFrame) -> DataFrame:
    """Return one row per grid and forecast day, including the grid's recent mean."""
    horizon = F.col("step") + 1
    return fits.select(
        "*", F.posexplode("predicted").alias("step", "predicted_mu")
    ).select(
        "grid_code",
        F.date_add("origin", horizon).alias("forecast_date"),
        horizon.alias("horizon"),
        F.col("day_count").alias("days_trained"),
        "recent_mean_mu",
        "predicted_mu",
    )
