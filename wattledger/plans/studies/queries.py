"""Statistical studies of every grid or state in a snapshot's warehouse."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import publish
from wattledger.jobs.publish import materialize_fits
from wattledger.operators import forecasts, peak_stress, seasonality, series
from wattledger.operators.dimensions import with_state
from wattledger.sources.replay import create_replay_workspace
from wattledger.sources.snapshot import SnapshotSource, open_snapshot

GRID_KEY = "grid_code"


def _load_national_series(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    return series.daily_grid_energy(open_snapshot(spark, folder).facts)


def regularize_series(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Resample each grid's energy to a daily series, filling the first three days of each gap."""
    return series.regularize_series(_load_national_series(spark, folder), GRID_KEY)


def seasonal_decompose(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Decompose each grid's energy into trend, weekly seasonality and residual."""
    return seasonality.seasonal_decompose(
        _load_national_series(spark, folder), GRID_KEY
    )


def weekday_profile(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each grid's average day-of-week profile."""
    return seasonality.weekday_profile(seasonal_decompose(spark, folder), GRID_KEY)


def seasonality_study(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each grid's demand growth rate and its lowest and highest days of the week."""
    return seasonality.seasonality_study(_load_national_series(spark, folder), GRID_KEY)


def state_trend_slopes(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the slope of each state's demand trend."""
    snapshot = open_snapshot(spark, folder)
    return seasonality.state_trend_slopes(snapshot.facts, snapshot.states)


def seasonal_forecast(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Forecast each grid's last 30 days as a holdout, training on the preceding days."""
    fits = forecasts.fit_holdout(_load_national_series(spark, folder), GRID_KEY)
    workspace = create_replay_workspace(open_snapshot(spark, folder))
    return forecasts.seasonal_forecast(
        materialize_fits(workspace, fits, GRID_KEY), GRID_KEY
    )


def forecast_study(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each grid's forecast MAPE, with and without days affected by data dropouts."""
    return forecasts.compute_forecast_mape(seasonal_forecast(spark, folder), GRID_KEY)


def worst_miss_drilldown(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return the state-level rows for each grid's largest forecast error."""
    snapshot = open_snapshot(spark, folder)
    return forecasts.max_error_drilldown(
        seasonal_forecast(spark, folder), snapshot.facts, snapshot.states
    )


def state_forecasts(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Forecast each state's last 30 days as a holdout, training on the preceding days."""
    snapshot = open_snapshot(spark, folder)
    fits = forecasts.fit_holdout(series.daily_state_energy(snapshot.facts), "state_id")
    holdout = forecasts.seasonal_forecast(
        materialize_fits(create_replay_workspace(snapshot), fits, "state_id"),
        "state_id",
    )
    return with_state(holdout, snapshot.states).select(
        "state_name", "report_date", "horizon", "actual_mu", "predicted_mu"
    )


def capacity_forecast(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Forecast each grid's next 30 days, training on its complete days."""
    snapshot = open_snapshot(spark, folder)
    fits = forecasts.fit_on_complete_days(snapshot.facts, snapshot.states)
    return forecasts.capacity_forecast(
        materialize_fits(create_replay_workspace(snapshot), fits, GRID_KEY)
    )


def fy_peak_ratio(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's peak-to-average demand ratio for full financial years."""
    snapshot = open_snapshot(spark, folder)
    return peak_stress.fy_peak_ratio(snapshot.facts, snapshot.states)


def paired_fy_differences(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Return each state's change in peak ratio between its grid's last two full financial years."""
    return peak_stress.paired_fy_differences(fy_peak_ratio(spark, folder))


def peak_stress_test(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Test whether each grid's peak ratios increased, using a test suited to their distribution."""
    return peak_stress.peak_stress_test(paired_fy_differences(spark, folder))


def publish_findings(spark: SparkSession, folder: SnapshotSource) -> DataFrame:
    """Publish each grid's six key findings with their supporting metrics."""
    return publish.publish_findings(
        create_replay_workspace(open_snapshot(spark, folder))
    )
