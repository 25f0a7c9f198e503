"""Load weather API responses into the weather table."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import run_concurrently, materialize, materialize_observing
from wattledger.jobs.reports import FAILURE_LOG
from wattledger.jobs.warehouse import Load, upsert_with_loaded_at
from wattledger.operators import weather
from wattledger.operators.dimensions import date_bounds
from wattledger.operators.staging import filter_since
from wattledger.sources.workspace import Workspace


class NoUsableResponseError(RuntimeError):
    """Raised when no response is valid, which suggests a systemic failure, not a bad city."""


def verify_cities(
    workspace: Workspace, cities_df: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Log and return every city whose state id does not match the stored dimension."""
    mismatches_df = materialize(
        weather.verify_state_ids(cities_df, workspace.states.read())
    )
    workspace.log("city_mismatches", mismatches_df, run_id)
    return mismatches_df


def upsert_weather(
    workspace: Workspace, daily_df: DataFrame, version_columns: Sequence[str] = ()
) -> Load:
    """Upsert one row of temperatures per state id and date."""
    workspace.weather.create()
    return upsert_with_loaded_at(workspace.weather, daily_df, version_columns)


def load_weather(
    workspace: Workspace,
    responses_df: DataFrame,
    cities_df: DataFrame,
    since: date | None = None,
) -> Load:
    """Load the latest response for each state and date, from `since` onward.

    Invalid responses are logged and skipped. A feed with a mismatched city is excluded entirely,
    so that weather is never attributed to the wrong state.
    """
    validated_df = weather.validate_responses(responses_df, cities_df)
    mismatches_df, (validated_df, metrics) = run_concurrently(
        workspace.spark,
        lambda: verify_cities(workspace, cities_df),
        lambda: materialize_observing(
            validated_df, usable=F.count_if(F.isnull("failure"))
        ),
    )
    workspace.log(FAILURE_LOG, weather.get_failed_responses(validated_df))
    if not metrics["usable"]:
        raise NoUsableResponseError(
            f"no weather response is usable; see the log {FAILURE_LOG!r}"
        )
    daily_df = filter_since(
        weather.get_latest_temperatures(validated_df, mismatches_df), since
    )
    result = upsert_weather(workspace, daily_df)
    summary_df = result.written().agg(
        F.count("*").alias("rows_upserted"),
        *date_bounds(),
        F.count_distinct("city").alias("cities_loaded"),
    )
    city_count = cities_df.agg(F.count("*")).scalar()
    workspace.summarize(
        "weather_loads", summary_df.withColumn("cities_listed", city_count)
    )
    return replace(result, refusals=mismatches_df.count())
