"""Parse weather API JSON responses into daily temperatures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from wattledger.functions import day_sets
from wattledger.functions.text import to_iso_date
from wattledger.operators.dimensions import calendar_span
from wattledger.operators.joins import lookup
from wattledger.operators.ordering import dedup_keep_last
from wattledger.schemas import FACT_KEY, QUANTITY, TEMPERATURES, TEXT, schema

# The arrays parallel to `time` in a response's `daily` object.
API_FIELD_BY_COLUMN = {
    "tmax_c": "temperature_2m_max",
    "tmin_c": "temperature_2m_min",
    "tmean_c": "temperature_2m_mean",
}
# Parse elements as variants so a non-numeric value does not invalidate its array or the response.
RESPONSE_BODY_SCHEMA = schema(
    daily=schema(
        time=ArrayType(TEXT),
        **dict.fromkeys(API_FIELD_BY_COLUMN.values(), ArrayType(VariantType())),
    )
)

_HTTP_OK = 200
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_single_json_object(body: Column) -> Column:
    """Check that the body is exactly one JSON object with no trailing content.

    Spark ignores text after a JSON value, so the body is parsed as the first element of an array,
    followed by a sentinel. The sentinel is the body's own hash, which the body cannot forge.
    """
    sentinel = F.sha2(body, 256)
    wrapped_body = F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    items = F.from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS)
    is_single_value = (F.array_size(items) == 2) & (F.get(items, 1) == sentinel)
    return (body.rlike(r"\A\s*\{") & is_single_value).eqNullSafe(True)


def validate_responses(responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Validate distinct responses, adding `state_id`, `feed`, parsed `daily` and any `failure`."""
    lengths = [
        F.array_size(F.col("daily")[name])
        for name in ("time", *API_FIELD_BY_COLUMN.values())
    ]
    failure = (
        F.when(F.col("state_id").isNull(), "unknown_city")
        .when(~F.col("http_status").eqNullSafe(_HTTP_OK), "http_error")
        .when(~_is_single_json_object(F.col("body")), "bad_json")
        .when(F.isnull(sum(lengths)), "missing_field")
        .when(F.least(*lengths) != F.greatest(*lengths), "uneven_arrays")
        .when(
            F.exists("daily.time", lambda text: to_iso_date(text).isNull()), "bad_date"
        )
    )
    return (
        responses.distinct()
        .transform(lookup, cities.select("city", "state_id", "feed"), "city", "left")
        .withColumn(
            "daily",
            F.from_json("body", RESPONSE_BODY_SCHEMA, _STRICT_JSON_OPTIONS)["daily"],
        )
        .select(
            "response_id", "city", "state_id", "feed", "daily", failure.alias("failure")
        )
    )


def get_failed_responses(validated_responses: DataFrame) -> DataFrame:
    """Return the responses that failed validation as failure log records."""
    return validated_responses.filter(F.col("failure").isNotNull()).select(
        F.lit("weather").alias("source"),
        F.col("response_id").cast("string").alias("item"),
        F.col("failure").alias("reason"),
    )


def read_weather_json(validated_responses: DataFrame) -> DataFrame:
    """Explode each valid response into one row per day. Non-numeric JSON values become null."""
    days = F.arrays_zip(
        *(f"daily.{name}" for name in ("time", *API_FIELD_BY_COLUMN.values()))
    )
    valid_days = F.when(F.col("failure").isNull(), days)
    return validated_responses.select(
        "*", F.posexplode(valid_days).alias("day_no", "day")
    ).select(
        "response_id",
        "day_no",
        "city",
        "state_id",
        F.col("day.time").try_cast("date").alias("report_date"),
        *(
            F.to_json(f"day.{field}").try_cast("double").alias(column)
            for column, field in API_FIELD_BY_COLUMN.items()
        ),
    )


def verify_state_ids(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Return cities whose manually entered state ID is unknown or belongs to another state."""
    actual = states.select("state_id", F.col("state_name").alias("actual_name"))
    return (
        cities.withColumnRenamed("state_name", "assumed_name")
        .join(actual, "state_id", "left")
        .filter(~F.col("assumed_name").eqNullSafe(F.col("actual_name")))
        .select("city", "feed", "state_id", "assumed_name", "actual_name")
    )


def get_latest_temperatures(
    validated_responses: DataFrame, mismatches: DataFrame
) -> DataFrame:
    """Return the latest temperatures per state and date, excluding feeds with a mismatched city."""
    rejected_feeds = mismatches.select("feed").distinct()
    daily_temperatures = read_weather_json(
        lookup(validated_responses, rejected_feeds, "feed", "anti")
    )
    return dedup_keep_last(
        daily_temperatures, FACT_KEY, ["response_id", "day_no"]
    ).select(
        *FACT_KEY,
        "city",
        "response_id",
        *(F.col(name).try_cast(QUANTITY).alias(name) for name in TEMPERATURES),
    )


def _covered_date_ranges(weather: DataFrame) -> DataFrame:
    """Return each state's contiguous date ranges with weather data, split at block boundaries."""
    epoch_day = F.unix_date("report_date")
    return (
        weather.groupBy("state_id", day_sets.block(epoch_day).alias("block"))
        .agg(F.bit_or(day_sets.day_bitmask(epoch_day)).alias("days"))
        .select("state_id", F.inline(day_sets.runs(F.col("days"), F.col("block"))))
        .select(
            "state_id",
            F.date_from_unix_date("first").alias("first_date"),
            F.date_from_unix_date("last").alias("last_date"),
        )
    )


def missing_weather_requests(
    cities: DataFrame, states: DataFrame, weather: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build one backfill request per city and contiguous gap in its state's weather data.

    Gaps are limited to the date range of the whole fact table. Cities are joined to states by name
    because their state IDs are entered manually; cities with an unknown state name are skipped.
    """
    cities = cities.drop("state_id").join(
        states.select("state_name", "state_id"), "state_name"
    )
    state_window = Window.partitionBy("state_id").orderBy(
        F.asc_nulls_first("first_date")
    )
    min_date, max_date = calendar_span(facts)
    # A null-dated sentinel row sorts first in each state to capture the gap before its first range.
    sentinel_rows = cities.select("state_id").distinct()
    gaps = (
        _covered_date_ranges(weather)
        .unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("resumes", F.lead("first_date").over(state_window))
        .withColumn("start_date", F.greatest(F.date_add("last_date", 1), min_date))
        .withColumn("end_date", F.least(F.date_sub("resumes", 1), max_date))
        .withColumn("day_count", F.datediff("end_date", "start_date") + 1)
        .filter((F.col("day_count") > 0) & min_date.isNotNull())
    )
    return cities.join(gaps, "state_id").select(
        "city", "feed", "lat", "lon", "start_date", "end_date", "day_count"
    )
