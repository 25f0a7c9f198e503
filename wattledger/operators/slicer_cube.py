"""Precompute the dashboard's six measures for every slicer combination.

Facts are pre-aggregated once per date segment (the `stretch` column): the days of one month that
every year and season selection treats identically. Only these partial aggregates are expanded
across slicer combinations. Both broadcast tables derive from the calendar alone, which bounds
their size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import materialize
from wattledger.functions import dates, day_sets
from wattledger.functions.quantities import ratio
from wattledger.operators.completeness import MIN_REPORTING_SHARE, mask_incomplete_days
from wattledger.operators.dashboard import dashboard_measure_columns
from wattledger.operators.dimensions import build_date_dim, with_state
from wattledger.operators.measures import ROLLING_DAYS
from wattledger.operators.quality import ALL

_LOCATION_DIMENSIONS = ("grid_code", "region_code", "territory")
_TIME_DIMENSIONS = ("fin_year", "season")


def slicer_cube(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Build one row per grid and slicer combination with matching facts; `ALL` means no filter.

    Completeness is evaluated at grid level. The prior-year and rolling 30-day measures respect the
    region and territory filters but can include dates outside the selected year and season.
    """
    segments = _build_date_segments(materialize(build_date_dim(facts)))
    segment_lookup = segments.select("stretch", F.explode("dates").alias("report_date"))
    masked_facts = mask_incomplete_days(facts, states, min_share).join(
        F.broadcast(segment_lookup), "report_date"
    )

    def get_role_metric(role: str, metric: str) -> Column:
        return F.when(F.col("role") == role, F.col(metric))

    return (
        _aggregate_segments(masked_facts, states)
        .join(F.broadcast(segments.select("stretch", F.inline("roles"))), "stretch")
        .groupBy(*_LOCATION_DIMENSIONS, *_TIME_DIMENSIONS)
        .agg(
            F.max(get_role_metric("selected", "peak")).alias("peak"),
            *(
                F.sum(get_role_metric("selected", name)).alias(name)
                for name in ("energy", "shortage", "days")
            ),
            F.sum(get_role_metric("base", "energy")).alias("prior"),
            ratio(
                *(
                    F.sum(get_role_metric("recent", name))
                    for name in ("energy", "totals")
                )
            ).alias("rolling"),
        )
        .filter(F.isnotnull("days"))
        .select(
            *_LOCATION_DIMENSIONS,
            *_TIME_DIMENSIONS,
            *dashboard_measure_columns(F.col("prior"), F.col("days"), F.col("rolling")),
        )
    )


def _explode_with_all(value: Column | str) -> Column:
    return F.explode(F.array(value, F.lit(ALL)))


def _build_date_segments(calendar: DataFrame) -> DataFrame:
    """Build one row per date segment with its `dates` and its `roles` per year and season.

    The roles are selected (current period), base (prior year) and recent (rolling window).
    """
    first_date = F.col("month")
    last_date = F.col("last")
    months = (
        calendar.withColumn("fin_year", _explode_with_all("fin_year"))
        .withColumn("season", _explode_with_all("season"))
        .groupBy(*_TIME_DIMENSIONS, F.trunc("date_id", "month").alias("month"))
        .agg(F.max("date_id").alias("last"))
    )
    period_ends = months.groupBy(*_TIME_DIMENSIONS).agg(F.max(last_date).alias("last"))
    prior_year_date = F.add_months(last_date, -12)
    base_end = F.when(
        last_date == F.last_day(last_date), F.last_day(prior_year_date)
    ).otherwise(prior_year_date)

    def explode_role_dates(
        role: str, periods: DataFrame, start: Column, end: Column
    ) -> DataFrame:
        role_struct = F.struct(*_TIME_DIMENSIONS, F.lit(role).alias("role"))
        return periods.select(
            role_struct.alias("role"), dates.explode_date_range(start, end).alias("day")
        )

    return materialize(
        explode_role_dates("selected", months, first_date, last_date)
        .union(
            explode_role_dates("base", months, F.add_months(first_date, -12), base_end)
        )
        .union(
            explode_role_dates(
                "recent",
                period_ends,
                F.date_sub(last_date, ROLLING_DAYS - 1),
                last_date,
            )
        )
        .groupBy("day")
        .agg(F.sort_array(F.collect_list("role")).alias("roles"))
        .groupBy(F.trunc("day", "month"), "roles")
        .agg(F.min("day").alias("stretch"), F.collect_list("day").alias("dates"))
    )


def _aggregate_segments(masked_facts: DataFrame, states: DataFrame) -> DataFrame:
    """Aggregate energy, shortage and peak demand by location and date segment.

    `days` counts the distinct days with facts, and `totals` counts those with non-null energy.
    """
    day_bit = day_sets.day_bitmask(F.dayofmonth("report_date"))
    territory = (
        F.when(F.col("is_ut"), "yes").when(~F.col("is_ut"), "no").otherwise("unknown")
    )
    aggregates = [
        F.max("peak").alias("peak"),
        *(F.sum(name).alias(name) for name in ("energy", "shortage")),
        *(F.bit_or(name).alias(name) for name in ("days", "totals")),
    ]
    column_mapping = {
        "gated_energy": "energy",
        "gated_shortage": "shortage",
        "peak_demand_mw": "peak",
    }
    return (
        masked_facts.withColumnsRenamed(column_mapping)
        .withColumns(
            {"days": day_bit, "totals": F.when(F.isnotnull("energy"), day_bit)}
        )
        .groupBy("grid_code", "state_id", "stretch")
        .agg(*aggregates)
        .transform(with_state, states, "region_code", "is_ut")
        .withColumn("region_code", _explode_with_all("region_code"))
        .withColumn("territory", _explode_with_all(territory))
        .groupBy(*_LOCATION_DIMENSIONS, "stretch")
        .agg(*aggregates)
        .withColumns({name: F.bit_count(name) for name in ("days", "totals")})
    )
