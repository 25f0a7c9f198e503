"""Dashboard tables: the denormalized daily view, the yearly measures and the KPI cards."""

from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.cluster import materialize_observing
from wattledger.functions import dates, day_sets
from wattledger.functions.quantities import ratio
from wattledger.operators.completeness import (
    GRID_DAY_KEY,
    MIN_REPORTING_SHARE,
    mask_incomplete_days,
    aggregate_grid_days,
)
from wattledger.operators.dimensions import with_state
from wattledger.operators.joins import is_auto_broadcastable, lookup
from wattledger.operators.measures import (
    ROLLING_DAYS,
    average_demand,
    get_latest_fact_date,
    growth_fraction,
    unmet_fraction,
)
from wattledger.schemas import FACT_KEY, MEASURES

# Bitmask columns that record which days of a year have facts. Unlike distinct counts, bitmasks can
# be rolled up from states to regions and grids without rescanning the facts.
_YEAR_BLOCK_COLUMNS = [
    f"days_{block}" for block in range(366 // day_sets.BLOCK_DAYS + 1)
]


def dashboard_daily(
    facts: DataFrame,
    states: DataFrame,
    weather: DataFrame,
    min_share: Fraction = MIN_REPORTING_SHARE,
) -> DataFrame:
    """Denormalize the star schema into one daily table with weather and completeness columns.

    The weather and dimension joins share at most one shuffle by state. Completeness is aggregated
    during the scan and joined back, so filtering the result cannot change it. The facts are only
    shuffled again if that aggregate is too large to broadcast, with a large grid's days salted.
    """
    known_facts = _filter_known_states(facts, states)
    grid_days = aggregate_grid_days(
        known_facts, states, F.count("*").alias("fact_count"), min_share=min_share
    )
    grid_days = grid_days.select(
        *GRID_DAY_KEY, "states_reporting", "is_complete_day", "fact_count"
    )
    return (
        with_state(_with_temperature(facts, weather), states, "region_code")
        .transform(lookup, grid_days, GRID_DAY_KEY, "left", frequency="fact_count")
        .select(
            "report_date",
            "state_name",
            "grid_code",
            "region_code",
            *MEASURES,
            "tmean_c",
            dates.is_weekend("report_date").alias("is_weekend"),
            dates.season("report_date").alias("season"),
            dates.fin_year("report_date").alias("fin_year"),
            F.col("states_reporting").alias("states_reporting_energy"),
            "is_complete_day",
        )
    )


def _filter_known_states(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Drop facts whose `state_id` is not in the dimension. There are few such ids, usually none."""
    unknown_ids = facts.select("state_id").distinct().join(states, "state_id", "left")
    unknown_ids = unknown_ids.filter(F.isnull("state_name")).select("state_id")
    unknown_ids, metrics = materialize_observing(unknown_ids, count=F.count("*"))
    return lookup(facts, unknown_ids, "state_id", "anti") if metrics["count"] else facts


def _with_temperature(facts: DataFrame, weather: DataFrame) -> DataFrame:
    """Add `tmean_c` from the weather table.

    A table too large to broadcast is matched with a union and a window instead of a join, which
    leaves the rows partitioned by state.
    """
    weather = weather.select(*FACT_KEY, "tmean_c")
    if is_auto_broadcastable(weather):
        return facts.join(weather, list(FACT_KEY), "left")
    state_window = Window.partitionBy("state_id").orderBy(
        "report_date", F.asc_nulls_first("is_fact")
    )
    is_same_day = F.lag("report_date").over(state_window) == F.col("report_date")
    return (
        facts.withColumn("is_fact", F.lit(True))
        .unionByName(weather, allowMissingColumns=True)
        .withColumn("tmean_c", F.when(is_same_day, F.lag("tmean_c").over(state_window)))
        .filter("is_fact")
    )


def compute_yearly_measures(
    facts: DataFrame, states: DataFrame, min_share: Fraction = MIN_REPORTING_SHARE
) -> DataFrame:
    """Compute all six measures for every grid, region and state in each financial year.

    The facts are aggregated once into partial aggregates per state and year, which are then rolled
    up to each level. Facts for states missing from the dimension count toward their grid only.
    """
    member_by_level = F.create_map(
        *(F.lit("grid"), F.col("grid_code")),
        *(F.lit("region"), F.col("region_code")),
        *(F.lit("state"), F.col("state_name")),
    )
    member_keys = ["grid_code", "level", "member"]
    sum_columns = ("energy", "shortage", "base", "closing_energy", "carried_energy")
    bitmask_columns = ("closing_days", "carried_days", *_YEAR_BLOCK_COLUMNS)
    yearly_totals = (
        _aggregate_state_years(
            mask_incomplete_days(facts, states, min_share), get_latest_fact_date(facts)
        )
        .join(
            states.select("state_id", "state_name", "region_code"), "state_id", "left"
        )
        .select("*", F.explode(member_by_level).alias("level", "member"))
        .filter(F.col("member").isNotNull())
        .groupBy(*member_keys, "year")
        .agg(
            F.max("peak").alias("peak"),
            *(F.sum(name).alias(name) for name in sum_columns),
            *(
                F.bit_count(F.zeroifnull(F.bit_or(name))).alias(name)
                for name in bitmask_columns
            ),
        )
    )

    def prior_year_value(name: str) -> Column:
        return F.first(name).over(
            Window.partitionBy(*member_keys).orderBy("year").rangeBetween(-1, -1)
        )

    def closing_window_total(suffix: str) -> Column:
        return F.zeroifnull(f"closing_{suffix}") + F.zeroifnull(
            prior_year_value(f"carried_{suffix}")
        )

    return yearly_totals.select(
        "grid_code",
        dates.fin_year_label(F.col("year")).alias("fin_year"),
        "level",
        "member",
        *dashboard_measure_columns(
            prior=prior_year_value("base"),
            day_count=sum(F.col(name) for name in _YEAR_BLOCK_COLUMNS),
            rolling_average=ratio(
                closing_window_total("energy"), closing_window_total("days")
            ),
        ),
    )


def _aggregate_state_years(masked_facts: DataFrame, last_date: date) -> DataFrame:
    """Compute partial aggregates per state and financial year.

    `base` is the baseline for the next year's year-on-year comparison. `closing_*` covers the
    rolling window at the end of the year or of the data, and `carried_*` covers the part of the
    next year's closing window that falls in this year.
    """
    day = F.col("report_date")
    energy = F.col("gated_energy")

    def rolling_window_aggs(
        prefix: str, age: Column, condition: Column
    ) -> list[Column]:
        in_window = condition & (age < ROLLING_DAYS) & energy.isNotNull()
        return [
            F.sum(F.when(in_window, energy)).alias(f"{prefix}_energy"),
            F.bit_or(F.when(in_window, day_sets.day_bitmask(age))).alias(
                f"{prefix}_days"
            ),
        ]

    age = F.col("age")
    in_latest_year = F.col("year") == dates.fin_year_start(F.lit(last_date))
    year_end = F.least(dates.fin_year_end(F.col("year")), F.lit(last_date))
    baseline_end = dates.subtract_year(last_date, keep_month_end=True)
    return (
        masked_facts.withColumn("year", dates.fin_year_start(day))
        .withColumn("age", F.datediff(year_end, day))
        .groupBy("grid_code", "state_id", "year")
        .agg(
            F.sum(energy).alias("energy"),
            F.sum("gated_shortage").alias("shortage"),
            F.max("peak_demand_mw").alias("peak"),
            F.sum(F.when(day <= baseline_end, energy)).alias("base"),
            *rolling_window_aggs("closing", age, F.lit(True)),
            *rolling_window_aggs(
                "carried", F.datediff(F.lit(last_date), day), ~in_latest_year
            ),
            *(
                F.bit_or(
                    F.when(day_sets.block(age) == block, day_sets.day_bitmask(age))
                ).alias(name)
                for block, name in enumerate(_YEAR_BLOCK_COLUMNS)
            ),
        )
    )


def build_dashboard_cards(
    facts: DataFrame,
    states: DataFrame,
    first_date: date,
    last_date: date,
    state_filter: Column | None = None,
    group_by: Sequence[str] = ("grid_code",),
    min_share: Fraction = MIN_REPORTING_SHARE,
) -> DataFrame:
    """Compute all six measures and `prior_year_mu` for a date range and optional state filter.

    `state_filter` is a predicate on the state dimension, and `group_by` names any of its
    attributes. The state filter does not affect the completeness check, and the date range does
    not exclude the lookback days that the year-on-year and rolling measures need.
    """
    day = F.col("report_date")
    energy = F.col("gated_energy")
    in_range = day.between(first_date, last_date)
    in_prior_year = day.between(
        dates.subtract_year(first_date),
        dates.subtract_year(last_date, keep_month_end=True),
    )
    in_rolling_window = day.between(last_date - timedelta(ROLLING_DAYS - 1), last_date)
    filtered_states = states if state_filter is None else states.filter(state_filter)
    return (
        mask_incomplete_days(
            facts.filter(in_range | in_prior_year | in_rolling_window),
            states,
            min_share,
        )
        .transform(with_state, filtered_states, "region_code", "is_ut")
        .groupBy(*group_by)
        .agg(
            F.bool_or(in_range).alias("has_facts"),
            F.sum(F.when(in_range, energy)).alias("energy"),
            F.sum(F.when(in_range, F.col("gated_shortage"))).alias("shortage"),
            F.max(F.when(in_range, F.col("peak_demand_mw"))).alias("peak"),
            F.count_distinct(F.when(in_range, day)).alias("day_count"),
            F.sum(F.when(in_prior_year, energy)).alias("prior_year_mu"),
            F.sum(F.when(in_rolling_window, energy)).alias("recent_energy"),
            F.count_distinct(F.when(in_rolling_window & energy.isNotNull(), day)).alias(
                "recent_days"
            ),
        )
        .filter("has_facts")
        .select(
            *group_by,
            "prior_year_mu",
            *dashboard_measure_columns(
                prior=F.col("prior_year_mu"),
                day_count=F.col("day_count"),
                rolling_average=ratio(F.col("recent_energy"), F.col("recent_days")),
            ),
        )
    )


def dashboard_measure_columns(
    prior: Column, day_count: Column, rolling_average: Column
) -> list[Column]:
    """Build the six measure columns from the `energy`, `shortage` and `peak` aggregates."""
    energy, peak = F.col("energy"), F.col("peak")
    return [
        energy.alias("total_energy_met_mu"),
        peak.alias("peak_demand_max_mw"),
        growth_fraction(energy, prior).alias("energy_yoy"),
        unmet_fraction(F.col("shortage"), energy).alias("shortage_rate"),
        ratio(peak, average_demand(energy, day_count)).alias("peak_to_avg_ratio"),
        rolling_average.alias("rolling_avg_30d_mu"),
    ]
