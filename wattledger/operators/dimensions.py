"""Builders and lookup helpers for the state and date dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions import dates
from wattledger.operators.ordering import number_rows

STATE_ATTRIBUTES = ("state_name", "grid_code", "region_code", "is_ut")


def with_state(rows: DataFrame, states: DataFrame, *attributes: str) -> DataFrame:
    """Join `state_name` and other attributes on `state_id`, dropping rows with unknown states.

    The dimension grows with the facts, so it has no broadcast hint: Spark broadcasts it while it
    fits the threshold. Callers aggregate by id first, which keeps the join small either way.
    """
    return rows.join(states.select("state_id", "state_name", *attributes), "state_id")


def build_state_dim(states: DataFrame, roster: DataFrame) -> DataFrame:
    """Upsert the roster into the state dimension by name, recording each row's `action`.

    Existing states keep their id. New states get ids after the current maximum, in roster order.
    """
    max_id = states.agg(F.coalesce(F.max("state_id"), F.lit(0))).scalar()
    inserted = number_rows(
        roster.join(states, "state_name", "left_anti"), [], ["roster_no"]
    )
    rows_by_action = {
        "kept": states.join(roster, "state_name", "left_anti"),
        "updated": roster.join(states.select("state_name", "state_id"), "state_name"),
        "inserted": inserted.withColumn("state_id", max_id + F.col("position")),
    }
    unchanged, updated, inserted = (
        rows.select("state_id", *STATE_ATTRIBUTES, F.lit(action).alias("action"))
        for action, rows in rows_by_action.items()
    )
    return unchanged.union(updated).union(inserted)


def date_bounds(date_column: Column | str = "report_date") -> list[Column]:
    """Return the min and max date aggregates, aliased as `first_date` and `last_date`."""
    return [
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    ]


def calendar_span(rows: DataFrame) -> tuple[Column, Column]:
    """Return the earliest and latest `report_date` as scalar subqueries."""
    return (
        rows.agg(F.min("report_date")).scalar(),
        rows.agg(F.max("report_date")).scalar(),
    )


def build_date_dim(df: DataFrame) -> DataFrame:
    """Build the date dimension: one row per day from the earliest to the latest `report_date`."""
    day = F.col("date_id")
    return (
        df.agg(*date_bounds())
        .select(
            dates.explode_date_range(F.col("first_date"), F.col("last_date")).alias(
                "date_id"
            )
        )
        .select(
            day,
            F.year(day).alias("year"),
            F.month(day).alias("month"),
            F.dayofmonth(day).alias("day"),
            F.weekday(day).alias("day_of_week"),
            dates.is_weekend(day).alias("is_weekend"),
            dates.fin_year(day).alias("fin_year"),
            dates.season(day).alias("season"),
        )
    )
