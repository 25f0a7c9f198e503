"""Warehouse data quality audits. Findings never fail the job, and no warehouse table is changed."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import run_concurrently
from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.operators.measures import map_display_name
from wattledger.operators.quality import check_constraints
from wattledger.operators.weather import missing_weather_requests, verify_state_ids
from wattledger.sources.workspace import Workspace


def audit_warehouse(
    workspace: Workspace, staged: DataFrame, cities: DataFrame, rules: DataFrame
) -> DataFrame:
    """Publish four full audits and return a summary with `audit`, `item`, `detail` and `amount`.

    The audits report violations per constraint, cities with a mismatched state ID, missing weather
    days per city, and total energy per state with its map display name.
    """
    facts = workspace.facts.read()
    states = workspace.states.read()
    weather = workspace.weather.read()
    audits = (
        partial(check_constraints, states, facts, weather, staged),
        partial(verify_state_ids, cities, states),
        partial(missing_weather_requests, cities, states, weather, facts),
        partial(map_display_name, facts, states, rules),
    )

    def publish_audit(audit: partial) -> DataFrame:
        name = audit.func.__name__
        return workspace.publish(name, cast_decimals_to_double(audit())).withColumn(
            "audit", F.lit(name)
        )

    tasks = [partial(publish_audit, audit) for audit in audits]
    constraints, mismatches, requests, map_totals = run_concurrently(
        workspace.spark, *tasks
    )
    missing_days = requests.groupBy("audit", "city").agg(
        F.sum("day_count").alias("days")
    )
    summaries = (
        _select_audit_items(
            constraints, F.concat_ws("/", "table_name", "rule"), amount="violations"
        ),
        _select_audit_items(mismatches, F.col("city"), detail="actual_name"),
        _select_audit_items(missing_days, F.col("city"), amount="days"),
        _select_audit_items(
            map_totals, F.col("state_name"), "map_display_name", "total_energy_met_mu"
        ),
    )
    return reduce(DataFrame.union, summaries)


def _select_audit_items(
    audit_df: DataFrame,
    item: Column,
    detail: str | None = None,
    amount: str | None = None,
) -> DataFrame:
    def col_or_null(col_name: str | None) -> Column:
        return F.col(col_name) if col_name else F.lit(None)

    return audit_df.select(
        "audit",
        item.alias("item"),
        col_or_null(detail).cast("string").alias("detail"),
        col_or_null(amount).cast("double").alias("amount"),
    )
