"""Compute and publish the analyses and dashboard measures for downstream consumers."""

import re
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import run_concurrently, materialize
from wattledger.functions.quantities import cast_decimals_to_double
from wattledger.jobs.warehouse import register_tables
from wattledger.operators import (
    completeness,
    dashboard,
    forecasts,
    growth,
    peaks,
    shortages,
)
from wattledger.operators.findings import build_headline_findings
from wattledger.operators.series import daily_grid_energy
from wattledger.operators.slicer_cube import slicer_cube
from wattledger.sources.workspace import Workspace

DASHBOARD_VIEW = "v_dashboard_daily"
NATIONAL_VIEW = "v_national_daily"
VIEWS = (DASHBOARD_VIEW, NATIONAL_VIEW)


def create_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temp view with decimals cast to double, and return its DataFrame."""
    view = cast_decimals_to_double(df)
    view.createOrReplaceTempView(name)
    return view


def register_tables_and_views(
    workspace: Workspace, views: Collection[str] = VIEWS
) -> dict[str, DataFrame]:
    """Register the four warehouse tables and `views` as temp views, and return them by name."""
    tables = register_tables(workspace)
    inputs = tables["fact_state_daily"], tables["dim_state"]
    builders = {
        DASHBOARD_VIEW: partial(
            dashboard.dashboard_daily, *inputs, tables["fact_weather_daily"]
        ),
        NATIONAL_VIEW: partial(completeness.national_daily, *inputs),
    }
    return tables | {name: create_view(name, builders[name]()) for name in views}


def run_sql(workspace: Workspace, statement: str) -> DataFrame:
    """Run SQL against the warehouse, registering any views and published results it references."""
    tokens = set(re.findall(r"\w+", statement.lower()))
    for name in tokens.intersection(workspace.published_names()):
        create_view(name, workspace.read_published(name))
    register_tables_and_views(workspace, tokens.intersection(VIEWS))
    return workspace.spark.sql(statement)


def publish_analyses(workspace: Workspace) -> DataFrame:
    """Publish the ten analyses and the two views, and return the row count of each."""
    spark = workspace.spark
    tables = register_tables_and_views(workspace)
    facts = tables["fact_state_daily"]
    states = tables["dim_state"]
    analyses = {
        "dashboard_daily": partial(tables.get, DASHBOARD_VIEW),
        "national_daily": partial(tables.get, NATIONAL_VIEW),
        "rolling_peaks": partial(peaks.rolling_peaks, facts, states),
        "demand_spikes": partial(peaks.demand_spikes, facts, states),
        "national_trend": partial(growth.national_trend, facts),
        "state_ranking": partial(growth.state_ranking, facts, states),
        "growth_leaders": partial(growth.growth_leaders, facts, states),
        "shortage_hotspots": partial(shortages.shortage_hotspots, facts, states),
        "weekend_effect": partial(peaks.weekend_effect, facts, states),
        "seasonal_profile": partial(peaks.seasonal_profile, facts, states),
        "load_factor": partial(peaks.load_factor, facts, states),
        "coverage_audit": partial(completeness.coverage_audit, facts, states),
    }

    def publish_analysis(
        name: str, build_analysis: Callable[[], DataFrame]
    ) -> tuple[str, int]:
        return (
            name,
            workspace.publish(name, cast_decimals_to_double(build_analysis())).count(),
        )

    counts = run_concurrently(
        spark, *(partial(publish_analysis, *entry) for entry in analyses.items())
    )
    return spark.createDataFrame(counts, "analysis string, row_count bigint")


def get_display_order(analysis: str) -> list[Column | str]:
    """Return the sort keys for displaying an analysis, or an empty list if it has none.

    Results are stored unsorted because a global sort requires a shuffle and only display needs it.
    """
    sort_keys = {
        "national_trend": ["grid_code", "month"],
        "national_daily": ["grid_code", "report_date"],
        "state_ranking": ["grid_code", "rank", "state_name"],
        "rolling_peaks": ["state_name", "report_date"],
        "demand_spikes": ["state_name", "report_date"],
        "shortage_hotspots": [
            F.desc("pct_days_with_shortage"),
            "state_name",
            "quarter",
        ],
        "weekend_effect": [
            "grid_code",
            F.asc_nulls_last("pct_difference"),
            "region_code",
        ],
        "seasonal_profile": [F.desc_nulls_last("summer_to_winter_ratio"), "state_name"],
        "growth_leaders": [F.desc_nulls_first("avg_yoy_growth_pct"), "state_name"],
        "load_factor": [F.asc_nulls_last("load_factor"), "state_name"],
        "coverage_audit": [F.desc("pct_missing"), "state_name"],
    }
    return sort_keys.get(analysis, [])


def refresh_dashboard(workspace: Workspace) -> DataFrame:
    """Publish `dashboard_measures`: all six measures at every level, by financial year."""
    measures = dashboard.compute_yearly_measures(
        workspace.facts.read(), workspace.states.read()
    )
    return workspace.publish("dashboard_measures", cast_decimals_to_double(measures))


def publish_slicer_cube(workspace: Workspace) -> DataFrame:
    """Publish `slicer_cube` (the six measures per slicer combination) and create its temp view."""
    cube = slicer_cube(workspace.facts.read(), workspace.states.read())
    return create_view(
        "slicer_cube", workspace.publish("slicer_cube", cast_decimals_to_double(cube))
    )


def publish_findings(workspace: Workspace) -> DataFrame:
    """Publish `findings`, the business report per grid, listing each table's files only once."""
    facts = workspace.facts.read()
    states = workspace.states.read()
    key_col = "grid_code"
    fits = materialize_fits(
        workspace, forecasts.fit_holdout(daily_grid_energy(facts), key_col), key_col
    )
    findings = build_headline_findings(facts, workspace.weather.read(), states, fits)
    return workspace.publish("findings", cast_decimals_to_double(findings))


def materialize_fits(workspace: Workspace, fits: DataFrame, key_col: str) -> DataFrame:
    """Materialize forecast fits, and log the series that were skipped or did not converge."""
    fits = materialize(fits)
    workspace.log("unfitted_series", forecasts.get_unfitted_series(fits, key_col))
    return fits
