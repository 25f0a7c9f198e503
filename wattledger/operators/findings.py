"""Per-grid business report with six headline findings from the analyses and studies."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators import (
    cooling,
    forecasts,
    growth,
    peak_stress,
    peaks,
    shortages,
)
from wattledger.operators.ordering import top_n_per_group

_GRID_KEY = "grid_code"


def build_headline_findings(
    facts: DataFrame, weather: DataFrame, states: DataFrame, holdout_fits: DataFrame
) -> DataFrame:
    """Return one row per grid in the dimension, with null columns where a finding has no result.

    Four findings name a state: lowest load factor, most persistent shortages, fastest growth and
    highest temperature sensitivity. Null metrics are excluded, and ties are broken by state name.
    The other two are the grid's forecast error and whether its peak stress increased.
    """

    def select_top_state(
        metrics: DataFrame, alias: str, sort_order: Callable, *columns: str
    ) -> DataFrame:
        candidates = metrics.select("state_name", *columns).dropna(subset=columns[0])
        candidates = candidates.join(
            states.select("state_name", _GRID_KEY), "state_name"
        )
        top_states = top_n_per_group(
            candidates, [_GRID_KEY], [sort_order(columns[0]), "state_name"], 1
        )
        return top_states.select(_GRID_KEY, F.col("state_name").alias(alias), *columns)

    hotspots = shortages.shortage_persistence(facts, states).filter(
        "hotspot_quarters > 0"
    )
    regressions = cooling.cooling_regression(facts, weather, states)
    errors = forecasts.compute_forecast_mape(
        forecasts.seasonal_forecast(holdout_fits, _GRID_KEY), _GRID_KEY
    )
    differences = peak_stress.paired_fy_differences(
        peak_stress.fy_peak_ratio(facts, states)
    )
    stress = peak_stress.peak_stress_test(differences).select(
        _GRID_KEY, "p_value", "decision"
    )
    findings = (
        select_top_state(
            peaks.load_factor(facts, states), "peakiest_state", F.asc, "load_factor"
        ),
        select_top_state(hotspots, "shortage_state", F.desc, "hotspot_quarters"),
        select_top_state(
            growth.growth_leaders(facts, states),
            "growth_state",
            F.desc,
            "avg_yoy_growth_pct",
        ),
        select_top_state(
            regressions, "cooling_state", F.desc, "slope_mu_per_degree", "r_squared"
        ),
        errors.select(_GRID_KEY, "mape_raw", "mape_clean"),
        stress.toDF(_GRID_KEY, "stress_p_value", "stress_decision"),
    )
    report = states.select(_GRID_KEY).distinct()
    for finding in findings:
        report = report.join(finding, _GRID_KEY, "left")
    return report
