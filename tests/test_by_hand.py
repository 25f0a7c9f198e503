"""Tests for analyses and measures against hand-computed values. Day 0 is Monday, 1 January 2024."""

from datetime import date, timedelta

import pytest

from tests.support import day, make_fact_row, rows, state
from wattledger.jobs.publish import get_display_order
from wattledger.operators import (
    completeness,
    growth,
    measures,
    peak_stress,
    peaks,
    weather,
)
from wattledger.operators.slicer_cube import slicer_cube

MARCH_31 = date(2024, 3, 31)
APRIL_1 = date(2024, 4, 1)


@pytest.fixture(scope="module")
def gated(make):
    """Return facts and two states where day 0 and 31 March are complete but day 1 and 1 April are not."""
    facts = make.facts(
        make_fact_row(1, 0, 48, peak=1000, energy_shortage_mu=2),
        make_fact_row(2, 0, 0, peak=50, energy_shortage_mu=0),
        make_fact_row(1, 1, 500, peak=3000, energy_shortage_mu=90),
        make_fact_row(2, 1),
        make_fact_row(1, MARCH_31, 24, peak=1500, energy_shortage_mu=6),
        make_fact_row(2, MARCH_31, 0),
        make_fact_row(1, APRIL_1, 7, energy_shortage_mu=1),
    )
    return facts, make.states(state(1), state(2, region_code="SR", is_ut=None))


def test_trend_lags_twelve_rows_and_growth_is_null_for_zero_baseline(make):
    months = [date(2022 + n // 12, n % 12 + 1, 9) for n in range(16) if n != 5]
    energies = [8, 0, None] + [1] * 9 + [9, 5, 5]
    trend = growth.national_trend(
        make.facts(*(make_fact_row(1, *pair) for pair in zip(months, energies)))
    )
    assert rows(trend.drop("grid_code"))[11:] == [
        (date(2023, 1, 1), 1, None, None),
        (date(2023, 2, 1), 9, 8, 12.5),
        (date(2023, 3, 1), 5, 0, None),
        (date(2023, 4, 1), 5, None, None),
    ]


def test_rolling_peak_window_spans_thirty_rows_including_nulls(make):
    facts = make.facts(
        make_fact_row(1, -1),
        make_fact_row(1, 0, peak=9),
        *(make_fact_row(1, 5 * n) for n in range(1, 31)),
    )
    actual = peaks.rolling_peaks(facts, make.states(state(1)))
    rolling_maxima = [
        peak for _, peak in rows(actual, "report_date", "rolling_30d_max_mw")
    ]
    assert rolling_maxima == [None] + [9] * 30 + [None]


def test_weekend_effect_pools_state_days_and_requires_weekday_and_weekend_rows(make):
    pooled_rows = [
        make_fact_row(1, 3, peak=10),
        make_fact_row(1, 4, peak=20),
        make_fact_row(2, 4, peak=60),
        make_fact_row(2, 5, peak=20),
    ]
    facts = make.facts(
        *pooled_rows,
        make_fact_row(1, 6),
        make_fact_row(3, 0, peak=1),
        make_fact_row(4, 0, peak=1),
        make_fact_row(4, 6),
    )
    states = make.states(
        state(1), state(2), state(3, region_code="ER"), state(4, region_code="SR")
    )
    expected = [("G", "NR", 30, 20, -33.33), ("G", "SR", 1, None, None)]
    assert rows(peaks.weekend_effect(facts, states)) == expected


def test_seasons_start_in_march_july_and_october(make):
    peak_by_month_day = {
        (2, 29): 10,
        (3, 1): 20,
        (6, 30): 30.1,
        (7, 1): 5,
        (9, 30): None,
        (10, 1): 20,
    }
    facts = [
        make_fact_row(1, date(2024, *month_day), peak=peak)
        for month_day, peak in peak_by_month_day.items()
    ]
    facts += [make_fact_row(2, 0, peak=0), make_fact_row(2, APRIL_1, peak=3)]
    actual = peaks.seasonal_profile(make.facts(*facts), make.states(state(1), state(2)))
    assert rows(actual) == [("S1", 25.1, 5, 15, 1.67), ("S2", 3, None, 0, None)]


def test_load_factor_averages_ignore_nulls_independently(make):
    facts = make.facts(
        make_fact_row(1, 0, 24),
        make_fact_row(1, 1, 48),
        make_fact_row(1, 2, peak_met_mw=2250),
        make_fact_row(2, 0, 24, peak_met_mw=0),
    )
    actual = peaks.load_factor(facts, make.states(state(1), state(2)))
    assert rows(actual) == [("S1", 2250, 1500, 0.667), ("S2", 0, 1000, None)]


def test_coverage_compares_row_counts_with_table_date_range(make):
    facts = make.facts(make_fact_row(1, 0), make_fact_row(9, 2))
    actual = completeness.coverage_audit(facts, make.states(state(1), state(2)))
    assert rows(actual) == [("S1", 3, 1, 2, 66.67), ("S2", 3, 0, 3, 100)]


def test_missing_data_breakdown_separates_three_categories(gated):
    expected = [("S1", 88, 0, 2, 2, 88), ("S2", 89, 1, 0, 2, 89)]
    assert rows(completeness.missing_data_breakdown(*gated)) == expected


def test_total_energy_is_null_without_complete_days_and_preserves_zero(gated):
    assert rows(measures.total_energy_met(*gated).drop("grid_code")) == [
        ("NR", day(0), 48),
        ("NR", date(2024, 3, 1), 24),
        ("NR", APRIL_1, None),
        ("SR", day(0), 0),
        ("SR", date(2024, 3, 1), 0),
    ]


def test_max_peak_demand_includes_incomplete_days(gated):
    expected = [
        ("NR", "2023-2024", 3000),
        ("NR", "2024-2025", None),
        ("SR", "2023-2024", 50),
    ]
    assert rows(measures.peak_demand_max(*gated).drop("grid_code")) == expected


def test_shortage_rate_excludes_incomplete_days_and_is_null_without_demand(gated):
    assert rows(measures.shortage_rate(*gated)) == [
        ("S1", "2023-2024", 8, 72, 0.1),
        ("S1", "2024-2025", None, None, None),
        ("S2", "2023-2024", 0, 0, None),
    ]


def test_average_demand_denominator_includes_incomplete_days(gated):
    assert rows(measures.peak_to_avg_ratio(*gated)) == [
        ("S1", "Summer", 2, 500, 1500, 3),
        ("S1", "Winter", 2, 1000, 3000, 3),
        ("S2", "Summer", 1, 0, None, None),
        ("S2", "Winter", 2, 0, 50, None),
    ]


def test_rolling_average_spans_thirty_calendar_days_and_skips_gaps(gated):
    actual = [row[2:] for row in rows(measures.rolling_avg_30d(*gated))]
    assert actual == [(48, 1)] * 30 + [(None, 0)] * 60 + [(24, 1)] * 2


def test_cube_lookback_extends_beyond_date_slicers(gated):
    cube = {row[1:5]: row[5:] for row in rows(slicer_cube(*gated))}
    assert cube["ALL", "ALL", "ALL", "ALL"] == (72, 3000, None, 0.1, 4, 24)
    assert cube["NR", "no", "2024-2025", "Summer"] == (None, None, None, None, None, 24)
    assert cube["ALL", "unknown", "ALL", "Winter"] == (0, 50, None, None, None, None)
    assert ("SR", "ALL", "2024-2025", "ALL") not in cube


def test_peak_ratio_requires_350_rows_including_nulls(make):
    facts = [
        make_fact_row(
            day_count,
            APRIL_1 + timedelta(n),
            *((24 * n, 1000 * n) if n in (1, 3) else ()),
        )
        for day_count in (349, 350)
        for n in range(day_count)
    ]
    actual = peak_stress.fy_peak_ratio(
        make.facts(*facts), make.states(state(349), state(350))
    )
    assert rows(actual) == [("S350", "2024-2025", "G", 350, 1.5)]


def test_missing_weather_requests_join_cities_on_state_name_not_id(make):
    city_rows = [
        ("swapped", 2, "S1"),
        ("absent id", 99, "S1"),
        ("no such state", 2, "S3"),
    ]
    cities = make.cities(
        *(dict(zip(("city", "state_id", "state_name"), c)) for c in city_rows)
    )
    existing_weather = make.weather(
        *({"state_id": 1, "report_date": day(n)} for n in (0, 3))
    )
    states = make.states(state(1), state(2))
    facts = make.facts(make_fact_row(1, 0), make_fact_row(2, 3))
    actual = weather.missing_weather_requests(cities, states, existing_weather, facts)
    expected = [(city, day(1), day(2), 2) for city in ("absent id", "swapped")]
    assert rows(actual, "city", "start_date", "end_date", "day_count") == expected


@pytest.mark.parametrize(
    ("analysis", "column", "expected"),
    [
        ("shortage_hotspots", "pct_days_with_shortage", "DBCA"),
        ("seasonal_profile", "summer_to_winter_ratio", "DBCA"),
        ("growth_leaders", "avg_yoy_growth_pct", "ADBC"),
        ("coverage_audit", "pct_missing", "DBCA"),
        ("weekend_effect", "pct_difference", "BCDA"),
        ("load_factor", "load_factor", "BCDA"),
        ("rolling_peaks", "report_date", "ABCD"),
        ("demand_spikes", "report_date", "ABCD"),
        ("national_trend", "national_energy_met_mu", "DCBA"),
    ],
)
def test_display_order_handles_nulls_and_ties(spark, analysis, column, expected):
    input_df = spark.sql(
        f"""SELECT name AS state_name, name AS region_code, 'G' AS grid_code, 1 AS quarter, month,
                   value AS {column}
            FROM VALUES ('C', 2, 1), ('A', 4, NULL), ('D', 1, 2), ('B', 3, 1)
                AS given (name, month, value)"""
    )
    sorted_rows = input_df.orderBy(*get_display_order(analysis)).collect()
    assert "".join(row.state_name for row in sorted_rows) == expected
