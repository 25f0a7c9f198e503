"""Boundary tests for the analyses and measures."""

from datetime import date, timedelta
from fractions import Fraction

import pytest

from tests.support import day, make_fact_row, rows, state
from wattledger.jobs.publish import get_display_order
from wattledger.operators import (
    completeness,
    dashboard,
    growth,
    measures,
    peaks,
    quality,
    shortages,
)


def test_complete_day_requires_thirty_of_thirty_four_states(make):
    complete_day_rows = [make_fact_row(n, 0, n) for n in range(30)]
    incomplete_day_rows = [make_fact_row(n, 1, n or None) for n in range(30)]
    inputs = make.facts(*complete_day_rows, *incomplete_day_rows), make.states(
        *map(state, range(34))
    )
    expected = [("G", day(0), 435, 30), ("G", day(1), None, 29)]
    assert rows(completeness.national_daily(*inputs)) == expected
    lenient_df = completeness.national_daily(*inputs, min_share=Fraction(1, 2))
    assert rows(lenient_df, "national_energy_met_mu") == [(435,), (435,)]


def test_ranking_sorts_nulls_first_and_breaks_cutoff_ties_by_name(make):
    facts = make.facts(
        make_fact_row(1, 0, 1),
        make_fact_row(2, 0, 1),
        make_fact_row(3, 0, 1),
        make_fact_row(4, 0),
        make_fact_row(5, 0, 797),
    )
    ranking = growth.state_ranking(facts, make.states(*map(state, range(1, 6))), top=4)
    sorted_df = ranking.orderBy(*get_display_order("state_ranking"))
    assert sorted_df.drop("grid_code").collect() == [
        (1, "S4", None, None),
        (2, "S5", 797, 99.63),
        (3, "S1", 1, 0.13),
        (3, "S2", 1, 0.13),
    ]


def test_growth_requires_consecutive_full_years_and_rounds_exact_mean(make):
    def make_fiscal_year_rows(state_id, *day_counts_and_totals):
        return [
            make_fact_row(
                state_id, date(2020 + year, 4, 1) + timedelta(n), None if n else total
            )
            for year, (day_count, total) in enumerate(day_counts_and_totals)
            for n in range(day_count)
        ]

    partial_year_rows = make_fiscal_year_rows(1, (350, 1), (349, 2), (350, 3))
    zero_baseline_rows = make_fiscal_year_rows(2, (350, 0), (350, 5))
    rounding_tie_rows = make_fiscal_year_rows(
        3, (350, 22500), (350, 30000), (350, 50003)
    )
    facts = make.facts(*partial_year_rows, *zero_baseline_rows, *rounding_tie_rows)
    actual = growth.growth_leaders(facts, make.states(state(1), state(2), state(3)))
    assert rows(actual) == [("S2", 1, None), ("S3", 2, 50.01)]


def test_hotspot_requires_shortage_on_fifteen_percent_of_days(make):
    facts = [
        make_fact_row(day_count, n, energy_shortage_mu=1 if n < 3 else None)
        for day_count in (20, 21)
        for n in range(day_count)
    ]
    actual = shortages.shortage_hotspots(
        make.facts(*facts), make.states(state(20), state(21))
    )
    assert rows(actual) == [("S20", day(0), 20, 3, 15)]


def test_spike_detection_uses_exact_arithmetic(make):
    max_decimal = "99999999999999.9999"
    series = {
        "two suffice": [10, 10, 11],
        "one does not": [10, None, 99],
        "flat": [0.1] * 120,
        "on the bound": [0.3, 0.1, 0.2, 0.4],
        "over the bound": [0.3, 0.1, 0.2, 0.4001],
        "half": [1] * 15 + [0.4, 9],
        "mistyped": [5, 5, max_decimal] + [5] * 90 + [5.0001],
    }
    facts = [
        make_fact_row(n, d, peak=p)
        for n, daily_peaks in enumerate(series.values())
        for d, p in enumerate(daily_peaks)
    ]
    states = make.states(*(state(n, name) for n, name in enumerate(series)))
    assert rows(peaks.demand_spikes(make.facts(*facts), states).drop("is_outlier")) == [
        ("half", day(16), 9, 1.0, 0.2),
        ("mistyped", day(2), float(max_decimal), 5, 0),
        ("mistyped", day(93), 5.0001, 5, 0),
        ("over the bound", day(3), 0.4001, 0.2, 0.1),
        ("two suffice", day(2), 11, 10, 0),
    ]


def test_yoy_for_full_february_includes_prior_year_leap_day(make):
    energy_by_date = {
        date(2024, 2, 28): 10,
        date(2024, 2, 29): 10,
        date(2025, 2, 28): 30,
    }
    facts = make.facts(
        *(
            make_fact_row(1, report_date, value)
            for report_date, value in energy_by_date.items()
        )
    )
    actual = measures.energy_yoy(facts, make.states(state(1)))
    assert rows(actual)[-1] == ("S1", date(2025, 2, 1), 30, 20, 0.5)


def test_filtering_daily_view_does_not_affect_completeness(make):
    facts = make.facts(make_fact_row(1, 0, 5), make_fact_row(2, 0, 0))
    states = make.states(state(1), state(2))
    filtered_df = dashboard.dashboard_daily(facts, states, make.weather()).filter(
        "state_name = 'S1'"
    )
    assert rows(filtered_df, "states_reporting_energy", "is_complete_day") == [
        (2, True)
    ]


def test_counts_violations_for_each_constraint_type(make):
    states = make.states(
        state(1), state(1, "Other"), state(2, "S1"), state(3, region_code=None)
    )
    null_date_row = {"state_id": 1}
    facts = make.facts(
        *[make_fact_row(1, 0)] * 3,
        make_fact_row(1, 64),
        make_fact_row(9, 0),
        make_fact_row(None, 0),
        null_date_row,
        null_date_row
    )
    actual = quality.check_constraints(states, facts, make.weather(), make.staged())
    assert rows(actual.filter("rows_checked > 0")) == [
        ("dim_state", "not_null", 4, 1),
        ("dim_state", "primary_key", 4, 1),
        ("dim_state", "unique_name", 4, 1),
        ("fact_state_daily", "not_null", 8, 3),
        ("fact_state_daily", "primary_key", 8, 3),
        ("fact_state_daily", "state_reference", 8, 2),
    ]
