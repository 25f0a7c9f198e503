"""Tests for text, quantity and date column expressions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattledger.functions import dates, text
from wattledger.functions.quantities import rounded_ratio
from wattledger.operators.report_names import report_date_from_name


def evaluate_column(spark, column, cases: dict, schema: str = "value string") -> dict:
    input_df = spark.createDataFrame([(case,) for case in cases], schema)
    return dict(input_df.select("*", column).collect())


def test_parses_quantities(spark):
    cases = {
        "12": 12,
        "\t+.5 ": Decimal("0.5"),
        "-7.": -7,
        "1.5E2": 150,
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "99999999999999.9999": Decimal("99999999999999.9999"),
        "0" * 60 + "1": 1,
        "0e99": 0,
        "1e-999999999": 0,
    }
    invalid = [
        "",
        ".",
        "-",
        "1e",
        "1,250",
        "1 2",
        "12.5*",
        "NaN",
        "Infinity",
        "0x1F",
        "1f",
        "٣",
        None,
    ]
    too_large = ["1e14", "99999999999999.99995", "1e999999999", "9" * 50]
    cases |= dict.fromkeys(invalid + too_large)
    assert evaluate_column(spark, text.to_quantity(text.strip("value")), cases) == cases


def test_parses_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "2024-02-29 00:00",
        "0000-01-01",
        "2024-02-29\n",
    ]
    cases = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    assert evaluate_column(spark, text.to_iso_date(F.col("value")), cases) == cases


def test_extracts_report_date_from_file_name(spark):
    cases = {
        "raw/01.06.25_NLDC_PSP.xls": date(2025, 6, 1),
        "old 101.06.99_NLDC_PSP 02.06.25_NLDC_PSP.xls": date(2099, 6, 1),
        "31.02.25_NLDC_PSP 01.06.25_NLDC_PSP.xls": None,
        "01.06.25_NLDC_PSP/not_a_report.xls": None,
        "01.06.25_nldc_psp.xls": None,
    }
    assert (
        evaluate_column(spark, report_date_from_name(), cases, "path string") == cases
    )


def test_financial_years_begin_in_april(spark):
    dates_in_year = [
        "2024-04-01",
        "2024-09-15",
        "2024-12-31",
        "2025-01-01",
        "2025-03-31",
    ]
    cases = dict.fromkeys(dates_in_year, "2024-2025") | {"2024-03-31": "2023-2024"}
    assert evaluate_column(spark, dates.fin_year(F.to_date("value")), cases) == cases


@pytest.mark.parametrize(
    ("given_day", "as_start", "as_end"),
    [
        (date(2025, 2, 28), date(2024, 2, 28), date(2024, 2, 29)),
        (date(2024, 2, 29), date(2023, 2, 28), date(2023, 2, 28)),
        (date(2025, 2, 27), date(2024, 2, 27), date(2024, 2, 27)),
    ],
)
def test_subtract_year_handles_leap_days(given_day, as_start, as_end):
    assert dates.subtract_year(given_day) == as_start
    assert dates.subtract_year(given_day, keep_month_end=True) == as_end


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-(10**15), 10**15)] * 2), min_size=20, max_size=40)
)
def test_rounded_ratio_is_exact_at_and_near_ties(spark, seeds):
    pairs = [
        ((2 * (a % 999) - 999) * b + offset, 200 * b)
        for a, b in seeds
        for offset in (-1, 0, 1)
    ]
    pairs += seeds

    def expected_ratio(numerator: int, denominator: int) -> float | None:
        if not denominator:
            return None
        hundredths = Fraction(100 * numerator, denominator)
        return int(hundredths + Fraction(1 if hundredths > 0 else -1, 2)) / 100

    decimals = [(Decimal(a).scaleb(-4), Decimal(b).scaleb(-4)) for a, b in pairs]
    input_df = spark.createDataFrame(decimals, "a decimal(28,4), b decimal(28,4)")
    actual = input_df.select(rounded_ratio(F.col("a"), F.col("b"), 2)).collect()
    assert [value for (value,) in actual] == [expected_ratio(*pair) for pair in pairs]
