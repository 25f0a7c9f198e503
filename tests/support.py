"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger import schemas

FIRST_DAY = date(2024, 1, 1)
HEADER = [
    "State",
    "Energy Met (MU)",
    "Energy Shortage (MU)",
    "Demand Met (MW)",
    "Shortage (MW)",
]


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def day(number: int) -> date:
    return FIRST_DAY + timedelta(number)


def timestamp_at_hour(number: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=number)


def table(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with nulls."""
    decimal_columns = {
        field.name for field in schema if field.dataType == schemas.QUANTITY
    }

    def convert_value(name, value):
        return (
            Decimal(str(value))
            if name in decimal_columns and value is not None
            else value
        )

    converted = [
        {name: convert_value(name, value) for name, value in row.items()}
        for row in records
    ]
    return pa.Table.from_pylist(converted, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(table(schema, records), schema)


def state(number: int, name: str | None = None, **fields) -> dict:
    """Build a record that is valid for both the state dimension and the roster."""
    defaults = {"grid_code": "G", "region_code": "NR", "is_ut": False}
    identifiers = {
        "state_id": number,
        "roster_no": number,
        "state_name": name or f"S{number}",
    }
    return identifiers | defaults | fields


def make_fact_row(
    state_id: int, date_or_offset: int | date, energy=None, peak=None, **fields
) -> dict:
    report_date = (
        date_or_offset if isinstance(date_or_offset, date) else day(date_or_offset)
    )
    key = {"state_id": state_id, "report_date": report_date, "grid_code": "G"}
    return key | {"energy_met_mu": energy, "peak_demand_mw": peak} | fields


def staged(
    stage_no: int, name: str, day_offset: int, energy=None, feed: str = "F"
) -> dict:
    metadata = {
        "stage_no": stage_no,
        "feed": feed,
        "staged_at": timestamp_at_hour(stage_no),
    }
    return metadata | {
        "state_name": name,
        "report_date": day(day_offset),
        "energy_met_mu": energy,
    }


def rule(raw_name: str, rule_kind: str, target_name: str) -> dict:
    return {"raw_name": raw_name, "rule_kind": rule_kind, "target_name": target_name}


def make_html_report(*table_rows: list, header: list | None = HEADER) -> bytes:
    all_rows = [header, *table_rows] if header else table_rows
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>"
        for row in all_rows
    )
    return f"<table>{body}</table>".encode()


def make_report_file(
    day_offset: int, content: bytes, feed="F", suffix=".xls", landed_hour=0
) -> dict:
    path = f"{feed}/{day(day_offset):%d.%m.%y}_NLDC_PSP{suffix}"
    return {
        "path": path,
        "feed": feed,
        "landed_at": timestamp_at_hour(landed_hour),
        "content": content,
    }


def integrated_student_tail(t: float, dof: int) -> float:
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integrate_from(start: float) -> float:
        half_width = (math.pi / 2 - start) / 2
        return (
            half_width * weights @ np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
        )

    return float(
        integrate_from(math.atan(t / math.sqrt(dof))) / integrate_from(-math.pi / 2)
    )


def _sort_key(row: tuple) -> list:
    exact_first = sorted(
        row, key=lambda value: value is None or isinstance(value, float)
    )
    return [
        (type(value).__name__, 0 if value is None else value) for value in exact_first
    ]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted rows, converting decimals to floats."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        arrow_table[name].to_pylist() for name in columns or arrow_table.column_names
    ]
    converted = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in zip(*values)
    ]
    return sorted(converted, key=_sort_key)


def assert_same_rows(
    result: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    result = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(expected, pa.Table):
        assert result.column_names == expected.column_names, expected.column_names
        assert result.schema.types == expected.schema.types, expected.schema.types
        expected = rows(expected)
    actual = rows(result)
    expected = sorted(expected, key=_sort_key)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
        return a == b

    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
