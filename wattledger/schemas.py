"""Schemas for the warehouse, configuration and input tables.

Energy is in MU per day (1 MU = 1 GWh), power in MW and temperature in degrees Celsius. Quantities
are decimals, so sums are exact regardless of order. Missing values are null, never NaN.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUANTITY = DecimalType(18, 4)
TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
INSTANT = TimestampType()

MEASURES = ("energy_met_mu", "energy_shortage_mu", "peak_demand_mw", "peak_met_mw")
TEMPERATURES = ("tmax_c", "tmin_c", "tmean_c")
MEASURE_FIELDS = dict.fromkeys(MEASURES, QUANTITY)

FACT_KEY = ("state_id", "report_date")
STAGING_KEY = ("report_date", "state_name")
REGION_KEY = ("feed", "report_date", "region")

# A feed is an upstream source that reports for its own states. Input with no feed uses this one.
DEFAULT_FEED = "default"


def schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema by appending nullable `fields` to those of `base`."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


DIM_STATE = schema(
    state_id=LONG, state_name=TEXT, grid_code=TEXT, region_code=TEXT, is_ut=FLAG
)
DIM_DATE = schema(
    date_id=DATE,
    year=INT,
    month=INT,
    day=INT,
    day_of_week=INT,
    is_weekend=FLAG,
    fin_year=TEXT,
    season=TEXT,
)
FACT_STATE_DAILY = schema(
    report_date=DATE, state_id=LONG, grid_code=TEXT, **MEASURE_FIELDS, loaded_at=INSTANT
)
FACT_WEATHER_DAILY = schema(
    report_date=DATE,
    state_id=LONG,
    **dict.fromkeys(TEMPERATURES, QUANTITY),
    loaded_at=INSTANT,
)

STATE_ROSTER = schema(
    roster_no=LONG, state_name=TEXT, grid_code=TEXT, region_code=TEXT, is_ut=FLAG
)
NAME_RULES = schema(raw_name=TEXT, rule_kind=TEXT, target_name=TEXT)
WEATHER_CITIES = schema(
    city=TEXT, feed=TEXT, lat=DOUBLE, lon=DOUBLE, state_id=LONG, state_name=TEXT
)

HISTORY_ROWS = schema(
    line_no=LONG,
    feed=TEXT,
    date_text=TEXT,
    state_text=TEXT,
    max_demand_met=TEXT,
    shortage_during_peak=TEXT,
    energy_met=TEXT,
    energy_shortage=TEXT,
)
REPORT_FILES = schema(path=TEXT, feed=TEXT, landed_at=INSTANT, content=BinaryType())
STAGED_ROWS = schema(
    stage_no=LONG,
    feed=TEXT,
    staged_at=INSTANT,
    report_date=DATE,
    state_name=TEXT,
    **MEASURE_FIELDS,
)
WEATHER_RESPONSES = schema(
    response_id=LONG, city=TEXT, fetched_at=INSTANT, http_status=INT, body=TEXT
)
LOAD_RUNS = schema(
    run_id=LONG,
    feed=TEXT,
    run_at=INSTANT,
    target_date=DATE,
    download_status=TEXT,
    rows_loaded=LONG,
)
