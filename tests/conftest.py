"""Shared fixtures: the Spark session and the test data used to check queries end to end."""

from types import SimpleNamespace

import pytest
from tests.support import create_df
from wattledger import schemas
from wattledger.session import build_session
from wattledger.sources.workspace import Workspace

# Test queries are too short-lived to benefit from the JVM's optimizing compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-cluster plans."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def make(spark):
    """Provide factories for small DataFrames, such as `make.facts(make_fact_row(1, 0, 5))`."""

    def make_factory(schema):
        return lambda *records: create_df(spark, schema, records)

    table_schemas = {
        "facts": schemas.FACT_STATE_DAILY,
        "states": schemas.DIM_STATE,
        "weather": schemas.FACT_WEATHER_DAILY,
        "roster": schemas.STATE_ROSTER,
        "rules": schemas.NAME_RULES,
        "cities": schemas.WEATHER_CITIES,
        "files": schemas.REPORT_FILES,
        "staged": schemas.STAGED_ROWS,
        "responses": schemas.WEATHER_RESPONSES,
        "runs": schemas.LOAD_RUNS,
    }
    return SimpleNamespace(
        **{name: make_factory(schema) for name, schema in table_schemas.items()}
    )
