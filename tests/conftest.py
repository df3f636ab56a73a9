"""Shared fixtures for the Spark session and test warehouses."""

import os

import pytest
from hypothesis import HealthCheck, settings

from holdfast.queries import inputs
from holdfast.session import build_session
from holdfast.sources.schemas import WAREHOUSE_SCHEMAS
from holdfast.sources.tables import create_small_df
from tests.support.warehouse import edge_case_tables, text_tables, write_warehouse

settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force large-table query plans: multiple shuffle partitions, no AQE coalescing and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema_ddl, *rows: create_small_df(spark, rows, schema_ddl)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("empty"),
        **{**dict.fromkeys(WAREHOUSE_SCHEMAS, ()), **text_tables()}
    )


@pytest.fixture(scope="session")
def prepared(spark, medium_dir):
    """Return the prepared features for 1,600 training and 1,000 test members."""
    return inputs.prepared_features(spark, medium_dir)
