"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from supplyloom.runtime import session_builder
from supplyloom.sources.output import Output
from tests.rough_tables import TABLE_SPECS, write_dirty_tables, write_table


@pytest.fixture(scope="session")
def spark():
    """A local session in a daylight saving time zone; results must not depend on the time zone."""
    session = (
        session_builder("supplyloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "1000000")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Root directory of the realistic tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    """Directory of realistic tables with a few thousand rows each."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Directory of small, dirty tables with nulls, duplicates, ties and malformed codes."""
    return write_dirty_tables(tmp_path_factory.mktemp("rough"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SPECS:
        write_table(input_dir, table, [])
    return str(input_dir)


@pytest.fixture
def given(tmp_path_factory):
    """Factory that writes an input directory from rows given per table; other tables are empty."""

    def write_inputs(**tables):
        input_dir = tmp_path_factory.mktemp("given")
        for table in {*TABLE_SPECS, *tables}:
            write_table(input_dir, table, tables.get(table, []))
        return str(input_dir)

    return write_inputs


@pytest.fixture
def output(spark, tmp_path):
    """An ``Output`` backed by a fresh temporary directory."""
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast joins so tiny inputs behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
