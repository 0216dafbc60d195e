"""Shared fixtures: the Spark session and input directories."""

from pathlib import Path

import pytest

from erario.session import build_session
from erario.sources.folders import Location
from erario.sources.inputs import INPUT_SCHEMAS
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import read_fixture_table, write_input, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Results must not depend on the time zone, so run the tests in a non-UTC one.
        "spark.sql.session.timeZone": "America/Lima",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    """Return a fresh output location."""
    return Location(spark, str(tmp_path / "root"))


@pytest.fixture(scope="session")
def odd_input(tmp_path_factory) -> Path:
    """Create an input directory containing only the handwritten edge-case rows."""
    input_dir = tmp_path_factory.mktemp("odd")
    for table, rows in EDGE_CASE_TABLES.items():
        write_input(input_dir, table, rows)
    return input_dir


@pytest.fixture(scope="session")
def mixed_input(tmp_path_factory) -> Path:
    """Create an input directory with the smallest fixture tables and edge cases in a second file."""
    input_dir = tmp_path_factory.mktemp("mixed")
    for table, rows in EDGE_CASE_TABLES.items():
        fixture_table = read_fixture_table("sf0.001", table)
        write_table(input_dir, table, fixture_table, "given")
        write_input(input_dir, table, rows, "odd", fixture_table.schema)
    return input_dir


@pytest.fixture(scope="session")
def empty_input(tmp_path_factory) -> Path:
    """Create an input directory in which every table is empty."""
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_SCHEMAS:
        write_table(input_dir, table, read_fixture_table("sf0.001", table).slice(0, 0))
    return input_dir
