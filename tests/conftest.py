"""Shared fixtures for the Spark session, input tables and table stores."""

import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from termhouse.plans.full_load import complete_load
from termhouse.session import session_builder
from termhouse.sources.store import TableStore
from tests.campus import SETTINGS, campus
from tests.odd_rows import generate_edge_case_rows
from tests.support import InputTables, get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        # This zone has a DST gap from 00:00 to 01:00 on 2026-09-06, which must not affect results.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Use four threads and retry failed tasks once.
    session = (
        session_builder("tests")
        .master("local[4, 2]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(tmp_path_factory: pytest.TempPathFactory) -> InputTables:
    """Provide the smallest sample tables with edge-case rows added."""
    sample_dir = get_sample_dir("sf0.001")
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        generate_edge_case_rows(),
        on_top_of=sample_dir,
    )


@pytest.fixture(scope="session")
def no_rows(tmp_path_factory: pytest.TempPathFactory) -> InputTables:
    """Provide an empty version of every input table."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def campus_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    store_dir = tmp_path_factory.mktemp("campus")
    complete_load(TableStore(spark, str(store_dir)), campus(spark), SETTINGS)
    return store_dir


@pytest.fixture
def loaded(spark: SparkSession, campus_folder: Path, tmp_path: Path) -> TableStore:
    """Provide an isolated store preloaded with all 19 tables of the campus dataset."""
    return TableStore(spark, str(shutil.copytree(campus_folder, tmp_path / "campus")))
