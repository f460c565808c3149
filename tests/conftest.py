"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from arbordex.session import BROADCAST_LIMIT_SETTING, session_builder
from arbordex.storage.store import Store
from tests import awkward_tables, worked_example
from tests.helpers import settings, write_delivery, write_gzip


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("arbordex tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the smallest sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    """Directory of sample tables with enough articles to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables consisting mostly of edge cases."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def deliveries(tmp_path):
    """Directory with the worked example's elements split across two delivery files."""
    write_delivery(tmp_path / "deliveries" / "1.xml.gz", *worked_example.ELEMENTS[:4])
    write_delivery(tmp_path / "deliveries" / "2.xml.gz", *worked_example.ELEMENTS[4:])
    return str(tmp_path / "deliveries")


@pytest.fixture
def vocabulary_file(tmp_path):
    """Path to the worked example's vocabulary as gzipped CSV."""
    return write_gzip(tmp_path / "vocabulary.csv.gz", worked_example.VOCABULARY)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def without_broadcasts(spark):
    """Disable size-based broadcast joins for the duration of a test."""
    with settings(
        spark, {BROADCAST_LIMIT_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
