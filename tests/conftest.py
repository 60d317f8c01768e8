import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rooftally.operators.skew import MAX_GROUP_ROWS_SETTING
from rooftally.sources import raw
from rooftally.sources.lake import Lake
from tests.awkward import make_edge_case_tables
from tests.helpers import setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        # The same plans run on several datasets; a larger codegen cache avoids recompiling them.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kamchatka")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with nulls, ties, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size threshold so small tables exercise the skew-handling paths."""
    with setting(spark, MAX_GROUP_ROWS_SETTING, "6"):
        yield


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the block size to a few records so small raw files are split like large ones."""
    monkeypatch.setattr(raw, "BLOCK_BYTES", 500)


@pytest.fixture(params=["whole", "cut"])
def either_way(request):
    """Run the test once with files read whole and once with files split into blocks."""
    if request.param == "cut":
        request.getfixturevalue("tiny_blocks")
