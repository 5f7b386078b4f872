import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from listing_lake import Lake
from tests.snapshots import make_edge_case_tables, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("listing-lake-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone far from UTC to catch code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshots(spark, data_dir, tmp_path_factory):
    """Return snapshot directories by name: generated data, edge cases and empty tables."""
    return {
        "generated": str(data_dir / "sf0.01"),
        "odd": write_snapshot(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["generated", "odd", "empty"])
def snapshot(request, snapshots):
    return snapshots[request.param]


@pytest.fixture(autouse=True)
def default_settings(spark):
    """Reset the session config set by a test's jobs, to keep tests isolated."""
    yield
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "the lake"), database=tmp_path.name.lower())
