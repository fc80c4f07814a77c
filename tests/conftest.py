import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mapweave import settings
from tests.support.jts import Jts

# Low thresholds that force small inputs through the code paths meant for large ones.
LOW_LIMITS = {
    settings.BROADCAST_BYTES.key: 20_000,
    settings.RESIDENT_BYTES.key: 0,
    settings.ROWS_PER_TASK.key: 20,
    settings.PAIRS_PER_TASK.key: 200,
    settings.LINKS_PER_TASK.key: 60,
    settings.TILE_BYTES.key: 1500,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Disable the C2 JIT compiler: tests run thousands of tiny jobs, where it costs more time than it saves.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # A large, fractional-hour UTC offset exposes any accidental use of local time.
        .config("spark.sql.session.timeZone", "Pacific/Marquesas")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def jts(spark):
    return Jts(spark)


@pytest.fixture(scope="session")
def data_folder(request):
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("tables")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for a single test."""
    overridden_keys = set()

    def apply_overrides(overrides):
        overridden_keys.update(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def low_limits(configure):
    configure(LOW_LIMITS)


@pytest.fixture(params=["default limits", "low limits"])
def any_limits(request, configure):
    """Run a test with default and low limits to cover both the small-input and large-input code paths."""
    configure(LOW_LIMITS if request.param == "low limits" else {})
