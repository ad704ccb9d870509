"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pricebars import settings
from tests.samples import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# These thresholds force tiny inputs through the code paths meant for very large ones.
SCALED_DOWN_LIMITS = {
    settings.BROADCAST_BYTES.key: 0,
    settings.MIN_PIECE_ROWS.key: 10,
    settings.WHOLE_FILE_BYTES.key: 0,
    settings.TILE_SIZE.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # These two features only add fixed overhead to each of the many small test queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        # A time zone with DST exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_config(overrides: dict) -> None:
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield set_config
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def scaled_down(configure):
    configure(SCALED_DOWN_LIMITS)


@pytest.fixture(params=["default limits", "scaled-down limits"])
def either_limits(request, configure):
    if request.param == "scaled-down limits":
        configure(SCALED_DOWN_LIMITS)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(make_edge_case_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, configure) -> str:
    """The sample tables under default limits, then the awkward ones under scaled-down limits."""
    if request.param == "awkward":
        configure(SCALED_DOWN_LIMITS)
    return request.getfixturevalue(f"{request.param}_dir")
