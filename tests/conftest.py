from __future__ import annotations

import os

import pytest

from gridloom.session import build_session
from gridloom.sources.scratch import get_checkpoint_dir
from gridloom.sources.warehouse import Warehouse
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import InputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a non-UTC time zone, so that every test also checks time zone independence."""
    session = build_session(
        "gridloom-tests",
        # Allow one retry per task, so that failed tasks are rerun as on a cluster.
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark):
    """A Spark session that simulates large tables by disabling auto-broadcast and lowering AQE size thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample() -> InputFolder:
    """Sample tables with twelve days of realistic data."""
    return InputFolder(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> InputFolder:
    return InputFolder(tmp_path_factory.mktemp("odd")).write(
        **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def tables(request) -> InputFolder:
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(tmp_path) -> InputFolder:
    """An empty input folder for the test to populate."""
    return InputFolder(tmp_path / "inputs")


@pytest.fixture
def new_copies(spark):
    """A callable that counts the new entries in the checkpoint directory since the test started."""
    initial_entries = set(os.listdir(get_checkpoint_dir(spark)))
    return lambda: len(set(os.listdir(get_checkpoint_dir(spark))) - initial_entries)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
