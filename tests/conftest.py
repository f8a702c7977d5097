from __future__ import annotations

import os
from pathlib import Path

import pytest

from stagetrail.operators.histories import TASK_ROWS_SETTING
from stagetrail.operators.joins import BROADCAST_SETTING
from stagetrail.session import get_session
from stagetrail.sources.warehouse import Warehouse
from tests.samples import AdversarialDataset, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic a cluster."""
    session = get_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Results must not depend on the session time zone, so test with one that observes DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), AdversarialDataset(seed=1).tables()
    )


@pytest.fixture(scope="session")
def as_if_large(spark):
    """Create a session that forces the large-table code paths: split histories, no broadcasts."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "7")
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
