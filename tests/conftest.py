import os
from pathlib import Path

import pytest

from peerlake import build_session
from peerlake.operators.timeline import TASK_ROWS_SETTING
from tests.support.messy import generate_messy_tables
from tests.support.tables import settings, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Queries on tiny tables finish too quickly to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample datasets `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(sample_data, tmp_path_factory):
    """Return the directories of the realistic, messy and empty school datasets, keyed by name."""
    return {
        "sample": str(sample_data / "sf0.01"),
        "messy": write_folder(
            tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1)
        ),
        "empty": write_folder(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small tables: split groups and use shuffle joins."""
    overrides = {
        TASK_ROWS_SETTING: "5",
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
