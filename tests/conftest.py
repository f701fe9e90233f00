import os
import tempfile
import time

import pytest

from periodmart.session import local_session

# Timestamps collected from Spark and DuckDB are compared as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (required)."""
    return os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="periodmart-tests-")
    session = local_session(
        "periodmart-tests", cores=4, shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="periodmart-case-")
