import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(scale: str) -> str:
    """Folder of one scale of the shared test tables (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from depradar.session import build_session

    session = build_session(
        "depradar-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="depradar-test-ckpt-"))
    session.conf.set("depradar.workspace.dir", tempfile.mkdtemp(prefix="depradar-test-work-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="depradar-test-")
