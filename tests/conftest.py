import os
import tempfile

import pytest

from driftline.session import build_session


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="driftline-test-ck-")
    session = build_session("local[4]", app="driftline-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": ck,
    })
    session.sparkContext.setCheckpointDir(ck)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy beside them)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="driftline-test-")
