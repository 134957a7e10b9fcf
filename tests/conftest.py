import os
import tempfile

import pytest

from fennel.session import get_session


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they pick a scratch checkpoint folder themselves.
    ckpt = tempfile.mkdtemp(prefix="fennel-test-")
    session = get_session("fennel-tests", master="local[4]", shuffle_partitions=4,
                          extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def folder():
    return data_dir(os.environ.get("TEST_SCALE", "sf0.001"))
