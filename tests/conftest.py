import os
import tempfile

import pytest

from pitlane.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="pitlane-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="pitlane-tests-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    return os.environ["TEST_DATA_DIR"]
