import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import build_session
    s = build_session("local[*]", shuffle_partitions=8, extra={"spark.driver.memory": "8g"})
    # The checkpoint folder comes from the session defaults when they name
    # one; otherwise the library takes a fresh temporary folder (local only).
    yield s
    s.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's written tables."""
    from tillroll.session import new_work_dir
    return new_work_dir(spark, "test")
