import os

import pytest

from streamworks.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "streamworks-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        import tempfile
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sw-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    from tests.compare import tables_dir
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
