import os
import tempfile

import pytest

from pedalflow.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pedalflow-tests-")
    session = build_session("local[8]", app_name="pedalflow-tests", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
