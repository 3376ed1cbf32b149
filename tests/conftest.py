import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from trellis.session import OUTPUT_DIR_CONF, local_session


def data_root(sf: str) -> str:
    """Folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=8, shuffle_partitions=8, app="trellis-tests")
    out = tempfile.mkdtemp(prefix="trellis-test-out-")
    session.conf.set(OUTPUT_DIR_CONF, out)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_root("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
