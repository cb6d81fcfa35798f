import os
import tempfile

import pytest

from fleetlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", 8, app_name="fleetlens-tests")


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="fleetlens-case-")


SAMPLE_SCHEMA = "id bigint, monitor_id bigint, system_info string, fetched_at bigint"


def samples_df(spark, rows):
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)
