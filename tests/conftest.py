import os
import time
from pathlib import Path

import pytest

from dimhistory import build_session
from dimhistory.operators.sizing import SLICE_ROWS_SETTING
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.support import make_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose unintended time zone conversions.
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sliced_spark(spark):
    """Return a session that treats a few dozen rows as a large table."""
    return make_session(spark, {SLICE_ROWS_SETTING: "6"})


@pytest.fixture(params=["spark", "sliced_spark"])
def either_spark(request):
    """Run a test against both the small-input and large-input code paths."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
