import os
from pathlib import Path

import pytest

from meterwise.operators.ordering import SPLIT_GROUP_ROWS_KEY
from meterwise.session import build_session
from tests import awkward
from tests.brute_force import Labelled
from tests.support import setting


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def split_groups(spark):
    """Lower the group split threshold so that small inputs exercise the skew-handling path."""
    with setting(spark, SPLIT_GROUP_ROWS_KEY, "3"):
        yield


@pytest.fixture(scope="session")
def small(small_dir) -> Labelled:
    return Labelled(small_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)
