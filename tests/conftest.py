from __future__ import annotations

import contextlib
import os

import pytest

from barflow.session import build_session
from tests import awkward_tables
from tests.support import SMALL_BLOCK_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a non-UTC session whose workers cannot import the package, as the library must handle both."""
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
    }
    with contextlib.chdir(work_dir):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.abspath(os.path.join(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    awkward_tables.write_all(folder, rows=0)
    return str(folder)


@pytest.fixture
def tiny_blocks(spark):
    with settings(spark, SMALL_BLOCK_CONF):
        yield
