import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callsight.operators.groups import HOT_KEY_ROWS_SETTING
from callsight.session import build_session, session_settings
from callsight.sources.workspace import Workspace
from tests.rough import write_dirty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The suite's many short jobs run faster without the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks once to mimic cluster behavior.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_dataset_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_dataset_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(sample_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_dataset(sample_dir, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(tiny_dir).glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), data_dir / path.name)
    return str(data_dir)


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def small_calls_are_hot(spark):
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "3"}):
        yield
