"""Shared fixtures: a local Spark session, sample datasets and fault injection."""

import os
import shutil
from contextlib import contextmanager
from pathlib import Path

import pytest

from playledger.plans.history import import_history
from playledger.session import build_session
from playledger.sources.dataset import Dataset
from playledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import Stopped, stop_after_commit, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The optimising JIT compiler costs more time than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Fail on any join without a join key.
            "spark.sql.crossJoin.enabled": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session config for the duration of the test."""
    changed_keys = set()

    def set_conf(settings):
        for key, value in settings.items():
            changed_keys.add(key)
            spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def interrupted():
    """Return a context manager factory that interrupts a job after its first commit."""

    @contextmanager
    def interrupt_job():
        with stop_after_commit(), pytest.raises(Stopped):
            yield

    return interrupt_job


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def imported_once(spark, tmp_path_factory, awkward_data):
    warehouse_dir = tmp_path_factory.mktemp("imported")
    dataset = Dataset(spark, awkward_data)
    import_history(Warehouse(spark, warehouse_dir), dataset.facts(), dataset.tracks())
    return warehouse_dir


@pytest.fixture
def imported(warehouse, imported_once):
    """Return a warehouse preloaded with the facts and tracks of the edge-case dataset."""
    shutil.copytree(imported_once, warehouse.path)
    return warehouse


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory, awkward_rows):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
