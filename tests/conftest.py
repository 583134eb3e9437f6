import json
import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.model import TABLES
from tablewright.plans.skew import TASK_ROWS_SETTING
from tablewright.session import build_session
from tests.support import EventLogMetrics, arrow_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder in TEST_DATA_DIR on which whole jobs are tested",
    )


@pytest.fixture(scope="session")
def event_log_dir(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("events")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, event_log_dir):
    settings = {
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler costs more time than it saves on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(event_log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recording(spark, event_log_dir):
    """Capture Spark events within a ``with`` block. The ``EventLogMetrics`` object is populated on exit."""

    @contextmanager
    def record_events():
        metrics = EventLogMetrics()
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        with next(event_log_dir.glob("local-*")).open("rb") as log:
            listener_bus.waitUntilEmpty()
            log.seek(0, os.SEEK_END)
            yield metrics
            listener_bus.waitUntilEmpty()
            metrics.events += [
                json.loads(line)
                for line in log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ]

    return record_events


@pytest.fixture
def setting(spark):
    """Override a Spark SQL setting for the rest of a test."""
    original_settings = {}

    def set_conf(name: str, value) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root) -> str:
    return str(data_root / request.config.getoption("--tables"))


@pytest.fixture
def frame(spark):
    """Create a DataFrame from a schema string and rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows), schema)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one Parquet file to each named input table and return the input folder."""

    def write_input_files(**tables) -> str:
        for name, rows in tables.items():
            folder = tmp_path / "input" / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(TABLES[name].schema, rows),
                folder / f"{len(list(folder.iterdir()))}.parquet",
            )
        return str(tmp_path / "input")

    return write_input_files


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tiny_tasks(spark):
    """Lower the rows-per-task limit so that small tests exercise the skew-handling code paths."""
    spark.conf.set(TASK_ROWS_SETTING, 12)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def any_task_size(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_tasks")
