import os
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.comparison import capture_explain_output
from tests.datasets import make_edge_case_tables, make_small_dataset, write_tables
from tillbook import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time to expose expressions that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing, which would hide partition boundary bugs in small shuffles."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every write during the test, including intermediate tables."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plans, stdout_lock = [], Lock()

    def with_plan_capture(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            with stdout_lock:
                plans.append(capture_explain_output(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture(scope="session")
def generated() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as `sf0.01`, to its generated data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def sample(generated) -> str:
    return generated("sf0.001")


@pytest.fixture(scope="session")
def shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("shop"), **make_small_dataset())


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
