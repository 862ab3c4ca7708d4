import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from fareline import build_session
from tests import awkward
from tests.tables import LARGE_PATH_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test. A value of None unsets the key."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    yield apply_settings
    apply_settings(dict(original_settings))


@pytest.fixture
def as_if_large(configure) -> None:
    """Force small inputs through the large-input code paths."""
    configure(LARGE_PATH_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def _get_sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_city() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def either_city(request) -> str:
    """Run a test on the sample dataset and its optional variant with more nulls and duplicates."""
    data_dir = _get_sample_data_dir(request.param)
    if request.param == "odd" and not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is not there")
    return data_dir


@pytest.fixture(scope="session")
def awkward_city(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_city(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
