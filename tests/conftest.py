import os
from pathlib import Path

import pytest

from tests.example_shop import ROWS
from tests.support import write_shop
from tillbook import Store, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_sample_data_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_path("sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def example(spark, tmp_path_factory) -> str:
    return write_shop(spark, tmp_path_factory.mktemp("example"), **ROWS)
