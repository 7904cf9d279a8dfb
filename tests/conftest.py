import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from starmart.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starmart-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session_conf(spark: SparkSession) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: Mapping[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(original_conf)


@pytest.fixture(scope="session")
def medium() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Sample dataset of four valid orders with hand-calculated expected results."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("shop"), **made_up.SAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge case dataset with nulls, ties, orphaned foreign keys and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path: Path) -> str:
    return str(tmp_path / "tables")
