import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.session import get_or_create_session
from fleetgauge.sources.tables import read_log
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = get_or_create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the sample dataset with 3,000 entries."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of the sample dataset with 30,000 entries."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a few dozen rows per table, nearly all of them edge cases, and return the directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def small_log(spark: SparkSession, small_dir: str) -> DataFrame:
    return read_log(spark, small_dir)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "outputs")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
