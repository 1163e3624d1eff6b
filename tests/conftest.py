"""Shared fixtures: a local Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession

from kgrank.session import build_session
from tests import samples
from tests.settings import LARGE_SCALE_CONF, overriding

Table = Callable[..., DataFrame]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[8, 2]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("executor")),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("kgrank tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Table:
    """Return a factory that creates a DataFrame from rows, with the triple schema by default."""

    def create_df(
        rows: Iterable[Sequence], schema: str = "s string, p string, o string"
    ) -> DataFrame:
        return spark.createDataFrame(samples.to_arrow_table(rows, schema))

    return create_df


@pytest.fixture(scope="session")
def shared_files(spark: SparkSession) -> Callable[[], set[str]]:
    """Return a function that lists the files currently in the checkpoint directory."""
    root = spark.conf.get("spark.checkpoint.dir")
    return lambda: {
        f"{folder}/{name}" for folder, _, names in os.walk(root) for name in names
    }


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with overriding(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test once with broadcast joins and once without."""
    with overriding(spark, LARGE_SCALE_CONF if request.param == "huge" else {}):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables(
        samples.EDGE_CASE_TABLES, tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_tables({}, tmp_path_factory.mktemp("empty"))
