from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import hypothesis
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import rough_data
from tilth.session import build_session, create_literal_dataframe
from tilth.sources.catalog import SCHEMAS

hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # This time zone has a DST transition during the sample season, which must not affect any result.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.sql.crossJoin.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema (or catalog table name) and rows."""
    return lambda schema, *rows: create_literal_dataframe(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def damaged_data(tiny_data, tmp_path_factory) -> str:
    return rough_data.write_dirty_copy(tiny_data, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def empty_data(tiny_data, tmp_path_factory) -> str:
    return rough_data.write_empty_copy(tiny_data, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
