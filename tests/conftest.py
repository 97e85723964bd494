"""Shared fixtures: a session-scoped local Spark session and temporary storage managed by pytest."""

import pytest
from pyspark.sql import SparkSession

from touchline.session import create_session
from touchline.sources.tables import Layer

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalogue"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return create_session("local[*]", settings)


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))
