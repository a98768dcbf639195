from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from lapsewatch.plans.training import train_churn_model
from lapsewatch.session import build_session
from tests import made_up

# The tests run thousands of tiny jobs, which do not benefit from large memory pages or a long UI history.
SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session("lapsewatch tests", "local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """Return a session that plans queries as if every table were large, in a time zone that observes DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request) -> SparkSession:
    """Parametrize a test to run with both small-input and large-input query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def shop_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[dict]]:
    return made_up.generate_messy_tables()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory, messy_tables) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def run_dir(spark, messy_dir, tmp_path_factory) -> str:
    """Train a small model on the messy dataset and return the run's output directory."""
    out_dir = str(tmp_path_factory.mktemp("run"))
    train_churn_model(spark, messy_dir, out_dir, settings=made_up.SMALL_BOOSTING_PARAMS)
    return out_dir


@pytest.fixture(scope="session")
def model_dir(run_dir) -> str:
    return f"{run_dir}/model"
