"""Test that results can be recomputed after executor loss."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lapsewatch.plans import evaluation, features
from lapsewatch.plans.sql import load_statement
from tests.compare import assert_matches_sql


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing the session's only executor by discarding its shuffle output and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_results_are_recomputed_after_executor_loss(large_spark, messy_dir):
    jobs = (features.order_grain_features, evaluation.roc_curve)
    results = {job.__name__: job(large_spark, messy_dir) for job in jobs}
    for result_df in results.values():
        result_df.collect()
    simulate_executor_loss(large_spark)
    for name, result_df in results.items():
        assert_matches_sql(result_df, messy_dir, load_statement(name))
