"""Test that corpus job results survive executor loss and that intermediate tables are cleaned up."""

from __future__ import annotations

from lapsewatch.llm import jobs
from lapsewatch.sources.storage import list_dir, get_shared_dir
from tests.test_recovery import simulate_executor_loss


def test_results_are_recomputed_after_executor_loss(large_spark, corpus_dir):
    result_dfs = [
        job(large_spark, corpus_dir)
        for job in (jobs.packed_sequences, jobs.archived_pages)
    ]
    expected = [sorted(df.collect()) for df in result_dfs]
    simulate_executor_loss(large_spark)
    assert [sorted(df.collect()) for df in result_dfs] == expected


def test_multi_step_job_retains_only_result_table(spark, corpus_dir):
    storage_dir = f"{get_shared_dir(spark)}/lapsewatch"
    entries_before = list_dir(spark, storage_dir)
    scores_df = jobs.target_likeness(spark, corpus_dir)
    simulate_executor_loss(spark)
    assert len(list_dir(spark, storage_dir)) == len(entries_before) + 1
    assert scores_df.count() == jobs.read_table(spark, corpus_dir, "documents").count()
