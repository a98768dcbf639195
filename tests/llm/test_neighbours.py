"""Test that neighbour distances are exact and that recall against brute force meets the confidence level."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lapsewatch.llm import jobs, kdtree, neighbours
from lapsewatch.llm.arrays import lengths_to_offsets
from lapsewatch.llm.neighbours import (
    IndexConfig,
    build_index,
    chi_square_quantile,
    nearest_neighbours,
)
from lapsewatch.operators.frames import small_table
from lapsewatch.sources.storage import Workspace
from tests.llm.corpus import read_parquet_rows, with_conflicting_columns
from tests.test_scale import executed_plan


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        small_table(spark, rows, "vec_id long, embedding array<double>")
    )


def recall(results: list, rows: list[tuple], query_ids: list[int]) -> float:
    """Compute recall@10, asserting that each query has ten ordered neighbours with exact distances."""
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(
                ids.tolist(), np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
            )
        )
        del distances[query_id]
        top_k = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in top_k] == list(range(1, 11))
        assert top_k == sorted(top_k, key=lambda row: (row[2], row[1]))
        assert all(
            distance == pytest.approx(distances[vec_id], abs=1e-12)
            for _, vec_id, distance in top_k
        )
        hits += len(
            {vec_id for _, vec_id, _ in top_k}
            & set(sorted(distances, key=lambda k: (distances[k], k))[:10])
        )
    assert len(results) == 10 * len(query_ids)
    return hits / len(results)


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 16, 32.0)],
)
def test_chi_square_quantiles(probability, degrees, tabulated):
    assert chi_square_quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )


def test_kdtree_yields_all_points_in_distance_order():
    points = np.random.default_rng(1).normal(size=(700, 3)).round(1)
    tree = kdtree.build_kdtree(points, 6)
    leaves = kdtree.find_leaves(tree, points)
    points = points[np.argsort(leaves)]
    offsets = lengths_to_offsets(np.bincount(leaves, minlength=64))
    batches = list(kdtree.iter_nearest_points(tree, points, offsets, np.full(3, 0.3)))
    assert len(batches[0][0]) < 50
    assert sorted(np.concatenate([indices for indices, _, _ in batches])) == list(
        range(700)
    )
    assert np.all(
        np.diff(np.concatenate([distances for _, distances, _ in batches])) >= 0
    )


def test_recall_across_shards_with_heavily_duplicated_vector(large_spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=3_000)] * 3 + rng.normal(
        size=(3_000, 24)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(large_spark, rows)
    index = build_index(
        embeddings_df, IndexConfig(projections=8, shard_bytes=40_000, sample_rows=500)
    )
    assert index.shards.groupBy("cell").count().filter("count > 3").count() == 1
    results = nearest_neighbours(
        index, embeddings_df.filter("vec_id % 50 = 0")
    ).collect()
    assert recall(results, rows, list(range(0, 3_000, 50))) >= 0.97
    assert sorted(row.vec_id for row in results if row.query_id == 150) == list(
        range(0, 30, 3)
    )


def test_cogroups_bounded_query_blocks_with_shards_without_changing_results(
    spark, monkeypatch
):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(2_000, 24)).tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    index = build_index(embeddings_df, IndexConfig(shard_bytes=40_000))
    queries_df = embeddings_df.filter("vec_id % 50 = 0")
    expected = sorted(nearest_neighbours(index, queries_df).collect())
    assert recall(expected, rows, list(range(0, 2_000, 50))) >= 0.97

    plans, original_result = [], Workspace.result

    def capture_plan(workspace, df):
        plans.append(executed_plan(df))
        return original_result(workspace, df)

    monkeypatch.setattr(Workspace, "result", capture_plan)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr(neighbours, "_BLOCK_BYTES", 15 * 24 * 8, raising=False)
    assert sorted(nearest_neighbours(index, queries_df).collect()) == expected
    # Collecting a list of queries per shard would scale quadratically with table size.
    assert "collect_list" not in plans[0] and "FlatMapCoGroupsInArrow" in plans[0]


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-4, 1e6), (1e-60, 0), (1e60, 0)]
)
def test_pruning_keeps_all_pairs_within_radius_with_few_false_positives(scale, offset):
    vectors, queries = (
        np.random.default_rng(4).normal(size=(2, 200, 24)) * scale + offset
    )
    shard = neighbours._prepare_shard_for_pruning(
        {"ids": np.arange(200), "vectors": vectors, "points": vectors}, 11
    )
    distances = np.linalg.norm(queries[:, None] - shard["vectors"], axis=2)
    radii = np.sort(distances, axis=1)[:, 9]
    candidates = {
        pair
        for batch in neighbours._iter_radius_candidates(shard, queries, radii)
        for pair in zip(*batch)
    }
    assert (
        set(zip(*np.nonzero(distances <= radii[:, None]))) <= candidates
        and len(candidates) < 2_100
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (5, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (9, [1.0, 0.0]),
        (9, [7.0, 7.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        (10, None),
        (11, []),
        (12, [0.0, 0.0]),
        (13, [1.0, None]),
        (14, [1.0, math.nan]),
    ]
    rows += [(15, [1.0, -math.inf]), (16, [1.0, 0.0, 0.0])]
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id = 5 OR vec_id >= 10 OR vec_id IS NULL"),
    )
    assert sorted(result_df.collect()) == [
        (5, 1, 9, 0.0),
        (5, 2, 3, 2.0),
        (5, 3, 4, 2.0),
    ]


def test_empty_input_returns_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, [])
    assert nearest_neighbours(build_index(embeddings_df), embeddings_df).collect() == []


def test_job_recall_on_stored_embeddings(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    assert (
        recall(jobs.nearest_embeddings(spark, corpus_dir).collect(), rows, query_ids)
        >= 0.9
    )
