"""Test the Jaccard join and its connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from lapsewatch.llm import jobs
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from lapsewatch.operators.frames import small_table
from lapsewatch.sources.storage import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, read_parquet_rows


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[pos : pos + shingle_size])
        for pos in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def reference_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[frozenset]:
    components = [frozenset([k]) for k in range(n_nodes)]
    for i, j in edges:
        if j not in components[i]:
            for node in (merged := components[i] | components[j]):
                components[node] = merged
    return components


def expected_clusters(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> Counter:
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    return Counter(
        (
            doc_id,
            len(doc_shingles),
            min(
                (rows[k][0] for k in component if rows[k][0] is not None), default=None
            ),
            len(component),
        )
        for (doc_id, _), doc_shingles, component in zip(
            rows,
            shingle_sets,
            reference_components(
                len(rows), brute_force_similar_pairs(shingle_sets, threshold_pct)
            ),
        )
    )


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate near duplicates, chains of edits and small-vocabulary texts, many close to the similarity threshold."""
    rng = random.Random(seed)
    common_suffix = random_words(rng, 25)
    vocabulary = random_words(rng, 13)
    texts = []
    for n_variants in (150, 40, 20, 5, 2):
        variants = [random_words(rng, rng.randint(5, 30)) + common_suffix]
        while len(variants) < n_variants:
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randrange(3)] = random_words(
                    rng, rng.randrange(2)
                )
            variants.append(words)
        texts += variants
    texts += [rng.sample(vocabulary, rng.randint(5, 7)) for _ in range(250)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def test_components_match_brute_force_with_large_buckets(large_spark):
    rows = generate_near_duplicates(1)
    components_df = jaccard_components(
        documents(large_spark, rows), SimilarityConfig(1, 0.85, fragments=3)
    )
    assert Counter(components_df.collect()) == expected_clusters(rows, 1, 85)


def test_join_finds_all_similar_pairs(spark):
    rows = generate_near_duplicates(2)
    shingle_sets = [shingles(text, 2) for _, text in rows]
    edges = brute_force_similar_pairs(shingle_sets, 80)
    members_df, pairs_df = jaccard_join(
        documents(spark, rows), SimilarityConfig(2, 0.8)
    )
    degree = Counter(node for edge in edges for node in edge)
    assert sorted(members_df.collect()) == [
        (k, len(doc_shingles), shingle_sets.index(doc_shingles), degree[k])
        for k, doc_shingles in enumerate(shingle_sets)
    ]
    assert sorted(pairs_df.collect()) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in edges
        if (i, j)
        == (shingle_sets.index(shingle_sets[i]), shingle_sets.index(shingle_sets[j]))
    ]


def test_deduplication_keeps_one_row_per_cluster_on_edge_cases(spark):
    rng = random.Random(3)
    at_threshold, below_threshold, duplicated, null_id_words = (
        random_words(rng, n_words) for n_words in (24, 23, 30, 30)
    )
    expected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20, None), (21, ""), (22, "école école 中文 😀 x")),
        # A shingle overlap of 16/20 is exactly at the threshold, and 15/19 is below it.
        *(
            (30, " ".join(at_threshold)),
            (40, " ".join(below_threshold)),
            (40, " ".join(below_threshold[:19])),
        ),
        *((50, " ".join(duplicated)), (None, " ".join(null_id_words))),
    ]
    duplicate_rows = [
        (31, " ".join(at_threshold[:20])),
        (50, " ".join(duplicated)),
        (None, " ".join(duplicated)),
        (None, " ".join(null_id_words)),
    ]
    duplicate_rows += [(60, "two\twords\n"), (61, "long " * 5)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, duplicate_rows + expected_rows)
    )
    assert Counter(deduplicated_df.collect()) == Counter(
        documents(spark, expected_rows).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_incremental_edges_merge_components_into_long_chain(spark):
    initial_edges = [(k, k + 1) for k in range(0, 30, 2)] + [(50, 51)]
    new_edges = [(k, k + 1) for k in range(1, 34)]
    with Workspace(spark) as workspace:
        initial_components_df = connected_components(
            small_table(spark, initial_edges, "a long, b long"), workspace
        )
        labels = connected_components(
            small_table(spark, new_edges, "a long, b long"),
            workspace,
            initial_components_df,
        ).collect()
    assert sorted(node for node, _ in labels) == [*range(35), 50, 51]
    assert sorted(Counter(component for _, component in labels).values()) == [2, 35]


def test_job_matches_brute_force_on_stored_corpus(spark, corpus_dir):
    rows = read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
    assert Counter(
        jobs.similar_documents(spark, corpus_dir).collect()
    ) == expected_clusters(rows, 4, 85)
