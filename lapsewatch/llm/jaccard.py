"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

Shingles are ordered globally, rarest first, and pivots split that ordering into fragments of equal
weight. Each set is stored as one segment per fragment. Prefix filtering selects the candidate
pairs: those that share a shingle early enough in the ordering to still reach the threshold. Their
overlap is counted per fragment, and the partial counts are summed per pair.

Identical sets are deduplicated before the join, and sets with too many unique shingles to match any
other set are pruned. Shingles are compared by their 64-bit hashes.

Text is lower-cased (A-Z only) and split on ASCII whitespace. A text with fewer words than the
shingle size yields a single shingle of all its words. A null text, or one without words, has an
empty set and matches nothing. Every row is compared on its own text, even if its id is null or
duplicated. Other columns are ignored.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    length,
    lower,
    monotonically_increasing_id,
    octet_length,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lapsewatch.llm.columns import (
    bind_once,
    row_key,
    text_or_empty,
    windows,
    drop_rejected_rows,
    words,
)
from lapsewatch.llm.components import connected_components, labelled
from lapsewatch.operators.frames import aggregate
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.sources.storage import Workspace

_SET_KEY = ["set_hash", "set_check"]
_PROBE_GROWTH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.fragments < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and fragments must be positive, and threshold in (0, 1]"
            )

    def least_shared(self, size: str) -> str:
        """Return SQL for the minimum overlap that a set of the given size needs to match any other set."""
        numerator, denominator = self._ratio()
        return f"int(({numerator}L * {size} + {denominator - 1}) DIV {denominator})"

    def largest_partner(self, size: str, overlap: str) -> str:
        """Return SQL for the maximum size of a matching set, given this set's size and their overlap."""
        numerator, denominator = self._ratio()
        return f"(({numerator + denominator}L * ({overlap})) DIV {numerator} - {size})"

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


class JaccardJoinResult(NamedTuple):
    """``members`` maps each document to its set's representative, and ``pairs`` lists the matching representatives."""

    members: DataFrame
    pairs: DataFrame


class _PrefixIndex(NamedTuple):
    documents: DataFrame
    sets: DataFrame
    prefixes: DataFrame
    segments: DataFrame


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs. Cost grows with their number, so prefer :func:`jaccard_components` for deduplication.

    ``members`` has ``doc_id``, ``n_shingles``, ``representative_id`` (the smallest id with an identical set) and
    ``n_links`` (the number of matching documents, including duplicates). ``pairs`` has ``left_id``, ``right_id``,
    their ``overlap`` and their ``jaccard`` similarity.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = _build_index(docs, config, workspace)
        edges = workspace.store(
            _verify_pairs(
                _find_candidate_pairs(index.prefixes, index.prefixes, "<"),
                index.segments,
                config,
            )
        )
        for side in "ab":
            representatives = index.sets.selectExpr(
                f"set_id AS {side}", f"struct(first.doc_id, n_rows) AS {side}_set"
            )
            edges = edges.join(representatives, side)
        pairs = edges.selectExpr(
            "least(a_set.doc_id, b_set.doc_id) AS left_id",
            "greatest(a_set.doc_id, b_set.doc_id) AS right_id",
            "overlap",
            "overlap / (a_size + b_size - overlap) AS jaccard",
        )
        match_counts = edges.selectExpr(
            "stack(2, a, b_set.n_rows, b, a_set.n_rows) AS (set_id, n)"
        )
        sets = index.sets.join(
            aggregate(match_counts, ["set_id"], n="sum(n)"), "set_id", "left"
        )
        members = skew_aware_join(index.documents, sets, _SET_KEY, "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS representative_id",
            "coalesce(n_rows - 1, 0) + coalesce(n, 0) AS n_links",
        )
        return JaccardJoinResult(workspace.result(members), workspace.result(pairs))


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` in the similarity graph.

    Pairs that are already connected are never generated, so the cost of a large near-duplicate cluster is roughly
    linear in its size. ``component_id`` is the smallest id in the component, and is null only if all its ids are.
    """
    return _assign_document_components(docs, config).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each component. Duplicate rows that contain words are kept once."""
    components = _assign_document_components(docs, config).filter("component_size > 1")
    duplicate_keys = (
        aggregate(components.filter("is_first"), ["key"], n="count(*)")
        .filter("n > 1")
        .select("key")
    )
    keyed = docs.select(row_key().alias("key"), struct("*").alias("row"))
    deduplicated = (
        skew_aware_join(keyed, duplicate_keys, ["key"], "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )
    return drop_rejected_rows(
        docs, components.filter("NOT is_first").select("key").union(duplicate_keys)
    ).union(deduplicated)


def shingle_set(text: Column, shingle_words: int) -> Column:
    """Return the sorted, distinct hashes of a text's shingles."""
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(is_ascii, lower(text)).otherwise(translated)

    def hash_shingles(hashes: Column) -> Column:
        single_shingle = when(
            F.size(hashes).between(1, shingle_words - 1), array(xxhash64(hashes))
        )
        return single_shingle.otherwise(
            windows(hashes, shingle_words, lambda window, _: xxhash64(*window))
        )

    return sort_array(
        array_distinct(
            bind_once(
                transform(words(lowered), lambda word: xxhash64(word)), hash_shingles
            )
        )
    )


def _assign_document_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        index = _build_index(docs, config, workspace)
        sets = labelled(
            index.sets,
            _find_set_components(index, config, workspace),
            "set_id",
            "component",
        )
        components = aggregate(
            sets, ["component"], leader="min(first)", n="sum(n_rows)"
        )
        sets = skew_aware_join(
            sets.select(*_SET_KEY, "component"), components, ["component"]
        )
        return workspace.result(
            skew_aware_join(index.documents, sets, _SET_KEY, "left").selectExpr(
                "key",
                "doc_id",
                "n_shingles",
                "coalesce(leader.doc_id, doc_id) AS component_id",
                "coalesce(n, 1) AS component_size",
                "coalesce(leader.key = key, true) AS is_first",
            )
        )


def _build_index(
    docs: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> _PrefixIndex:
    texts = docs.select(row_key().alias("key"), "doc_id", text_or_empty().alias("text"))
    shingles = shingle_set(col("text"), config.shingle_words).alias("shingles")

    # Sampling 2 * (1 - threshold) of the hash range is enough to prove that a set has too many unique shingles.
    hash_cutoff = min(round(2 * (1 - config.threshold) * 2**64), 2**64 - 1) - 2**63
    documents = workspace.store(
        texts.select("key", "doc_id", shingles).select(
            "key",
            "doc_id",
            F.size("shingles").cast("long").alias("n_shingles"),
            xxhash64("shingles").alias("set_hash"),
            xxhash64(F.size("shingles"), "shingles").alias("set_check"),
            F.filter("shingles", lambda shingle: shingle <= hash_cutoff).alias(
                "probed"
            ),
        )
    )
    sets = workspace.store(
        _deduplicate_sets(documents, config).withColumn(
            "set_id", monotonically_increasing_id()
        )
    )

    candidates = skew_aware_join(
        texts, sets.filter("linkable").select("first.key", "set_id"), ["key"]
    )
    candidates = workspace.store(
        candidates.select("set_id", "text").distinct().select("set_id", shingles)
    )
    ranked_sets = workspace.store(
        _rank_shingles(candidates).filter(
            f"size(ranks) >= {config.least_shared('size')}"
        )
    )
    workspace.free(candidates)

    # Positional filter: if a pair's first common shingle is at ``position``, the ranks from there on bound its overlap.
    prefix = f"slice(ranks, 1, size(ranks) - {config.least_shared('size')} + 1)"
    prefixes = ranked_sets.selectExpr(
        "set_id",
        "size",
        "size(ranks) AS n",
        f"posexplode({prefix}) AS (position, rank)",
    )
    prefixes = prefixes.selectExpr(
        "rank",
        "set_id",
        "size",
        f"{config.largest_partner('size', 'n - position')} AS reach",
        "set_id AS component",
    )
    return _PrefixIndex(
        documents.drop("probed"),
        sets,
        prefixes,
        workspace.store(_split_into_segments(ranked_sets, config.fragments)),
    )


def _deduplicate_sets(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct non-empty set's ``first`` row, ``n_rows`` and whether it may match another (``linkable``)."""
    postings = documents.select("set_hash", explode("probed").alias("shingle"))
    set_hash_bounds = aggregate(
        postings, ["shingle"], set_hash="min(set_hash)", last="max(set_hash)"
    )
    unique_counts = aggregate(
        set_hash_bounds.filter("set_hash = last"), ["set_hash"], n_own="count(*)"
    )
    first_sql = "min(struct(doc_id IS NULL AS unnamed, doc_id, key))"
    sets = aggregate(
        documents.filter("n_shingles > 0"),
        [*_SET_KEY, "n_shingles"],
        first=first_sql,
        n_rows="count(*)",
    )
    can_meet_threshold = expr(
        f"n_shingles - coalesce(n_own, 0) >= {config.least_shared('n_shingles')}"
    )
    has_hash_collision = F.count("*").over(Window.partitionBy("set_hash")) > 1
    is_candidate = (can_meet_threshold | has_hash_collision).alias("linkable")
    return sets.join(unique_counts, "set_hash", "left").select(
        *_SET_KEY, "first", "n_rows", is_candidate
    )


def _rank_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and the sorted ``ranks`` of the shingles that it shares with another set.

    A rank packs the log2 of the shingle's frequency into its high bits, followed by the leading bits of its hash.
    """
    postings = sets.selectExpr(
        "set_id", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared = aggregate(postings, ["shingle"], n="count(*)").filter("n > 1")
    ranks = shared.selectExpr(
        "shingle",
        "shiftleft(floor(log2(n)), 57) | shiftrightunsigned(shingle, 7) AS rank",
    )
    ranked = skew_aware_join(postings, ranks, ["shingle"])
    return aggregate(ranked, ["set_id", "size"], ranks="sort_array(collect_list(rank))")


def _split_into_segments(ranked_sets: DataFrame, n_fragments: int) -> DataFrame:
    """Split each set's ranks by ``fragment``, using approximate quantiles as pivots to balance the fragments."""
    quantiles = [k / n_fragments for k in range(1, n_fragments + 1)]
    ranks = ranked_sets.select(explode("ranks").alias("rank"))
    pivots = (
        ranks.agg(percentile_approx("rank", quantiles, 10 * n_fragments)).first()[0]
        or []
    )[:-1]

    def filter_ranks(low: int, high: int) -> Column:
        return F.filter("ranks", lambda rank: (rank > low) & (rank <= high))

    segments = array(
        *(filter_ranks(low, high) for low, high in pairwise([0, *pivots, 2**63 - 1]))
    )
    return ranked_sets.select(
        "set_id", posexplode(segments).alias("fragment", "part")
    ).filter("size(part) > 0")


def _find_candidate_pairs(
    probes: DataFrame, prefixes: DataFrame, comparison: str
) -> DataFrame:
    """Find the pairs that share a prefix rank, pass the size filter and whose components satisfy ``comparison``."""
    entry = struct("set_id", "size", "reach", "component")
    sides = probes.select("rank", entry.alias("x")), prefixes.select(
        "rank", entry.alias("y")
    )
    return _filter_candidate_pairs(
        skew_aware_join(*sides, ["rank"]).filter(
            f"x.component {comparison} y.component"
        )
    )


def _filter_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct set pairs whose prefix entries ``x`` and ``y`` can still reach the threshold."""
    sorted_pair_sql = (
        "sort_array(array(struct(x.set_id, x.size), struct(y.set_id, y.size))) AS ends"
    )
    pairs = candidates.filter("x.size <= y.reach AND y.size <= x.reach").selectExpr(
        sorted_pair_sql
    )
    columns = (
        "ends[0].set_id AS a",
        "ends[1].set_id AS b",
        "ends[0].size AS a_size",
        "ends[1].size AS b_size",
    )
    return pairs.selectExpr(*columns).distinct()


def _verify_pairs(
    pairs: DataFrame, segments: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``overlap`` summed across fragments."""
    segment_pairs = pairs.join(segments.toDF("a", "fragment", "a_part"), "a")
    segment_pairs = segment_pairs.join(
        segments.toDF("b", "fragment", "b_part"), ["b", "fragment"]
    )
    overlaps = aggregate(
        segment_pairs,
        pairs.columns,
        overlap="sum(size(array_intersect(a_part, b_part)))",
    )
    return overlaps.filter(f"b_size <= {config.largest_partner('a_size', 'overlap')}")


def _find_set_components(
    index: _PrefixIndex, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Find the connected components of the set similarity graph, verifying only as many pairs as needed.

    Sets are bucketed by prefix rank, and each is first compared with the bucket's most promising set
    (the one with the most slack). After that, only sets outside a bucket's largest component need to
    probe it. They do so in batches of growing size until none remain.
    """
    entries = index.prefixes.selectExpr(
        "rank", "struct(reach - size AS slack, set_id, size, reach) AS x"
    )
    buckets = aggregate(
        entries,
        ["rank"],
        y="max(x)",
        smallest="min(x.size)",
        farthest="max(x.reach)",
        n="count(*)",
    )
    entries = skew_aware_join(entries, buckets.filter("n > 1"), ["rank"])
    entries = entries.filter("x.reach >= smallest AND x.size <= farthest")
    entries = workspace.store(entries.select("rank", "x", "y"))
    edges = workspace.store(
        _verify_pairs(
            _filter_candidate_pairs(entries.filter("x.set_id <> y.set_id")),
            index.segments,
            config,
        )
    )
    labels = connected_components(edges, workspace)

    entries = entries.select("rank", "x.set_id", "x.size", "x.reach")
    for iteration in count(1):
        entries = workspace.store(
            _find_unresolved_buckets(labelled(entries, labels, "set_id", "component"))
        )
        if entries.isEmpty():
            break
        sample_size = _PROBE_GROWTH**iteration
        uniform_sql = f"pmod(xxhash64({iteration}, set_id), {2**40}) / {2**40}"
        is_probe = expr(
            f"component <> largest AND {uniform_sql} * outsiders < {sample_size}"
        )
        edges = workspace.store(
            _verify_pairs(
                _find_candidate_pairs(entries.filter(is_probe), entries, "<>"),
                index.segments,
                config,
            )
        )
        labels = connected_components(edges, workspace, known=labels)
        entries = entries.filter((col("outsiders") > sample_size) & ~is_probe).select(
            "rank", "set_id", "size", "reach"
        )
        if entries.isEmpty():
            break
    return labels


def _find_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of multi-component buckets, with the ``largest`` component and the count of ``outsiders``."""
    sizes = aggregate(entries, ["rank", "component"], n="count(*)")
    buckets = aggregate(
        sizes,
        ["rank"],
        largest="max(struct(n, component)).component",
        outsiders="sum(n) - max(n)",
    )
    return skew_aware_join(entries, buckets.filter("outsiders > 0"), ["rank"])
