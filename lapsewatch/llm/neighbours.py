"""Approximate nearest neighbour search by Euclidean distance, based on SRS (Sun et al., VLDB 2014).

Vectors are projected onto a few random Gaussian directions. For any pair, the ratio of squared
projected distance to squared true distance follows a chi-square distribution. A search reads
candidates from a kd-tree in order of projected distance and computes their exact distances. It stops
early once any point closer than the k-th best would have been seen with the requested confidence.

The top levels of the tree are fitted on a bounded sample and partition the space into cells. Each row
is indexed in a shard of its cell, which holds the lower levels; large cells have several shards. A
query searches one shard of its own cell, then only the cells not pruned by the early termination test.
Each task processes one region (a few adjacent shards) and a bounded block of the queries routed to it.
Both sides are shuffled, so neither has to fit on a single node.

Rows with a null id are dropped, as are vectors that are null, all zero, contain a null or non-finite
component, or do not have the most common dimension. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Ties are broken by ascending id. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from lapsewatch.llm import kdtree
from lapsewatch.llm.arrays import (
    bundle,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    unbundle,
)
from lapsewatch.operators.frames import aggregate, small_table
from lapsewatch.sources.storage import Workspace

_SHARD = ["cell", "shard"]
_TILE = ["region", "block"]
_LEAF_POINTS = 64
_VERIFIED_AT_ONCE = 256
_SAMPLED_PER_CELL = 8
_SHARDS_PER_REGION = 8
_REGIONS_PER_CORE = 4
_BLOCK_BYTES = 32 << 20
_MAX_PAIRS_PER_BATCH = 1 << 20
_NEIGHBOUR_DTYPE = np.dtype(
    [("id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
)


@dataclass(frozen=True)
class IndexConfig:
    """Index settings: number of ``projections``, target shard size and maximum sample size for the top-level tree."""

    projections: int = 16
    shard_bytes: int = 4 << 20
    sample_rows: int = 65_536
    seed: int = 42


class VectorIndex(NamedTuple):
    """The projection ``directions``, the kd-tree of ``cells`` and a materialised table with one row per shard."""

    directions: np.ndarray
    cells: kdtree.KdTree
    shards: DataFrame


def build_index(
    embeddings: DataFrame, config: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Build a vector index from the rows with a valid ``vec_id`` and ``embedding``."""
    with Workspace(embeddings.sparkSession) as workspace:
        valid_df = workspace.store(_get_valid_embeddings(embeddings))
        modal_dim_row = (
            valid_df.groupBy(F.size("vector").alias("width"))
            .count()
            .orderBy(desc("count"), "width")
            .first()
        )
        dim, num_rows = modal_dim_row or (1, 0)
        vectors = valid_df.filter(F.size("vector") == dim)
        directions = np.random.default_rng(config.seed).standard_normal(
            (dim, config.projections)
        )

        def project_batch(column: pa.Array) -> pa.Array:
            points = _project(_to_matrix(column, dim), directions)
            return to_list_array(
                points.ravel(), np.arange(len(points) + 1) * config.projections
            )

        rows_per_shard = max(config.shard_bytes // (8 * (dim + config.projections)), 1)
        num_cells = min(
            math.ceil(num_rows / rows_per_shard),
            config.sample_rows // _SAMPLED_PER_CELL,
        )
        sample_df = vectors.select(pmod(xxhash64("id"), 2**53).alias("draw"), "vector")
        sample_df = sample_df.filter(
            col("draw") < 2**53 * config.sample_rows / max(num_rows, 1)
        )
        sample_df = sample_df.select(
            "draw", arrow_udf(project_batch, "array<double>")("vector").alias("point")
        )
        points = (
            sample_df.orderBy("draw")
            .limit(config.sample_rows)
            .toArrow()["point"]
            .combine_chunks()
        )
        tree = kdtree.build_kdtree(
            _to_matrix(points, config.projections), max(num_cells - 1, 0).bit_length()
        )

        sharded_df = _assign_shards(
            vectors.withColumn("cell", _assign_cell(directions, tree)), rows_per_shard
        )
        # Parquet buffers by row count and each shard is one very large row, so write only a few shards per file.
        num_files = math.ceil(num_rows / (rows_per_shard * _SHARDS_PER_REGION))
        sharded_df = sharded_df.repartition(
            max(num_files, embeddings.sparkSession.sparkContext.defaultParallelism),
            *_SHARD,
        )

        def build_shard(rows: pa.Table) -> pa.Table:
            return _build_shard(rows, directions)

        shards = sharded_df.groupBy(*_SHARD).applyInArrow(
            build_shard, "cell long, shard long, arrays binary"
        )
        return VectorIndex(directions, tree, workspace.result(shards))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.98,
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to ``k`` neighbours per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``score`` is the exact distance. ``queries`` has the same columns as the indexed table. Each true
    neighbour is found with probability at least ``confidence``. If ``exclude_self`` is set, the vector
    with the same id as the query is excluded.
    """
    if k < 1 or not 0 < confidence < 1:
        raise ValueError("k must be positive, and confidence between 0 and 1")
    directions, tree, shards = index
    dim, num_projections = directions.shape
    critical_value = chi_square_quantile(confidence, num_projections)
    searcher = _RegionSearch(directions, tree, k, critical_value, exclude_self)
    cells, shard_cells, shards_per_region = _compute_shard_layout(index)
    shard_regions = np.arange(len(shard_cells)) // shards_per_region
    region = expr(f"(first + shard) DIV {shards_per_region}")
    shards = shards.join(cells, "cell").select(
        *_SHARD, region.alias("region"), "arrays"
    )

    def find_regions(column: pa.Array, radii: pa.Array) -> pa.Array:
        pairs = zip(_project(_to_matrix(column, dim), directions), radii.to_numpy())
        cell_masks = (
            kdtree.leaf_distances(tree, point) <= critical_value * radius**2
            for point, radius in pairs
        )
        return pa.array(
            [np.unique(shard_regions[mask[shard_cells]]) for mask in cell_masks],
            pa.list_(pa.int64()),
        )

    with Workspace(queries.sparkSession) as workspace:
        query_df = (
            _get_valid_embeddings(queries)
            .filter(F.size("vector") == dim)
            .withColumn("cell", _assign_cell(directions, tree))
        )
        shard_sql = "pmod(xxhash64('shard', id), coalesce(n, 1)) AS shard"
        query_df = workspace.store(
            query_df.join(cells, "cell", "left").selectExpr(
                "id", "vector", "cell", shard_sql, "first"
            )
        )
        first_pass_df = workspace.store(
            _search_regions(
                shards, query_df.withColumn("region", region), searcher.own_shards, dim
            )
        )

        radii = aggregate(
            first_pass_df, ["id"], radius=f"if(count(*) = {k}, max(score), NULL)"
        )
        probes = query_df.join(radii, "id", "left").fillna({"radius": math.inf})
        probes = workspace.store(
            probes.withColumn(
                "regions", arrow_udf(find_regions, "array<long>")("vector", "radius")
            )
        )
        probes = probes.select(
            "id", "vector", *_SHARD, "radius", explode("regions").alias("region")
        )

        rank = row_number().over(Window.partitionBy("id").orderBy("score", "vec_id"))
        candidates = first_pass_df.union(
            _search_regions(shards, probes, searcher.other_shards, dim)
        )
        candidates = candidates.select(
            col("id").alias("query_id"), rank.alias("rank"), "vec_id", "score"
        )
        return workspace.result(candidates.filter(col("rank") <= k))


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection, using the series for the lower incomplete gamma function."""

    def cdf(x: float) -> float:
        shape, half_x = degrees_of_freedom / 2, x / 2
        terms = range(int(half_x) + 20 * degrees_of_freedom + 100)
        return sum(
            math.exp(
                (shape + n) * math.log(half_x) - half_x - math.lgamma(shape + n + 1)
            )
            for n in terms
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return aggregate(valid_df, ["id"], vector="min(vector)")


def _assign_shards(df: DataFrame, size: int) -> DataFrame:
    """Add a ``shard`` column that hash-partitions each cell by ``id`` into shards of about ``size`` rows."""
    shard_counts = aggregate(df, ["cell"], parts=f"ceil(count(*) / {size})")
    shard = pmod(xxhash64(lit("shard"), "id"), "parts")
    return (
        df.join(broadcast(shard_counts), "cell")
        .withColumn("shard", shard)
        .drop("parts")
    )


def _assign_cell(directions: np.ndarray, tree: kdtree.KdTree) -> Column:
    def find_cells(column: pa.Array) -> pa.Array:
        return pa.array(
            kdtree.find_leaves(
                tree, _project(_to_matrix(column, len(directions)), directions)
            )
        )

    return arrow_udf(find_cells, "long")("vector")


def _to_matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dim)


def _project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project vectors with a fixed summation order (unlike matmul), so results do not depend on the batch."""
    return np.einsum("nd,dp->np", vectors, directions)


def _build_shard(rows: pa.Table, directions: np.ndarray) -> pa.Table:
    rows = rows.sort_by("id")
    vectors = _to_matrix(rows["vector"].combine_chunks(), len(directions))
    points = _project(vectors, directions)
    tree = kdtree.build_kdtree(points, ((len(points) - 1) // _LEAF_POINTS).bit_length())
    leaves = kdtree.find_leaves(tree, points)
    order = np.argsort(leaves, kind="stable")
    offsets = lengths_to_offsets(np.bincount(leaves, minlength=len(tree.lows)))
    sorted_arrays = {
        "ids": rows["id"].to_numpy()[order],
        "vectors": vectors[order],
        "points": points[order],
    }
    payload = bundle(offsets=offsets, **sorted_arrays, **tree._asdict())
    return rows.select(_SHARD)[:1].append_column("arrays", pa.array([payload]))


def _compute_shard_layout(index: VectorIndex) -> tuple[DataFrame, np.ndarray, int]:
    """Assign global shard indices in cell order. The number of cells is bounded, so they are safe to collect.

    Returns a lookup table with each cell's shard count (``n``) and first shard index (``first``), the cell
    of each shard index, and the number of shards per region.
    """
    spark = index.shards.sparkSession
    shard_counts, slot_counts = np.zeros((2, len(index.cells.lows)), dtype=np.int64)
    for cell, num_shards, num_slots in aggregate(
        index.shards, ["cell"], n="count(*)", span="max(shard) + 1"
    ).collect():
        shard_counts[cell], slot_counts[cell] = num_shards, num_slots
    rows = np.column_stack(
        [
            np.arange(len(shard_counts)),
            shard_counts,
            lengths_to_offsets(slot_counts)[:-1],
        ]
    )[shard_counts > 0]
    cells = broadcast(
        small_table(spark, rows.tolist(), "cell long, n long, first long")
    )
    shards_per_region = slot_counts.sum() // (
        _REGIONS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        cells,
        lengths_to_run_ids(slot_counts),
        int(np.clip(shards_per_region, 1, _SHARDS_PER_REGION)),
    )


def _search_regions(
    shards: DataFrame,
    probes: DataFrame,
    search_fn: Callable[..., Iterator[np.ndarray]],
    dim: int,
) -> DataFrame:
    """Cogroup the shards of each ``region`` with each block of its queries and apply ``search_fn``."""

    def search_tile(region: pa.Table, block: pa.Table) -> pa.Table:
        neighbours = np.concatenate(
            [
                np.empty(0, _NEIGHBOUR_DTYPE),
                *(search_fn(region, block) if len(block) else ()),
            ]
        )
        return pa.table({name: neighbours[name] for name in _NEIGHBOUR_DTYPE.names})

    block_counts = aggregate(
        probes,
        ["region"],
        blocks=f"ceil(count(*) / {max(_BLOCK_BYTES // (8 * dim), 1)})",
    ).collect()
    make_counts_df = partial(
        small_table, probes.sparkSession, block_counts, "region long, blocks long"
    )
    shard_replicas = shards.join(broadcast(make_counts_df()), "region").selectExpr(
        *shards.columns, "explode(sequence(0L, blocks - 1)) AS block"
    )
    query_blocks = probes.join(broadcast(make_counts_df()), "region").withColumn(
        "block", pmod(xxhash64("id"), "blocks")
    )
    # Task cost scales with the product of the two sides, so Spark must not coalesce partitions by byte size.
    num_partitions = max(sum(row.blocks for row in block_counts), 1)
    shard_replicas, query_blocks = (
        df.repartition(num_partitions, *_TILE).groupBy(*_TILE)
        for df in (shard_replicas, query_blocks)
    )
    return shard_replicas.cogroup(query_blocks).applyInArrow(
        search_tile, "id long, vec_id long, score double"
    )


@dataclass(frozen=True)
class _RegionSearch:
    """Two-pass nearest neighbour search of a region for a block of queries."""

    directions: np.ndarray
    cells: kdtree.KdTree
    k: int
    critical: float
    skip_own: bool

    def own_shards(self, region: pa.Table, block: pa.Table) -> Iterator[np.ndarray]:
        """First pass: yield each query's top-k neighbours in its assigned shard, which set its search radius."""
        queries = self._queries(block)
        for cell, shard_id, shard in _deserialize_shards(region):
            in_shard = (queries["cell"] == cell) & (queries["shard"] == shard_id)
            for query_id, vector, point in zip(
                *(queries[name][in_shard] for name in ("id", "vector", "point"))
            ):
                excluded_id = query_id if self.skip_own else None
                yield _build_neighbour_records(
                    query_id,
                    *_find_nearest_in_shard(
                        shard,
                        excluded_id,
                        vector,
                        point,
                        math.inf,
                        self.k,
                        self.critical,
                    ),
                )

    def other_shards(self, region: pa.Table, block: pa.Table) -> Iterator[np.ndarray]:
        """Second pass: yield each query's top-k neighbours in the other shards.

        Cells and points are pruned by the early termination test at the query's search radius.
        """
        shards = [
            (cell, shard_id, _prepare_shard_for_pruning(shard, self.k + 1))
            for cell, shard_id, shard in _deserialize_shards(region)
        ]
        batch_size = max(
            _MAX_PAIRS_PER_BATCH // max(len(shard["ids"]) for _, _, shard in shards), 1
        )
        for start in range(0, len(block), batch_size):
            queries = self._queries(block.slice(start, batch_size))
            points = queries["point"]
            radii = queries["radius"].copy()
            max_sq_dists = self.critical * radii**2
            top_k = np.empty(0, _NEIGHBOUR_DTYPE)
            for cell, shard_id, shard in shards:
                cell_sq_dists = np.square(
                    points
                    - np.clip(points, self.cells.lows[cell], self.cells.highs[cell])
                ).sum(axis=1)
                active_idx = np.flatnonzero(
                    (cell_sq_dists <= max_sq_dists)
                    & ((queries["cell"] != cell) | (queries["shard"] != shard_id))
                )
                for query_idx, row_idx in _iter_radius_candidates(
                    shard, queries["vector"][active_idx], radii[active_idx]
                ):
                    query_idx = active_idx[query_idx]
                    is_candidate = (
                        np.square(shard["points"][row_idx] - points[query_idx]).sum(
                            axis=1
                        )
                        <= max_sq_dists[query_idx]
                    )
                    if self.skip_own:
                        is_candidate &= (
                            shard["ids"][row_idx] != queries["id"][query_idx]
                        )
                    query_idx = query_idx[is_candidate]
                    row_idx = row_idx[is_candidate]
                    scores = np.sqrt(
                        np.square(
                            shard["vectors"][row_idx] - queries["vector"][query_idx]
                        ).sum(axis=1)
                    )
                    top_k = np.concatenate(
                        [
                            top_k,
                            _build_neighbour_records(
                                query_idx, shard["ids"][row_idx], scores
                            )[scores <= radii[query_idx]],
                        ]
                    )
                    top_k = top_k[
                        np.lexsort((top_k["vec_id"], top_k["score"], top_k["id"]))
                    ]
                    ranks = _positions_in_runs(run_start_mask(top_k["id"]))
                    kth_best = top_k[ranks == self.k - 1]
                    top_k = top_k[ranks < self.k]
                    radii[kth_best["id"]] = kth_best["score"]
            yield _build_neighbour_records(
                queries["id"][top_k["id"]], top_k["vec_id"], top_k["score"]
            )

    def _queries(self, block: pa.Table) -> dict[str, np.ndarray]:
        vectors = _to_matrix(block["vector"].combine_chunks(), len(self.directions))
        scalar_columns = {
            name: block[name].to_numpy()
            for name in block.column_names
            if name != "vector"
        }
        return scalar_columns | {
            "vector": vectors,
            "point": _project(vectors, self.directions),
        }


def _deserialize_shards(region: pa.Table) -> Iterator[tuple[int, int, dict]]:
    return zip(
        region["cell"].to_pylist(),
        region["shard"].to_pylist(),
        map(unbundle, region["arrays"]),
    )


def _build_neighbour_records(
    query_ids: np.ndarray | int, neighbour_ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    records = np.empty(len(scores), _NEIGHBOUR_DTYPE)
    records["id"], records["vec_id"], records["score"] = (
        query_ids,
        neighbour_ids,
        scores,
    )
    return records


def _positions_in_runs(first: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given a boolean mask of run starts."""
    return np.arange(len(first)) - np.flatnonzero(first)[np.cumsum(first) - 1]


def _prepare_shard_for_pruning(shard: dict, copies: int) -> dict:
    """Precompute a shard's distance terms for :func:`_iter_radius_candidates`.

    Only the first ``copies`` duplicates of a vector are kept, since the rest always lose the tie-break on id.
    """
    order = np.lexsort((shard["ids"], shard["points"][:, 0]))
    vectors = shard["vectors"][order]
    order = order[
        _positions_in_runs(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
        < copies
    ]
    filtered_shard = {name: shard[name][order] for name in ("ids", "vectors", "points")}
    centre = filtered_shard["vectors"][len(order) // 2]
    scale = np.abs(filtered_shard["vectors"] - centre).max() or 1.0
    scaled = (filtered_shard["vectors"] - centre) / scale
    terms = np.column_stack([-2 * scaled, _squared_norm_lower_bounds(scaled)]).astype(
        np.float32
    )
    return filtered_shard | {"centre": centre, "scale": scale, "terms": terms}


def _squared_norm_lower_bounds(vectors: np.ndarray) -> np.ndarray:
    """Return squared norms minus a margin that exceeds the rounding error of a float32 dot product."""
    float32_info = np.finfo(np.float32)
    margin = 4 * (vectors.shape[1] + 4)
    return np.square(vectors).sum(axis=1) * (
        1 - margin * float(float32_info.eps)
    ) - margin * float(float32_info.tiny)


def _iter_radius_candidates(
    shard: dict, vectors: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, row) index pairs. One matmul prunes pairs that are provably outside the radius."""
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = (vectors - shard["centre"]) / shard["scale"]
        thresholds = (
            np.square(radii / shard["scale"]) - _squared_norm_lower_bounds(scaled)
        ).astype(np.float32)
        partial_sq_dists = (
            np.column_stack([scaled, np.ones(len(scaled))]).astype(np.float32)
            @ shard["terms"].T
        )
        pairs = np.flatnonzero(~(partial_sq_dists > thresholds[:, None]))
    batch_size = max(_MAX_PAIRS_PER_BATCH // vectors.shape[1], 1)
    return (
        np.divmod(pairs[start : start + batch_size], len(shard["ids"]))
        for start in range(0, len(pairs), batch_size)
    )


def _find_nearest_in_shard(
    shard: dict,
    excluded_id: int | None,
    vector: np.ndarray,
    point: np.ndarray,
    radius: float,
    k: int,
    critical_value: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and distances of up to ``k`` points within ``radius``, verifying candidates until early termination."""
    tree = kdtree.KdTree(*(shard[name] for name in kdtree.KdTree._fields))
    ids = np.empty(0, dtype=np.int64)
    scores = np.empty(0)
    for (
        row_idx,
        projected_sq_dists,
        unvisited_lower_bound,
    ) in kdtree.iter_nearest_points(tree, shard["points"], shard["offsets"], point):
        for start in range(0, len(row_idx), _VERIFIED_AT_ONCE):
            candidate_idx = row_idx[
                start : min(
                    start + _VERIFIED_AT_ONCE,
                    np.searchsorted(
                        projected_sq_dists, critical_value * radius**2, side="right"
                    ),
                )
            ]
            if not len(candidate_idx):
                return ids, scores
            distances = np.sqrt(
                np.square(shard["vectors"][candidate_idx] - vector).sum(axis=1)
            )
            is_match = (distances <= radius) & (
                shard["ids"][candidate_idx] != excluded_id
            )
            ids = np.append(ids, shard["ids"][candidate_idx[is_match]])
            scores = np.append(scores, distances[is_match])
            top_k_idx = np.lexsort((ids, scores))[:k]
            ids, scores = ids[top_k_idx], scores[top_k_idx]
            radius = scores[-1] if len(scores) == k else radius
        if unvisited_lower_bound > critical_value * radius**2:
            break
    return ids, scores
