"""A complete kd-tree stored in flat arrays, with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.arrays import concat_ranges


class KdTree(NamedTuple):
    """The split ``axes`` and values (``cuts``) of the internal nodes in level order, and each leaf's bounding box."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def build_kdtree(points: np.ndarray, depth: int) -> KdTree:
    """Split at the median of the highest-variance axis for ``depth`` levels. The leaves cover the entire space."""
    unbounded = np.full(points.shape[1], np.inf)
    axes = []
    splits = []
    level = [(points, -unbounded, unbounded)]
    for _ in range(depth):
        children = []
        for node_points, low, high in level:
            axis = int(node_points.var(axis=0).argmax()) if len(node_points) else 0
            split = (
                np.median(node_points[:, axis])
                if len(node_points)
                else np.clip(0, low[axis], high[axis])
            )
            axes.append(axis)
            splits.append(split)
            axis_mask = np.arange(len(low)) == axis
            right_mask = node_points[:, axis] > split
            children.append(
                (node_points[~right_mask], low, np.where(axis_mask, split, high))
            )
            children.append(
                (node_points[right_mask], np.where(axis_mask, split, low), high)
            )
        level = children
    _, lows, highs = zip(*level)
    return KdTree(
        np.array(axes, dtype=np.int64),
        np.array(splits, dtype=float),
        np.array(lows),
        np.array(highs),
    )


def find_leaves(tree: KdTree, points: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), dtype=np.int64)
    for _ in range(len(tree.axes).bit_length()):
        node = (
            2 * node
            + 1
            + (points[np.arange(len(points)), tree.axes[node]] > tree.cuts[node])
        )
    return node - len(tree.axes)


def leaf_distances(tree: KdTree, query: np.ndarray) -> np.ndarray:
    """Return the squared distance from the query point to each leaf's bounding box."""
    return np.square(query - np.clip(query, tree.lows, tree.highs)).sum(axis=1)


def iter_nearest_points(
    tree: KdTree, points: np.ndarray, leaf_offsets: np.ndarray, query: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield batches of row indices and squared distances, nearest first, with a lower bound for all later rows.

    ``points`` must be sorted by leaf. Leaves are visited nearest first, twice as many each time, and a point is
    yielded once no unvisited leaf can hold a nearer one. If the caller stops early, the remaining leaves are skipped.
    """
    leaf_bounds = leaf_distances(tree, query)
    leaves = np.argsort(leaf_bounds)
    rows = np.empty(0, dtype=np.int64)
    distances = np.empty(0)
    n_visited = 0
    while n_visited < len(leaves):
        leaf_batch = leaves[n_visited : 2 * n_visited + 1]
        n_visited += len(leaf_batch)
        new_rows = concat_ranges(
            leaf_offsets[leaf_batch],
            leaf_offsets[leaf_batch + 1] - leaf_offsets[leaf_batch],
        )
        rows = np.append(rows, new_rows)
        distances = np.append(
            distances, np.square(points[new_rows] - query).sum(axis=1)
        )
        lower_bound = (
            leaf_bounds[leaves[n_visited]] if n_visited < len(leaves) else np.inf
        )
        within_bound = distances <= lower_bound
        sort_order = np.argsort(distances[within_bound], kind="stable")
        yield rows[within_bound][sort_order], distances[within_bound][
            sort_order
        ], lower_bound
        rows = rows[~within_bound]
        distances = distances[~within_bound]
