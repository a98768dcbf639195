"""Exact Shapley values of a tree ensemble for a batch of rows. This is the only code run by Python workers.

An absent feature is marginalized by weighting a split's branches by their training row counts, as in
Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
A leaf's expected contribution is then its value times one factor per feature on its path: an indicator
of whether the row matches the path if the feature is present, or the fraction of training rows that
did (the cover fraction) if it is absent. Shapley values of such a product are integrals of a polynomial
over [0, 1] (Owen, "Multilinear Extensions of Games", 1972), which Gauss-Legendre quadrature evaluates
exactly with a few points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A leaf with its ``value``, or a split that compares an input with ``value``."""

    rows: int
    value: float
    input: int | None = None
    by_category: bool = False
    yes: int | None = None
    no: int | None = None


Tree = tuple[Node, ...]


def shapley_values(trees: Sequence[Tree], inputs: np.ndarray) -> np.ndarray:
    """Compute SHAP values. Both ``inputs`` and the result have shape ``(n_features, n_customers)``."""
    contributions = np.zeros(inputs.shape)
    points, weights = np.polynomial.legendre.leggauss(len(inputs) // 2 + 1)
    quadrature = list(zip((points + 1) / 2, weights / 2))
    for tree in trees:
        stack = [(tree[0], {})]
        while stack:
            node, path = stack.pop()
            if node.input is None:
                _add_leaf_contributions(contributions, node.value, path, quadrature)
                continue
            feature_values = inputs[node.input]
            yes_mask = (
                feature_values == node.value
                if node.by_category
                else feature_values <= node.value
            )
            cover_fraction, path_mask = path.get(node.input, (1.0, True))
            for child, branch_mask in (
                (tree[node.yes], yes_mask),
                (tree[node.no], ~yes_mask),
            ):
                stack.append(
                    (
                        child,
                        path
                        | {
                            node.input: (
                                cover_fraction * child.rows / node.rows,
                                path_mask & branch_mask,
                            )
                        },
                    )
                )
    return contributions


def _add_leaf_contributions(
    contributions: np.ndarray,
    value: float,
    path: dict,
    quadrature: list[tuple[float, float]],
) -> None:
    if not path:
        return
    cover_fractions = np.array(
        [[cover_fraction] for cover_fraction, _ in path.values()]
    )
    patterns = np.array([path_mask for _, path_mask in path.values()])
    depth, n_rows = patterns.shape
    pattern_indices = np.arange(n_rows)
    if 2**depth < n_rows:
        # Rows differ only in which features match the path, so compute each match pattern once.
        bits = np.arange(depth, dtype=np.int32)[:, None]
        pattern_indices = (patterns << bits).sum(axis=0)
        patterns = np.arange(2**depth) >> bits & 1

    factor_deltas = patterns - cover_fractions
    leave_one_out_integrals = np.zeros(patterns.shape)
    for point, weight in quadrature:
        factors = cover_fractions + point * factor_deltas
        leave_one_out_integrals += weight * factors.prod(axis=0) / factors
    for feature, pattern_contributions in zip(
        path, value * factor_deltas * leave_one_out_integrals
    ):
        contributions[feature] += pattern_contributions[pattern_indices]
