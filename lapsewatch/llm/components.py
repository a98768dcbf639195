"""Connected components of an edge list, computed by local contraction.

Each iteration labels every node with the minimum node within two hops, under a seeded random
ordering, and merges nodes that share a label. Stars and cliques converge in one iteration and any
graph in a logarithmic number (Lacki, Mirrokni and Wlodarczyk, 2018). To handle skew, the edges of
a high-degree node are aggregated before the shuffle, and the joins on it can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.sources.storage import Workspace


def connected_components(
    input_edges: DataFrame, workspace: Workspace, known: DataFrame | None = None
) -> DataFrame:
    """Return ``node`` and ``component`` for each node of the edges ``a`` to ``b``.

    Each component is labelled by one of its nodes. ``known`` is a previous result to update with the new edges.
    """
    levels = [] if known is None else [known]
    edges = (
        input_edges
        if known is None
        else workspace.store(_contract_edges(input_edges, known))
    )
    while not edges.isEmpty():
        levels.append(
            workspace.store(_min_label_within_two_hops(edges, seed=len(levels)))
        )
        edges = workspace.store(_contract_edges(edges, levels[-1]))
    if len(levels) < 2:
        return levels[0] if levels else edges.selectExpr("a AS node", "b AS component")

    labels = levels.pop()
    for finer in reversed(levels):
        relabelled = labelled(finer, labels, "component", "coarser").selectExpr(
            "node", "coarser AS component"
        )
        labels = (
            relabelled.union(labels.join(finer, "node", "left_anti"))
            if finer is known
            else relabelled
        )
    return workspace.store(labels)


def labelled(
    df: DataFrame, labels: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add the component label of ``node_col`` as ``output_col``. An isolated node is its own component."""
    joined = skew_aware_join(df, labels.toDF(node_col, output_col), [node_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, other)")

    def select_min_label(df: DataFrame, label_col: str) -> DataFrame:
        return df.groupBy("node").agg(
            min_by(label_col, xxhash64(lit(seed), label_col)).alias("component")
        )

    one_hop = select_min_label(neighbours, "other").toDF("other", "reached")
    return select_min_label(skew_aware_join(neighbours, one_hop, ["other"]), "reached")


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = labelled(
        labelled(edges, labels, "a", "from_label"), labels, "b", "to_label"
    )
    canonical_edges = relabelled.selectExpr(
        "least(from_label, to_label) AS a", "greatest(from_label, to_label) AS b"
    )
    return canonical_edges.filter("a <> b").distinct()
