"""Load and score boosted trees in the ``model_trees`` schema, and convert saved Spark ML models to it."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from lapsewatch.config import FEATURES, LABEL, PROBABILITY, FeatureSet
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.functions.risk import predicted_class, log_odds_to_probability
from lapsewatch.models.churn_model import ChurnModel
from lapsewatch.models.tree_shap import Node, Tree
from lapsewatch.operators.frames import (
    aggregate,
    reindex_by_names,
    with_rank,
    small_table,
)
from lapsewatch.sources.schemas import TREE_NODE_SCHEMA

# The whole forest is sent to every task. This limit is about 30 times the size of the largest default model.
MAX_NODES = 1_000_000


@dataclass(frozen=True)
class Forest:
    """A tree ensemble over indexed features, whose leaf values sum to the log-odds.

    A categorical feature is encoded as its 1-based index in ``categories``, the values the trees
    split on for that feature, or as 0 for any other value.
    """

    trees: tuple[Tree, ...]
    features: FeatureSet
    categories: Mapping[str, list[str]]

    @classmethod
    def from_table(
        cls, model_trees: DataFrame, features: FeatureSet = FEATURES
    ) -> Forest:
        """Load a table with one row per tree, after checking that it is small enough to send to every task."""
        n_nodes = model_trees.agg(coalesce_zero(F.sum(size("nodes")))).first()[0]
        if n_nodes > MAX_NODES:
            raise ValueError(
                f"the model has {n_nodes} nodes; at most {MAX_NODES} are supported"
            )
        nodes_by_tree = [
            row.nodes
            for row in sorted(model_trees.collect(), key=lambda row: row.tree_id)
        ]
        splits = {
            (node.feature, node.category)
            for nodes in nodes_by_tree
            for node in nodes
            if node.feature is not None
        }
        if unknown_features := {name for name, _ in splits} - set(features.names):
            raise ValueError(
                f"the model splits on unknown features: {sorted(unknown_features)}"
            )
        categories = {
            name: sorted(category for feature, category in splits if feature == name)
            for name in features.categorical
        }

        def encode_node(node: Row) -> Node:
            if node.feature is None:
                return Node(node.row_count, node.leaf_value)
            is_categorical = node.category is not None
            value = (
                categories[node.feature].index(node.category) + 1.0
                if is_categorical
                else node.threshold
            )
            feature_index = features.names.index(node.feature)
            return Node(
                node.row_count,
                value,
                feature_index,
                is_categorical,
                node.yes_node,
                node.no_node,
            )

        return cls(
            tuple(tuple(map(encode_node, nodes)) for nodes in nodes_by_tree),
            features,
            categories,
        )

    def base_value(self) -> float:
        """Return the expected log-odds, weighting each leaf by its fraction of the training rows."""
        return math.fsum(
            node.value * node.rows / tree[0].rows
            for tree in self.trees
            for node in tree
            if node.input is None
        )

    def inputs(self, columns: Mapping[str, Column] | None = None) -> list[Column]:
        """Return the model inputs as doubles in index order, from the feature columns or the given expressions."""
        columns = columns or {name: col(name) for name in self.features.names}
        category_indices = {
            name: array_position(lit(values).cast("array<string>"), columns[name])
            for name, values in self.categories.items()
        }
        return [
            category_indices.get(name, columns[name]).cast("double")
            for name in self.features.names
        ]

    def score(self, customers_df: DataFrame) -> DataFrame:
        """Add ``log_odds``, ``churn_probability`` and ``is_churn``, in the JVM and without a shuffle."""

        def build_node_sql(tree: Tree, node: Node) -> str:
            if node.input is None:
                return f"{node.value!r}D"
            condition = f"_inputs[{node.input}] {'=' if node.by_category else '<='} {node.value!r}D"
            return f"if({condition}, {build_node_sql(tree, tree[node.yes])}, {build_node_sql(tree, tree[node.no])})"

        # Sum with a higher-order function to keep the trees out of generated code, where they
        # would exceed the JVM method size limit.
        leaf_values = expr(
            f"array({', '.join(['0D', *(build_node_sql(tree, tree[0]) for tree in self.trees)])})"
        )
        return (
            customers_df.withColumn("_inputs", array(*self.inputs()))
            .withColumn(
                "log_odds", F.aggregate(leaf_values, lit(0.0), lambda acc, x: acc + x)
            )
            .withColumn(PROBABILITY, log_odds_to_probability(col("log_odds")))
            .withColumn(LABEL, predicted_class())
            .drop("_inputs")
        )


def load_tree_nodes(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Load a saved boosted model as one row per node, with the ``model_trees`` fields plus ``gain``.

    Thresholds use the standardized scale of :meth:`FeaturePreparerModel.prepared_columns`. A split
    on a one-hot indicator is converted to an equality check on its category.
    """
    if model.path is None:
        raise ValueError(
            "the trees are read from storage, so save and load the model first"
        )
    slot_rows = [
        (slot, *slot_info) for slot, slot_info in enumerate(model.preparation.slots())
    ]
    slots_df = small_table(
        spark, slot_rows, "slot int, feature string, category string"
    )
    weights_df = small_table(
        spark, enumerate(model.classifier.treeWeights), "treeID int, weight double"
    )
    nodes_df = spark.read.parquet(
        f"{model.path}/stages/1_{model.classifier.uid}/data"
    ).select("treeID", "nodeData.*")
    is_leaf = col("leftChild") < 0
    is_indicator = isnotnull("category")
    left, right = (when(~is_leaf, col(child)) for child in ("leftChild", "rightChild"))
    return (
        nodes_df.join(slots_df, col("split.featureIndex") == col("slot"), "left")
        .join(weights_df, "treeID")
        .select(
            col("treeID").cast("long").alias("tree_id"),
            col("id").alias("node"),
            "feature",
            when(
                ~is_leaf & ~is_indicator, get("split.leftCategoriesOrThreshold", 0)
            ).alias("threshold"),
            "category",
            when(is_indicator, right).otherwise(left).alias("yes_node"),
            when(is_indicator, left).otherwise(right).alias("no_node"),
            # Spark's margin is half the log-odds.
            when(is_leaf, 2 * col("weight") * col("prediction")).alias("leaf_value"),
            col("rawCount").alias("row_count"),
            when(~is_leaf, col("gain") * col("rawCount")).alias("gain"),
        )
    )


def load_forest(spark: SparkSession, model: ChurnModel) -> Forest:
    """Load a saved boosted model as a :class:`Forest` over its prepared columns."""
    nodes = sort_array(collect_list(struct(*TREE_NODE_SCHEMA.names))).alias("nodes")
    return Forest.from_table(
        load_tree_nodes(spark, model).groupBy("tree_id").agg(nodes), model.features
    )


def feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Rank all features of a saved model by split count and include each one's share of the total gain."""
    splits_df = load_tree_nodes(spark, model).filter("feature IS NOT NULL")
    split_stats_df = aggregate(
        splits_df, ["feature"], n_splits="count(*)", gain="sum(gain)"
    )
    all_features_df = reindex_by_names(
        "feature", model.features.names, split_stats_df
    ).fillna(0)
    gain_share_sql = "coalesce(try_divide(gain, sum(gain) OVER ()), 0) AS gain_share"
    return with_rank(
        all_features_df.selectExpr("feature", "n_splits", gain_share_sql),
        desc("n_splits"),
        "feature",
    )
