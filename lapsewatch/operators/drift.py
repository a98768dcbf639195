"""Feature drift between a reference population and a new one, measured by population stability index (PSI)."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    transform,
    when,
)

from lapsewatch.config import (
    FEATURES,
    PSI_BINS,
    PSI_DRIFT,
    PSI_EPSILON,
    PSI_MODERATE,
    FeatureSet,
)
from lapsewatch.functions.numbers import (
    double_sql,
    coalesce_false,
    psi_share_sql,
    psi_term_sql,
)
from lapsewatch.operators.encoding import CATEGORY_KEY, unpivot_categories
from lapsewatch.operators.frames import (
    aggregate,
    reindex_by_names,
    unpivot_numeric,
    small_table,
    union_by_name,
)
from lapsewatch.operators.joins import skew_aware_join
from lapsewatch.operators.quantiles import approximate_quantiles, exact_quantiles

logger = logging.getLogger(__name__)

# Round values and bin edges before comparing, so floating-point error cannot move a tied value to another bin.
_DECIMALS = 6
_REPORT_SCHEMA = (
    "feature string, type string, psi double, drift_detected boolean, status string, reference_mean double, "
    "new_mean double, reference_std double, new_std double, new_categories array<string>, "
    "missing_categories array<string>, retrain_advised boolean"
)


def is_drifted(threshold: float = PSI_DRIFT) -> Column:
    """Return whether ``psi`` is at or above the threshold, or false if it is null."""
    return coalesce_false(col("psi") >= threshold).alias("drift_detected")


def numeric_baseline(
    reference_df: DataFrame,
    features: Sequence[str],
    bins: int = PSI_BINS,
    exact: bool = True,
) -> DataFrame:
    """Compute the reference statistics for drift comparisons, with one row per feature that has values.

    Each row has the distinct quantile ``edges``, count, mean, standard deviation and bin counts.
    If ``exact`` is false, the inner edges come from a quantile sketch, which avoids a sort.
    """
    values = unpivot_numeric(reference_df, features).dropna()
    quantile_fn = exact_quantiles if exact else approximate_quantiles
    quantiles = quantile_fn(values, ["feature"], [k / bins for k in range(bins + 1)])
    distinct_edges = array_distinct(
        transform("quantiles", lambda edge: F.round(edge, _DECIMALS))
    )
    edges = _materialize(quantiles.select("feature", distinct_edges.alias("edges")))
    stat_columns = (
        col(name).alias(f"reference_{name}") for name in ("n", "mean", "std", "counts")
    )
    return _materialize(
        _bin_counts(values, edges, [], bins).select("feature", "edges", *stat_columns)
    )


def compare_numeric(
    baseline: DataFrame, values: DataFrame, by: Sequence[str] = (), bins: int = PSI_BINS
) -> DataFrame:
    """Return the baseline columns, ``n``, ``mean``, ``std``, ``bins`` and ``psi`` per group and feature of ``values``.

    Null and out-of-range values are not assigned to a bin but still count in the denominator, so
    they lower every bin's share. ``psi`` is null if there are fewer than two edges.
    """
    reference_share = psi_share_sql("reference_counts[bin]", "reference_n")
    new_share = psi_share_sql("held", "n_rows")
    bins_sql = f"""transform(counts, (held, bin) -> struct(
        bin AS bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge, {reference_share} AS reference_share,
        {new_share} AS new_share, {psi_term_sql(reference_share, new_share)} AS term))"""
    psi_sql = "if(size(bins) > 0, aggregate(bins.term, 0D, (total, term) -> total + term), NULL)"
    return (
        _bin_counts(values, baseline, by, bins)
        .withColumn("bins", expr(bins_sql))
        .withColumn("psi", expr(psi_sql))
    )


def numeric_drift(
    reference_df: DataFrame,
    new_df: DataFrame,
    features: Sequence[str],
    bins: int = PSI_BINS,
    exact: bool = True,
) -> DataFrame:
    """Run :func:`compare_numeric` on two DataFrames, returning one row per feature even if either is empty."""
    baseline = numeric_baseline(reference_df, features, bins, exact)
    comparison = compare_numeric(
        baseline, unpivot_numeric(new_df, features), bins=bins
    ).drop(*baseline.columns[1:])
    return (
        reindex_by_names("feature", features, comparison)
        .join(baseline, "feature", "left")
        .fillna(0, ["n", "reference_n"])
    )


def category_psi_terms(
    reference_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the ``presence``, both shares and the PSI ``term`` for each feature and category in either input."""
    combined = union_by_name(
        unpivot_categories(df, features).dropna().withColumn("is_new", lit(is_new))
        for df, is_new in ((reference_df, False), (new_df, True))
    )
    counts = aggregate(
        combined,
        CATEGORY_KEY,
        n_reference="count_if(NOT is_new)",
        n_new="count_if(is_new)",
    )
    feature_totals = aggregate(
        counts, ["feature"], all_reference="sum(n_reference)", all_new="sum(n_new)"
    )
    return counts.join(broadcast(feature_totals), "feature").selectExpr(
        *CATEGORY_KEY,
        "CASE WHEN n_reference = 0 THEN 'new' WHEN n_new = 0 THEN 'missing' ELSE 'both' END AS presence",
        f"{psi_share_sql('n_reference', 'all_reference')} AS reference_share",
        f"{psi_share_sql('n_new', 'all_new')} AS new_share",
        f"{psi_term_sql('reference_share', 'new_share')} AS term",
    )


def categorical_drift(
    reference_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each feature's ``psi`` and sorted lists of its new and missing categories."""
    feature_drift = aggregate(
        category_psi_terms(reference_df, new_df, features),
        ["feature"],
        psi="sum(term)",
        new_categories="sort_array(collect_list(category) FILTER (WHERE presence = 'new'))",
        missing_categories="sort_array(collect_list(category) FILTER (WHERE presence = 'missing'))",
    )
    all_features = small_table(
        new_df.sparkSession, [(name,) for name in features], "feature string"
    )
    coalesced_arrays = {
        name: coalesce(name, array())
        for name in ("new_categories", "missing_categories")
    }
    return all_features.join(feature_drift, "feature", "left").withColumns(
        coalesced_arrays
    )


def compare_categories(
    reference_counts: DataFrame, counts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``psi`` and the numbers of new and missing categories per group and feature.

    Both inputs are category counts. To avoid cross joining reference categories with groups, each
    group starts from the PSI it would have if all of them were missing. For each category present
    in the group, the missing-category term is then replaced with the actual term.
    """
    epsilon = double_sql(PSI_EPSILON)
    feature_totals = aggregate(reference_counts, ["feature"], total="sum(n)")
    reference_shares = reference_counts.join(
        broadcast(feature_totals), "feature"
    ).selectExpr(
        *CATEGORY_KEY,
        "n / total AS reference_share",
        f"{psi_term_sql('reference_share', epsilon)} AS missing_term",
    )
    all_missing_psi = aggregate(
        reference_shares, ["feature"], start="sum(missing_term)", n_known="count(*)"
    )

    group_keys = [*by, "feature"]
    with_totals = skew_aware_join(
        counts, aggregate(counts, group_keys, total="sum(n)"), group_keys
    )
    term = psi_term_sql(f"coalesce(reference_share, {epsilon})", "(n / total)")
    group_stats = aggregate(
        with_totals.join(reference_shares, list(CATEGORY_KEY), "left"),
        group_keys,
        n="sum(n)",
        swapped=f"sum({term} - coalesce(missing_term, 0))",
        n_held="count(*)",
        n_shared="count(reference_share)",
    )
    return group_stats.join(broadcast(all_missing_psi), "feature", "left").selectExpr(
        *group_keys,
        "n",
        "greatest(coalesce(start, 0) + swapped, 0) AS psi",
        "n_held - n_shared AS n_new_categories",
        "coalesce(n_known, 0) - n_shared AS n_missing_categories",
    )


def drift_report(
    reference_df: DataFrame,
    new_df: DataFrame,
    features: FeatureSet = FEATURES,
    threshold: float = PSI_DRIFT,
) -> DataFrame:
    """Report each feature's drift status and advise retraining if any feature has drifted.

    Features missing from either DataFrame are skipped with a warning.
    """
    common_columns = set(reference_df.columns) & set(new_df.columns)
    for name in features.names:
        if name not in common_columns:
            logger.warning("Skipping feature %s, which is not on both sides", name)

    sections = [small_table(new_df.sparkSession, [], _REPORT_SCHEMA)]
    if numerical := [name for name in features.numerical if name in common_columns]:
        section = numeric_drift(reference_df, new_df, numerical).withColumnsRenamed(
            {"mean": "new_mean", "std": "new_std"}
        )
        sections.append(section.withColumn("type", lit("numerical")))
    if categorical := [name for name in features.categorical if name in common_columns]:
        sections.append(
            categorical_drift(reference_df, new_df, categorical).withColumn(
                "type", lit("categorical")
            )
        )

    status = (
        when(col("drift_detected"), "drift")
        .when(col("psi") >= PSI_MODERATE, "moderate")
        .otherwise("stable")
    )
    global_window = Window.partitionBy()
    return (
        union_by_name(sections)
        .select(*sections[0].columns)
        .withColumn("drift_detected", is_drifted(threshold))
        .withColumns(
            {
                "status": status,
                "retrain_advised": bool_or("drift_detected").over(global_window),
            }
        )
    )


def _bin_counts(
    values: DataFrame, baseline: DataFrame, by: Sequence[str], bins: int
) -> DataFrame:
    """Compute bin counts by counting the values at or above each edge and subtracting adjacent counts."""
    # The last bin includes its upper edge, so that edge uses a strict comparison.
    edge_count_exprs = (
        f"count_if(if(size(edges) = {k + 1}, rounded > get(edges, {k}), rounded >= get(edges, {k})))"
        for k in range(bins + 1)
    )
    with_edges = values.join(
        broadcast(baseline.select("feature", "edges")), "feature", "left"
    )
    stats = aggregate(
        with_edges.withColumn("rounded", F.round("value", _DECIMALS)),
        [*by, "feature"],
        n_rows="count(*)",
        n="count(value)",
        mean="avg(value)",
        std="stddev_samp(value)",
        past=f"array({', '.join(edge_count_exprs)})",
    )
    counts = expr(
        "transform(slice(edges, 2, size(edges)), (upper_edge, k) -> past[k] - past[k + 1])"
    )
    return (
        stats.join(broadcast(baseline), "feature", "left")
        .withColumn("counts", counts)
        .drop("past")
    )


def _materialize(feature_stats: DataFrame) -> DataFrame:
    """Collect a DataFrame with one row per feature into a local relation to avoid recomputing it downstream."""
    return small_table(
        feature_stats.sparkSession, feature_stats.collect(), feature_stats.schema
    )
