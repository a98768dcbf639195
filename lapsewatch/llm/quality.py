"""Quality filtering with adaptive thresholds per language and source. Everything runs in the JVM.

Quality signals are computed per document and summarised in a quantile sketch per language and source.
Each group's thresholds are Tukey (IQR) fences on its own distribution, which allows for more symbols
in source code or longer words in German. Fences remove only outliers; unlike a fixed percentile
cutoff, they drop nothing from a clean group. The documents are then joined with their group's
thresholds and filtered.

Null text is treated as empty and fails the base rules. A null language or source forms its own group.
Duplicate rows are counted individually and get the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    when,
)

from lapsewatch.llm import sketches
from lapsewatch.llm.columns import (
    WORD_PATTERN,
    bind_once,
    row_key,
    text_or_empty,
    windows,
    drop_rejected_rows,
    words,
)
from lapsewatch.operators.frames import aggregate, small_table
from lapsewatch.sources.storage import Workspace

GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of document metrics, in SQL. ``least_spread`` is a floor on the IQR for low-variance groups."""

    name: str
    sql: str
    least_spread: float
    two_sided: bool = False


@dataclass(frozen=True)
class QualityRules:
    """Settings for the base rules and the outlier thresholds, which lie ``fence`` IQRs beyond the quartiles.

    Groups with fewer than ``min_group`` documents fall back to the merged sketch of their language, then of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars / n_words", 0.6, two_sided=True),
        QualitySignal("symbols_per_word", "n_symbols / n_words", 0.04),
        QualitySignal("duplicate_line_share", "n_dup_lines / n_lines", 0.15),
        QualitySignal("repeated_word_share", "n_repeat_words / n_words", 0.15),
        QualitySignal("capital_share", "n_capitals / word_chars", 0.1),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the :func:`measure` columns for each row, plus ``kept`` and ``outliers`` (signals outside their thresholds)."""
    with Workspace(docs.sparkSession) as workspace:
        metrics_df = workspace.store(measure(docs, rules))
        thresholds_df = workspace.store(
            compute_thresholds(
                workspace.store(build_signal_sketches(metrics_df, rules)), rules
            )
        )
        return workspace.result(apply_thresholds(metrics_df, thresholds_df, rules))


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    return drop_rejected_rows(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def measure(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``key``, id, group columns and text metrics, and whether it failed the base rules.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts
    words covered by a trigram that occurs more than once, including its first occurrence.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_columns = text.alias("text"), words(text).alias("words"), lines.alias("lines")
    tokenized_df = docs.select(
        row_key().alias("key"), "doc_id", *GROUP_COLUMNS, *text_columns
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(F.col("words"), _repeated_words),
        "n_lines": size("lines"),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
    }
    metrics_df = tokenized_df.select(
        "key",
        "doc_id",
        *GROUP_COLUMNS,
        *(col.cast("long").alias(name) for name, col in counts.items()),
    )
    base_failed_sql = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return metrics_df.withColumn("base_failed", expr(base_failed_sql))


def build_signal_sketches(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal`` from the documents that pass the base rules."""
    signals_df = metrics_df.filter("NOT base_failed").selectExpr(
        *GROUP_COLUMNS, *(f"{_signal_value_sql(s)} AS {s.name}" for s in rules.signals)
    )
    return sketches.build_sketch(
        signals_df.unpivot(list(GROUP_COLUMNS), None, "signal", "value"),
        [*GROUP_COLUMNS, "signal"],
    )


def compute_thresholds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences`` per language and source: a map from signal to its ``low`` and ``high`` thresholds.

    ``sketches_df`` may be the union of sketches from several batches.
    """

    def compute_quartiles(level: str, *keys: str) -> DataFrame:
        quartiles_df = sketches.quantiles(
            sketches.merge_sketches(sketches_df, keys),
            keys,
            {"lower": 0.25, "upper": 0.75},
        )
        return quartiles_df.selectExpr(
            *(f"{key} AS {level}_{key}" for key in keys),
            f"struct(n, lower, upper) AS {level}",
        )

    stats_df = compute_quartiles("own", *GROUP_COLUMNS, "signal")
    join_condition = expr("own_lang <=> wide_lang AND own_signal = wide_signal")
    stats_df = stats_df.join(
        compute_quartiles("wide", "lang", "signal"), join_condition
    )
    stats_df = stats_df.join(
        compute_quartiles("corpus", "signal"), expr("own_signal = corpus_signal")
    )
    fallback_sql = f"CASE WHEN own.n >= {rules.min_group} THEN own WHEN wide.n >= {rules.min_group} THEN wide ELSE corpus END"
    stats_df = stats_df.selectExpr(
        *(f"own_{key} AS {key}" for key in (*GROUP_COLUMNS, "signal")),
        f"{fallback_sql} AS middle",
    )

    signal_params = [
        (signal.name, signal.least_spread, signal.two_sided) for signal in rules.signals
    ]
    signal_params = small_table(
        sketches_df.sparkSession,
        signal_params,
        "signal string, least_spread double, two_sided boolean",
    )
    margin_sql = (
        f"{float(rules.fence)}D * greatest(middle.upper - middle.lower, least_spread)"
    )
    fences_sql = f"struct(if(two_sided, middle.lower - {margin_sql}, 0) AS low, middle.upper + {margin_sql} AS high)"
    fence_map_sql = f"map_from_entries(collect_list((signal, {fences_sql})))"
    return aggregate(
        stats_df.join(broadcast(signal_params), "signal"),
        GROUP_COLUMNS,
        fences=fence_map_sql,
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``kept`` and ``outliers`` columns. Groups without thresholds are checked against the base rules only."""
    join_key = struct(*GROUP_COLUMNS).alias("group")
    joined_df = metrics_df.select("*", join_key).join(
        thresholds_df.select(join_key, "fences"), "group", "left"
    )
    outlier_exprs = (
        f"if({_signal_value_sql(s)} NOT BETWEEN fences['{s.name}'].low AND fences['{s.name}'].high, '{s.name}', NULL)"
        for s in rules.signals
    )
    flagged_df = joined_df.withColumn(
        "outliers", expr(f"array_compact(array({', '.join(outlier_exprs)}))")
    )
    return flagged_df.selectExpr(
        *metrics_df.columns,
        "NOT base_failed AND size(outliers) = 0 AS kept",
        "outliers",
    )


def _signal_value_sql(signal: QualitySignal) -> str:
    return f"if(n_words > 0, double({signal.sql}), NULL)"


def _repeated_words(text_words: Column) -> Column:
    """Count words covered by repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n) for any text."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_duplicate_positions(pair: list[Column], _: Column) -> Column:
            positions = array(
                *(trigram["at"] + k for trigram in pair for k in range(3))
            )
            return when(pair[0]["words"] == pair[1]["words"], positions)

        return size(
            array_distinct(
                flatten(
                    array_compact(windows(sorted_trigrams, 2, get_duplicate_positions))
                )
            )
        )

    def build_trigram(window: list[Column], position: Column) -> Column:
        return struct(concat_ws(" ", *window).alias("words"), position.alias("at"))

    trigrams = windows(text_words, 3, build_trigram)
    return bind_once(sort_array(trigrams), count_covered_words)
