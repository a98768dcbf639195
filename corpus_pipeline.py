"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size, when

from lapsewatch.llm import jaccard, jobs, packing, quality, repeats, toxicity
from lapsewatch.llm.columns import WORD_PATTERN
from lapsewatch.sources.storage import Workspace

# A passage of more than 50 words exceeds this threshold even if its words average only four letters.
MIN_REPEAT_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the stored labels and drop the documents it flags."""
    return toxicity.drop_toxic(docs, jobs.fit_toxicity_model(docs, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds for their language and source."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using 80% Jaccard similarity on five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left with no words as a result."""
    metadata = F.expr("struct(* EXCEPT (text))").alias("row")
    deduplicated_df = repeats.remove_repeats(
        docs.select("doc_id", "text", metadata), MIN_REPEAT_BYTES
    )
    is_unchanged = size("removed") == 0
    columns = {name: col("row")[name] for name in docs.columns}
    columns["text"] = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("kept_text")
        )
    filtered_df = deduplicated_df.filter(
        is_unchanged | col("kept_text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(*(expr.alias(name) for name, expr in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences and assign them to load-balanced training steps."""
    return packing.balance_steps(jobs.pack_with_checksums(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents table. Each stage's output is written as Parquet and read by the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with Workspace(spark) as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir))
            workspace.free(*previous_outputs)
            previous_outputs = [docs]
        return workspace.result(STAGES[-1][1](spark, docs, sf_dir))
