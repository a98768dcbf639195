"""Jobs that run each corpus operator with production settings on a directory of tables.

The directory holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Jobs whose full output is
as large as the corpus return sizes and digests instead, which can be used to compare runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2

from lapsewatch.llm import (
    bpe,
    cross_entropy,
    jaccard,
    neighbours,
    packing,
    quality,
    repeats,
    token_counts,
    toxicity,
    warc,
)
from lapsewatch.llm.chunks import tokenizer_path
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.tables import read_table
from lapsewatch.sources.storage import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a Jaccard threshold of 0.85 on four-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"), config)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with its step and device."""
    return packing.balance_steps(
        pack_with_checksums(
            read_table(spark, data_dir, "documents"), tokenizer_dir
        ).drop("ids")
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and add a checksum of each piece's token ids."""
    pieces = packing.pack_documents(docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "ids",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 400-byte substrings, and a digest of the rest."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, run) -> total + run.end - run.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result under the thresholds for its language and source."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "outliers")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, and digests of its token ids and decoded text."""
    tokenizer = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode("text", tokenizer).alias("ids")
    )
    return encoded.select(
        "doc_id",
        expr(f"length(ids) DIV {bpe.TOKEN_ID_DTYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def token_budgets(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's word-level token count, whether it exceeds the context, and how many characters fit."""
    counts = token_counts.prefix_counts(
        "text", tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    size = octet_length(text_or_empty()).cast("long")
    counted = read_table(spark, data_dir, "documents").select(
        "doc_id", size.alias("n_bytes"), counts.alias("counts")
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        token_counts.total_tokens("counts").alias("n_tokens"),
        (token_counts.total_tokens("counts") > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length("counts", CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    archive_dir = out_dir or new_scratch_path(spark, "warc")
    records = warc.read_records(
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, with the documents labelled high quality as the target."""
    target = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction and offending sentences, and whether it is in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        toxicity.score_toxicity("text", fit_toxicity_model(docs, data_dir)).alias(
            "verdict"
        ),
    )
    predicted = (col("verdict.score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "verdict.score",
        predicted.alias("predicted"),
        "verdict.offending",
    )


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents' stored labels, holding out a quarter for evaluation."""
    return toxicity.train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
