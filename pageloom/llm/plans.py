"""Predefined reports, each applying one operator to a full table in a corpus directory.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `benchmark`
(item_id, text) and `pages` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from pageloom import storage
from pageloom.llm import (
    archive,
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    personal_data,
    sharding,
    simhash,
    substring_dedup,
    warc,
)
from pageloom.llm.frames import null_to_empty, read_corpus_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SHARDS = 8


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the non-obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_plain_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return personal_data.with_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_plain_spans, personal_data.KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_dedup.mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using equal-sized shards clustered by source, language and length."""
    checksum = crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents")
    metadata = docs.select(
        "doc_id", *SHARD_DIMENSIONS, sharding.line_bytes().alias("size"), checksum
    )
    return sharding.hilbert_shards(
        metadata, SHARD_DIMENSIONS, SHARDS, col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and nearest match."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_matches(docs, items).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "get(matches, 0).item_id AS nearest_item",
        "get(matches, 0).distance AS distance",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tokens each document contributes to the training mix, with its source's size and target."""
    mix = mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        BUDGET_SHARE,
        MAX_EPOCHS,
    )
    return mix.usage().selectExpr(
        "key.document.id AS doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 20% holdout set (marked `held_out`) from training.

    Documents with a null id are neither used for training nor marked as held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    model = language_id.train_language_model(docs.filter(fold != 0))
    predictions = language_id.with_language(docs, model)
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 200-byte passages that occur at least twice in the corpus."""
    return substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), 200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, rebuild WARC files from the archive, and list the records read back from those files."""
    output = output or storage.scratch_folder(spark, "page-archive")
    archive.archive_pages(
        read_corpus_table(spark, data_dir, "pages"), f"{output}/archive"
    )
    warc.write_warc(archive.read_archive(spark, f"{output}/archive"), f"{output}/warc")
    return archive.list_pages(warc.read_warc(spark, f"{output}/warc"))
