"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix sources and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Unless its docstring says otherwise, a stage preserves nulls, duplicate rows and extra columns. Text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.llm import decontamination, language_id, mixing, plans, sharding, simhash
from pageloom.llm.frames import read_corpus_table, checkpoint_table
from pageloom.storage import scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and keep documents in a language it recognises.

    Documents are dropped if their text is null, has no letters, is mostly in an unknown script, or has under a quarter
    of the usual share of known words for its language (e.g. gibberish). A missing label does not exclude a document.
    """
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id (nulls last, ties broken by content)."""
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item, even with 20% of its words edited. Empty documents are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to meet each source's target. Documents with no words are dropped."""
    return mixing.mix_sources(
        docs, plans.SOURCE_WEIGHTS, plans.BUDGET_SHARE, plans.MAX_EPOCHS
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) to every row, including duplicates.

    Existing `shard`, `slot` and `curve_index` columns are overwritten.
    """
    return sharding.hilbert_shards(
        docs, plans.SHARD_DIMENSIONS, plans.SHARDS, sharding.line_bytes()
    )


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to Parquet for the next stage.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = checkpoint_table(stage(spark, docs, sf_dir), name, lasting=True)
    return docs
