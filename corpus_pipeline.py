"""From raw documents to token ids: clean, deduplicate, redact secrets, mix and encode.

``run`` applies the stages to a data folder's ``documents``.  Each stage reads what the
one before it wrote, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swiftreply.llm import line_cleaning, mixing, near_duplicates, piece_encoding, secret_scan
from swiftreply.llm.jobs import default_model_path
from swiftreply.llm.staging import Staging
from swiftreply.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail the quality rules."""
    return line_cleaning.clean(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.corpus_samples(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of source, language and topic."""
    return mixing.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, ready for training."""
    return piece_encoding.encode(docs, default_model_path()).select("doc_id", "lang", "source", "ids")


STAGES = [("quality rules", quality), ("near-duplicates", near_dedup), ("secret scan", secrets),
          ("source mix", mix), ("piece encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    staging = Staging(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    before = None
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, sf_dir))
        if before is not None:
            staging.drop(before)
        before = docs
    return docs
