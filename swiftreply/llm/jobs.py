"""Jobs over a data folder's corpus tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from . import (language_id, license_scan, line_cleaning, merkle_manifest, mixing, near_duplicates, near_vectors,
               phrases, piece_encoding, repeated_passages, secret_scan, sharding)
from .staging import Staging

SHARDS = 40
MODEL_FILE = "piece_bpe_32k.model"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def default_model_path() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and drawn copies of each document, for a mix raked to tempered source, language and topic shares that
    holds as many tokens as the documents."""
    return mixing.mixing_probabilities(_read(spark, data_dir, "documents"), budget=mixing.BUDGET)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in each document."""
    return license_scan.scan(_read(spark, data_dir, "documents"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of each vector."""
    return near_vectors.near_vectors(_read(spark, data_dir, "embeddings"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of each document."""
    return near_duplicates.near_duplicate_classes(_read(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's SentencePiece ids, and the digest of the text they decode to."""
    encoded = piece_encoding.encode(_read(spark, data_dir, "documents").select("doc_id", "text"), default_model_path())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share, one row per place."""
    return repeated_passages.repeated_passages(_read(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for each document."""
    measured = line_cleaning.measure(_read(spark, data_dir, "documents").select("doc_id", "text"))
    c = F.col("cleaning")
    return measured.select("doc_id", *[c[name].alias(name) for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")])


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document over 40 equal shards, and its shard after one more joins."""
    placed = sharding.assign_shards(_read(spark, data_dir, "documents"), [1.0] * SHARDS)
    return sharding.number_slots(placed, Staging(spark)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by known kind and the spans of all."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.train(secret_scan.corpus_samples(docs)))
    known, every = F.col("secrets")["known"], F.col("secrets")["all"]

    def count(kind: str) -> Column:
        code = secret_scan.KINDS.index(kind)
        return F.size(F.filter(known, lambda span: span["kind"] == code)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(every).alias("spans"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most clearly."""
    return phrases.phrases(_read(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them; the others are ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _read(spark, data_dir, "documents")
    model = language_id.train(docs.filter(~held_out), default_model_path())
    found = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in a Merkle manifest, checked with a copy in which every seventh document has one
    character too many in ``n_chars``."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return merkle_manifest.manifest(_read(spark, data_dir, "documents"), presented={
        "n_chars": F.when(altered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
