"""Corpus queries: each takes a Spark session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    credentials,
    embedding_dedup,
    exact_dedup,
    licenses,
    mixing,
    ngram_lm,
    packing,
    quality,
    simhash,
    toxicity,
)
from strata.llm.common import id_checksum, read_table

#: Credential kinds that are counted one by one.
COUNTED_KINDS = ("assign", "access", "hex")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is under a trigram model of the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = id_checksum(F.col("doc_id"), 7) == 2
    model = ngram_lm.train(docs.where(~held_out))
    scored = ngram_lm.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a mixture of all collections takes, and in which epochs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix(docs, mixing.corpus_levels(), mixing.CORPUS_WEIGHTS)
    return mixed.select(
        "doc_id", *[c.alias(name) for name, c in mixing.corpus_levels().items()],
        F.col("__epoch").alias("epoch"), F.col("__tokens").alias("n_tokens"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts, a checksum of the common kinds' spans, and all spans."""
    found = credentials.find_secrets(read_table(spark, data_dir, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in COUNTED_KINDS]
    counted = F.filter("secrets", lambda s: s["kind"].isin(*COUNTED_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(counted), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its links of cosine 0.9 or more."""
    return embedding_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's quality, by a network fitted on the labels that are not held out."""
    held_out = id_checksum(F.col("doc_id"), 5) == 0
    docs = read_table(spark, data_dir, "documents")
    network = quality.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_documents(docs, network).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's toxicity and toxic passages, by a model of the labels that are not held out."""
    held_out = id_checksum(F.col("doc_id"), 3) == 1
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "passages")
