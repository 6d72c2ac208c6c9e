"""Preparing a document table for training: each stage works on what the one before it kept.

``run(spark, data_dir)`` applies the stages to ``documents.parquet`` in ``data_dir``
and returns the packed sequences.  A stage takes the session, the documents so far
and the folder of tables; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import exact_dedup, mixing, packing, simhash, toxicity
from strata.llm.common import id_checksum, read_table, saved


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are probably toxic, by a model of the labelled documents that are not held out."""
    known = read_table(spark, data_dir, "labels").where(id_checksum(F.col("doc_id"), 3) != 1)
    return toxicity.drop_toxic(docs, toxicity.fit(read_table(spark, data_dir, "documents"), known))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of all documents with the same text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of each group of documents with nearly the same shingles."""
    return simhash.drop_near_duplicates(docs)


def to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Brings all sources to their targets within as many tokens as ``docs`` has.

    A source gives up what it has beyond its target.  One that falls short repeats its
    documents in further epochs, a row for each.
    """
    return mixing.mix(docs, mixing.corpus_levels(), mixing.CORPUS_WEIGHTS).select(docs.columns)


def into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 1024."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", to_target_weights),
    ("packing", into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``data_dir`` that the stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, data_dir)
        if i < len(STAGES) - 1:
            docs = saved(docs, name.replace(" ", "_"))
    return docs
