"""Exact duplicates: equal texts found by skew-safe combining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import lower_ascii, saved, with_facts, with_row_ids, without_rows

SALTS = 32


def duplicate_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct normalised text: text_sha256, keep_id, group_size.

    Copies are combined three times: within each task, among the tasks that share
    a salt, and among the salts.  A text that fills a third of the corpus reaches
    any task as one row per task or salt.  Each step groups by digest and whole
    text, so two texts are never merged on their digest alone.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", text.alias("body")).select(
        "doc_id", "body", F.sha2("body", 256).alias("text_sha256"), (F.spark_partition_id() % salts).alias("salt")
    )
    salted = rows.groupBy("text_sha256", "salt", "body").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return (
        salted.groupBy("text_sha256", "body")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("body")
    )


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the one that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per row of
    ``docs`` (needs doc_id and text; other columns are ignored).  Texts are equal
    when identical after lower-casing A-Z; null counts as empty.  Of equal texts
    the largest doc_id stays.  Rows that repeat a doc_id are all counted and share
    its verdict; a null doc_id stays only where its whole group has none.

    Groups are formed by whole text.  Rows are then told theirs by SHA-256 alone, as
    the texts would have to be shuffled once more.
    """
    # Only texts that occur more than once need their group; the others are their own.
    repeated = saved(duplicate_groups(docs).where("group_size > 1").withColumn("__rows", F.col("group_size")), "duplicate_groups")
    copies = repeated.agg(F.sum("__rows")).first()[0] or 0
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    alone = F.col("group_size").isNull()
    return (
        with_facts(docs.select("doc_id", digest.alias("text_sha256")), repeated, "text_sha256", copies)
        .select(
            "doc_id",
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
            (alone | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept.

    Equality is that of :func:`mark_duplicates`, and the largest doc_id stays.
    Where ids repeat or are null, the last row of the table stays instead.
    """
    rows = with_row_ids(docs)
    marked = mark_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"))
    return without_rows(rows, marked.where("not kept").select("doc_id"))
