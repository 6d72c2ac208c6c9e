"""Pieces shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.storage import run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read from there.

    Cuts the lineage, so a lost executor costs a reread and never a recomputation.
    """
    spark = df.sparkSession
    path = run_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    only_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def id_checksum(doc_id: Column, parts: int) -> Column:
    """A fixed part 0 .. parts-1 for each id, from the CRC-32 of its decimal text (null: part of the empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


#: Keys that may be sent to all tasks, as each holds more than this fraction of the rows.
HOT_KEYS = 1000


def with_facts(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with what ``facts`` (one row per ``key``) tells of their key; null where it tells nothing.

    Column __rows of ``facts`` has the number of rows with the key, of ``total`` in all.
    Keys with very many rows, of which there are fewer than HOT_KEYS, are looked up
    where the rows are.  Only the others are brought together by key.
    """
    values = [c for c in facts.columns if c not in (key, "__rows")]
    many = total // HOT_KEYS + 1
    told = F.struct(*values)
    hot = facts.where(F.col("__rows") > many).select(F.col(key).alias("__hot"), told.alias("__told"))
    # A single join key, so that no partitioning by the first part alone can serve.
    cold = facts.where(F.col("__rows") <= many).select(F.struct(F.col(key).alias("k"), F.lit(-1).cast("long").alias("place")).alias("__key"), told.alias("__more"))
    looked_up = rows.join(F.broadcast(hot), F.col(key) == F.col("__hot"), "left")
    # Rows that are done take part under numbers that match nothing, which spreads them evenly.
    open_ = F.col("__told").isNull() & F.col(key).isNotNull()
    place = F.when(open_, -1).otherwise(F.monotonically_increasing_id())
    keyed = looked_up.withColumn("__key", F.struct(F.when(open_, F.col(key)).alias("k"), place.alias("place")))
    found = keyed.join(cold, "__key", "left")
    return found.select(*rows.columns, *[F.coalesce(f"__told.{c}", f"__more.{c}").alias(c) for c in values])


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with __row, a long that no two rows share.

    It is the doc_id where ids are unique and never null (a check that reads that
    column alone), else the row's place in the table.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("id"))
    if ids.groupBy("id").count().where("id is null or count > 1").isEmpty():
        return docs.withColumn("__row", F.col("doc_id").cast("long"))
    return saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` (with __row) less the rows whose __row stands in the one column of ``rows``; __row goes."""
    gone = rows.toDF("__gone")
    return docs.join(gone, docs["__row"] == gone["__gone"], "left_anti").drop("__row")
