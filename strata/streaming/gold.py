"""Titles by month, kept current while records land.

Every title counts in one group, by its newest record.  A batch of landed records
looks up only the titles it names, takes those whose record changed out of their
old group and counts them in the new one.  These changes are signed counts per
group and release year: they add up in any order, and a group's year span narrows
when the last title of a year leaves it.

Two logs under the sink's folder hold the progress, each with one entry per batch:
``records`` has the first arrival of every landed record, and ``counts`` the changes.
A batch that runs again reads only the entries before its own and replaces its own,
so no change is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.clean import clean_silver
from strata.plans.gold import GROUP, title_groups, titles_by_month
from strata.sources.tables import overwrite_table
from strata.streaming import arrivals

VALUES = [*GROUP, "release_year"]
#: Entry of the titles that were there before anything landed.
BEFORE_ALL = -1
#: Parts that the stored records of one title are spread over when they are looked up.
PARTS = 16


def _landed_records(batch: DataFrame, record: list[str]) -> DataFrame:
    """One row per landed record: id, digest, and its first arrival with the values that decide its group."""
    needed = batch.select("id", "arrival_id", "arrived_at", "date_added", "type", "rating", "release_year",
                          arrivals.record_digest(record).alias("record"))
    own = ("arrival_id", "arrived_at", "record")
    groups = title_groups(clean_silver(needed, keep=own), "id", *own)
    return _first_arrivals(groups.select("id", "record", F.struct("arrival_id", "arrived_at", F.struct(*VALUES).alias("values")).alias("first")))


def _first_arrivals(records: DataFrame) -> DataFrame:
    return records.groupBy("id", "record").agg(F.min("first").alias("first"))


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*VALUES).agg(F.sum("n").alias("n")).where("n != 0")


def _of_titles(records: DataFrame, titles: DataFrame) -> DataFrame:
    """The rows of ``records`` whose id is in ``titles``; those of a title with very many records go to several tasks."""
    part = F.pmod(F.xxhash64("record"), F.lit(PARTS))
    wanted = titles.select("id").distinct().withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return records.withColumn("part", part).join(wanted, ["id", "part"], "left_semi").drop("part")


def group_changes(known: DataFrame, landed: DataFrame) -> DataFrame:
    """Titles that ``landed`` records add to (n > 0) or take from (n < 0) each group and release year.

    A title's record in force is the one that arrived last, by its first arrival.  Its
    row from before anything landed has no arrival and gives way to every landed record.
    """
    def newest(first: str) -> Column:
        return F.max(F.when(F.col(first).isNotNull(), F.struct(f"{first}.arrived_at", f"{first}.arrival_id", f"{first}.values")))

    earlier = _of_titles(known, landed).select("id", "record", F.col("first").alias("old"), F.col("first").alias("new"))
    both = earlier.unionByName(landed.select("id", "record", F.lit(None).cast(landed.schema["first"].dataType).alias("old"), F.col("first").alias("new")))
    records = both.groupBy("id", "record").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    titles = records.groupBy("id").agg(newest("old").alias("old"), newest("new").alias("new"))
    moved = titles.where(~F.col("old.values").eqNullSafe(F.col("new.values")))
    steps = F.array(F.struct(F.col("old.values").alias("v"), F.lit(-1).alias("n")), F.struct(F.col("new.values").alias("v"), F.lit(1).alias("n")))
    return _summed(moved.select(F.inline(steps)).where("v is not null").select("v.*", "n"))


def _has_landed(spark: SparkSession, records: str) -> bool:
    try:
        return not spark.read.parquet(f"{records}/log").where(F.col(arrivals.EPOCH_COLUMN) > BEFORE_ALL).isEmpty()
    except AnalysisException:
        return False


def keep_titles_by_month(stream: DataFrame, titles: DataFrame, record: list[str], table: str, path: str, checkpoint: str,
                         compact_every: int | None = None) -> DataFrame:
    """Bring layer table ``table`` (titles by month) up to date with each batch that has landed; returns the table.

    ``titles`` are the silver rows, one per id, that hold where nothing has landed.  They
    are read when the first records land, and later runs in the same folders go on from
    there.  Of rows equal in the columns ``record`` the one with the least arrival_id counts.
    """
    spark = stream.sparkSession
    records, counts = f"{path}/records", f"{path}/counts"

    def publish(session: SparkSession, upto: int) -> None:
        overwrite_table(titles_by_month(_summed(arrivals.summary_rows(session, counts, upto))), table)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        arrivals.write_summary(_landed_records(batch, record), records, epoch_id, _first_arrivals, compact_every)
        # Read back, so that the batch is cleaned once.
        landed = session.read.parquet(f"{records}/log/{arrivals.EPOCH_COLUMN}={epoch_id}")
        newest = landed.agg(F.max(arrivals.ATTEMPT_COLUMN)).first()[0]
        landed = landed.where(F.col(arrivals.ATTEMPT_COLUMN) == newest).drop(arrivals.ATTEMPT_COLUMN)
        changes = group_changes(arrivals.summary_rows(session, records, epoch_id - 1), landed)
        arrivals.write_summary(changes, counts, epoch_id, _summed, compact_every)
        publish(session, epoch_id)

    if not _has_landed(spark, records):
        # Until a batch has landed, a stop may have left the first entries unfinished; they are replaced.
        none = F.struct(F.lit(None).cast("long").alias("arrival_id"), F.lit(None).cast("timestamp").alias("arrived_at"), F.struct(*VALUES).alias("values"))
        held = title_groups(titles, "id").select("id", F.lit(None).cast("binary").alias("record"), none.alias("first"))
        arrivals.write_attempt(held, f"{records}/log/{arrivals.EPOCH_COLUMN}={BEFORE_ALL}")
        first = arrivals.summary_rows(spark, records, BEFORE_ALL).select("first.values.*", F.lit(1).alias("n"))
        arrivals.write_attempt(_summed(first), f"{counts}/log/{arrivals.EPOCH_COLUMN}={BEFORE_ALL}")
        publish(spark, BEFORE_ALL)
    arrivals.run_batches(stream, checkpoint, apply)
    return spark.read.table(table)
