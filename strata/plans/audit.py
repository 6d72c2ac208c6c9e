"""What each delivery brought into the layers, measured while it is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import MISSING_SENTINEL, NO_DATE_SENTINEL, col_of
from strata.plans.bronze import load_bronze
from strata.plans.silver import DATE_COLUMNS, build_silver

REPORT_SCHEMA = "delivery string, column_name string, rows long, nulls long, sentinels long"


class LoadAudit:
    """Counts the rows, nulls and sentinels of batches on their way into bronze and silver.

    The counts are taken by the tasks that write, so no row is read again.  Spark adds
    those of a retried task once.
    """

    def __init__(self, date_columns: tuple[str, ...] = DATE_COLUMNS):
        self.date_columns = date_columns
        self.columns: dict[str, list[str]] = {}
        self.nulls: dict[str, Observation] = {}
        self.sentinels: dict[str, Observation] = {}

    def bronze(self, batch_id: str, rows: DataFrame) -> DataFrame:
        self.columns[batch_id], self.nulls[batch_id] = rows.columns, Observation()
        nulls = [F.count_if(col_of(c).isNull()).alias(f"c{i}") for i, c in enumerate(rows.columns)]
        return rows.observe(self.nulls[batch_id], F.count(F.lit(1)).alias("rows"), *nulls)

    def silver(self, batch_id: str, rows: DataFrame) -> DataFrame:
        def sentinel(c: str) -> str:
            return NO_DATE_SENTINEL if c in self.date_columns else MISSING_SENTINEL

        self.sentinels[batch_id] = Observation()
        found = [F.count_if(col_of(c) == sentinel(c)).alias(f"c{i}") for i, c in enumerate(self.columns[batch_id])]
        return rows.observe(self.sentinels[batch_id], *found)

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per delivery and column."""
        rows = []
        for batch_id, columns in self.columns.items():
            nulls, sentinels = self.nulls[batch_id].get, self.sentinels[batch_id].get
            # A batch id is the delivery's name and a checksum of its path.
            delivery = batch_id.rsplit("-", 1)[0]
            rows += [(delivery, c, nulls.get("rows", 0), nulls.get(f"c{i}", 0), sentinels.get(f"c{i}", 0)) for i, c in enumerate(columns)]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


def audited_refresh(spark: SparkSession, batch_paths: list[str], bronze_table: str, silver_table: str, *,
                    format: str = "parquet") -> DataFrame:
    """:func:`strata.plans.silver.bronze_to_silver`, returning what each delivery brought instead of the rows."""
    audit = LoadAudit()
    load_bronze(spark, batch_paths, bronze_table, watch=audit.bronze, format=format)
    build_silver(spark, bronze_table, silver_table, watch=audit.silver, format=format)
    return audit.report(spark)
