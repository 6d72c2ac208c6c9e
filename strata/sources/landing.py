"""The raw landing area: delivered batches copied as Parquet, one folder for each copy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.plans.layout import create_layer, table_name
from strata.sources.tables import overwrite_table


def land_parquet(df: DataFrame, project: str, batch: str) -> DataFrame:
    """Copy a delivered batch into the raw layer of ``project``, and read the copy back.

    The rows go to a new folder under ``layer_data/<project>__raw/<batch>``, and the
    layer's table ``batch`` then reads that folder alone: a second copy replaces the
    first, whose files stay for readers still at work.  Values, types and repeated
    rows are kept.
    """
    create_layer(df.sparkSession, project, "raw")
    return overwrite_table(df, table_name(project, "raw", batch))
