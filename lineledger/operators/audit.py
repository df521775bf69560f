"""Load audit: how many rows a merge slice carries, with the run window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_audit(slice_df: DataFrame, family: str, start: dt.date, end: dt.date) -> DataFrame:
    """One row: FAMILY, REGISTROS_INSERTADOS (rows in the slice), PERIODO_INICIO/FIN."""
    return slice_df.agg(F.count(F.lit(1)).alias("REGISTROS_INSERTADOS")).select(
        F.lit(family).alias("FAMILY"),
        F.col("REGISTROS_INSERTADOS"),
        F.lit(start).cast("date").alias("PERIODO_INICIO"),
        F.lit(end).cast("date").alias("PERIODO_FIN"),
    )


def audit_row(spark: SparkSession, rows: int, family: str, start: dt.date, end: dt.date) -> DataFrame:
    """The same row for a slice whose rows were counted while it was written."""
    schema = "FAMILY string, REGISTROS_INSERTADOS bigint, PERIODO_INICIO date, PERIODO_FIN date"
    return spark.createDataFrame([(family, rows, start, end)], schema)
