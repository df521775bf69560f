"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineledger.sources import workspace_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the cluster's checkpoint folder and read again.

    Later steps start from the files, which survive the loss of an executor.  The
    folder's retention policy clears them.
    """
    folder = f"{workspace_root(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
