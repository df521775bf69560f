"""Source checks that a run depends on.

The refresh parses every snapshot day strictly and casts matched identifiers
strictly, so a single bad value stops it.  ``source_checks`` counts those
values up front; ``require_clean_sources`` turns a non-zero count into an
error before any table is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.functions import integer_text, try_compact_date


class SourceValidationError(ValueError):
    """A source holds values the refresh cannot process."""


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def source_checks(base: DataFrame, services: DataFrame, start: dt.date) -> DataFrame:
    """Four rows (SOURCE, CHECK_NAME, BAD_ROWS), zero counts included."""
    day = F.col("fecha_datos")
    b = base.agg(
        _count_if(day.isNull()).alias("fecha_datos_null"),
        _count_if(day.isNotNull() & try_compact_date(day).isNull()).alias("fecha_datos_invalid"),
    )
    fixed = services.where(
        (F.col("service_type") == F.lit("FIX"))
        & (F.col("kpi") == F.lit("eop"))
        & (F.col("period") >= F.lit(start))
    )
    s = fixed.agg(
        _count_if(F.col("service_id").isNotNull() & ~integer_text("service_id")).alias("service_id_not_integer"),
        _count_if(F.col("account_id").isNotNull() & ~integer_text("account_id")).alias("account_id_not_integer"),
    )
    rows_b = b.select(
        F.explode(
            F.array(
                F.struct(F.lit("fecha_datos_null").alias("CHECK_NAME"), F.col("fecha_datos_null").alias("BAD_ROWS")),
                F.struct(F.lit("fecha_datos_invalid").alias("CHECK_NAME"), F.col("fecha_datos_invalid").alias("BAD_ROWS")),
            )
        ).alias("c")
    ).select(F.lit("customer_base").alias("SOURCE"), "c.CHECK_NAME", "c.BAD_ROWS")
    rows_s = s.select(
        F.explode(
            F.array(
                F.struct(F.lit("service_id_not_integer").alias("CHECK_NAME"), F.col("service_id_not_integer").alias("BAD_ROWS")),
                F.struct(F.lit("account_id_not_integer").alias("CHECK_NAME"), F.col("account_id_not_integer").alias("BAD_ROWS")),
            )
        ).alias("c")
    ).select(F.lit("services").alias("SOURCE"), "c.CHECK_NAME", "c.BAD_ROWS")
    return rows_b.unionByName(rows_s)


# Checks that stop a run; a NULL day only drops the row, it does not fail it.
BLOCKING_CHECKS = ("fecha_datos_invalid", "service_id_not_integer", "account_id_not_integer")


def require_clean_sources(spark: SparkSession, checks: DataFrame) -> DataFrame:
    """Raise if a blocking check counted a bad value; else return the counts.

    The four counts are collected (four rows), so the returned frame does not
    scan the sources again.
    """
    rows = checks.collect()
    bad = [r for r in rows if r.CHECK_NAME in BLOCKING_CHECKS and r.BAD_ROWS > 0]
    if bad:
        detail = ", ".join(f"{r.SOURCE}.{r.CHECK_NAME}={r.BAD_ROWS}" for r in bad)
        raise SourceValidationError(f"sources would fail the refresh: {detail}")
    return spark.createDataFrame(rows, checks.schema)
