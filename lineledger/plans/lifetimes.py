"""What changes over months: line histories as periods, router swaps, and how long devices stay in use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineledger.functions import month_of, upper_key


def line_history_periods(history: DataFrame) -> DataFrame:
    """One row per line and period in which no column changed, for rows of FAMILY and the history columns.

    Snapshot day, load time and month may differ within a period.  A missing month ends it.  NULLs are equal, and rows with a NULL key are left out.
    """
    values = [c for c in history.columns if c not in ("FAMILY", "PK", "MES", "fecha_datos", "load_ts")]
    months = Window.partitionBy("FAMILY", "PK").orderBy("MES")
    rows = history.where(F.col("PK").isNotNull()).select("FAMILY", "PK", "MES", F.struct(*values).alias("held"))
    goes_on = (F.lag("MES").over(months) == F.add_months("MES", -1)) & F.lag("held").over(months).eqNullSafe(F.col("held"))
    starts = rows.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    periods = starts.withColumn("period", F.sum("starts").over(months)).groupBy("FAMILY", "PK", "period")
    found = periods.agg(F.min("MES").alias("FROM_MES"), F.max("MES").alias("TO_MES"), F.count("*").alias("MONTHS"), F.any_value("held").alias("held"))
    return found.select("FAMILY", "PK", "FROM_MES", "TO_MES", "MONTHS", "held.*")


def device_swap_audit(readings: DataFrame, orders: DataFrame) -> DataFrame:
    """Services whose router has another provisioning code than when it was last read in an earlier month.

    A month's code is the one of its latest day, or the smallest of several.  ``DOCUMENTED`` tells whether a work order put that
    router in between the first day of the earlier month and the last day of the later one.
    """
    day = F.unix_date("data_day_dt")
    codes = readings.dropna(subset=["data_day_dt", "service_id", "provcode_id"]).groupBy(F.col("service_id").alias("SERVICE_ID"), month_of("data_day_dt").alias("MES"))
    monthly = codes.agg(F.min(F.struct((-day).alias("age"), upper_key("provcode_id").alias("code"))).alias("latest")).select("SERVICE_ID", "MES", F.col("latest.code").alias("PROVCODE_ID"))
    earlier = Window.partitionBy("SERVICE_ID").orderBy("MES")
    swaps = monthly.select(
        "SERVICE_ID", F.lag("MES").over(earlier).alias("PREV_MES"), "MES", F.lag("PROVCODE_ID").over(earlier).alias("PREV_PROVCODE_ID"), "PROVCODE_ID"
    ).where("PREV_PROVCODE_ID != PROVCODE_ID")
    done = orders.where(F.col("closed_dt").isNotNull()).select(F.col("service_id").alias("of"), upper_key("provcode_id").alias("put_in"), "closed_dt").distinct()
    fits = (F.col("SERVICE_ID") == F.col("of")) & (F.col("PROVCODE_ID") == F.col("put_in")) & F.col("closed_dt").between(F.col("PREV_MES"), F.last_day("MES"))
    return swaps.join(done, fits, "left").groupBy(*swaps.columns).agg((F.count("closed_dt") > 0).alias("DOCUMENTED"))


def device_sightings(router_gmm: DataFrame, router_krtv: DataFrame, tv_gmm: DataFrame, tv_krtv: DataFrame) -> DataFrame:
    """(FAMILY, DEVICE_TYPE, MODEL, device, day) of all telemetry; ``device`` tells devices of one model apart."""
    router = F.struct(upper_key("provcode_id").alias("a"), F.lit("").alias("b"))
    decoder = F.struct(F.col("customer_id").alias("a"), upper_key("brand_ds").alias("b"))
    tables = [
        (router_gmm.where("active_router_lg"), "GMM", "CPE", "router_model_id", router),
        (router_krtv, "KRTV", "CPE", "conexion_data.model", router),
        (tv_gmm, "GMM", "STB", "device_data.modelName", decoder),
        (tv_krtv, "KRTV", "STB", "deco_model", decoder),
    ]
    rows = None
    for table, family, kind, model, device in tables:
        one = table.select(F.lit(family).alias("FAMILY"), F.lit(kind).alias("DEVICE_TYPE"), F.col(model).alias("MODEL"), device.alias("device"), F.col("data_day_dt").alias("day"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def device_survival(sightings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Kaplan-Meier estimate per FAMILY, DEVICE_TYPE and MODEL: the share of devices still in use after each number of months.

    A device lives from the first to the last month in which it was seen, gaps included.  It is lost if that is before the month
    of ``end``; the others are still in use and only count as long as they were watched.
    """
    model = ["FAMILY", "DEVICE_TYPE", "MODEL"]
    kept = sightings.where(F.col("day").between(F.lit(start), F.lit(end)) & F.col("MODEL").isNotNull() & F.col("device.a").isNotNull() & F.col("device.b").isNotNull())
    lives = kept.groupBy(*model, "device").agg(month_of(F.min("day")).alias("first"), month_of(F.max("day")).alias("last"))
    life = (F.months_between("last", "first") + 1).cast("long").alias("AGE")
    lost = F.col("last") < month_of(F.lit(end))
    ended = lives.select(*model, life, lost.alias("lost")).groupBy(*model, "AGE").agg(F.count("*").alias("ends"), F.count_if("lost").alias("LOST"))
    ages = ended.groupBy(*model).agg(F.max("AGE").alias("longest")).select(*model, F.explode(F.sequence(F.lit(1).cast("long"), F.col("longest"))).alias("AGE"))
    every = ages.join(ended, [*model, "AGE"], "left").fillna(0, ["ends", "LOST"])
    upward = Window.partitionBy(*model).orderBy("AGE")
    at_risk = F.sum("ends").over(upward.rowsBetween(0, Window.unboundedFollowing))
    stay = F.product(1 - F.col("LOST") / F.col("AT_RISK")).over(upward.rowsBetween(Window.unboundedPreceding, 0))
    return every.withColumn("AT_RISK", at_risk).select(*model, "AGE", "AT_RISK", "LOST", stay.alias("SURVIVAL"))
