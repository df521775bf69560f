"""Jobs that compare lines, services and device sightings by date.

Sightings are reduced to one row per device key and day before any join.  A key then
has as many rows as the calendar has days, however many lines or repeated rows share it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.config import FAMILIES, Family, RunWindow
from lineledger.functions import compact_date, compact_day_range, month_of, try_compact_date, upper_key
from lineledger.plans.snapshot import billed_daily, latest_per_month
from lineledger.sources import Sources


def family_of(brand: Column) -> Column:
    """Name of the family that lists the brand, else NULL."""
    names = [F.when(brand.isin(*f.brands), F.lit(f.name)) for f in FAMILIES.values()]
    return F.coalesce(*names)


def base_services_reconciliation(base: DataFrame, services: DataFrame, window: RunWindow) -> DataFrame:
    """Lines per family, brand and month in the customer base, in the fixed services, or in one of them only.

    A line is brand, customer and service id, all set.  Lines known to the services alone are split
    into those with some base row in the month that does not qualify, and those without any.  A base
    row whose day is no calendar date belongs to no month.  Both tables are stacked and
    meet in one aggregate, so repeated rows are collapsed before the shuffle.
    """
    line = ["brand_ds", "customer_id", "service_id"]
    in_base = base.where(compact_day_range("fecha_datos", window.start, window.run_date)).select(
        *line, month_of(try_compact_date("fecha_datos")).alias("MES"), F.coalesce(billed_daily(), F.lit(False)).alias("base"), F.lit(False).alias("served")
    )
    fixed = (F.col("service_type") == "FIX") & (F.col("kpi") == "eop")
    months = F.col("period").between(F.lit(window.start), F.lit(window.current_month)) & (F.col("period") == month_of("period"))
    served = services.where(fixed & months).select(*line, F.col("period").alias("MES"), F.lit(False).alias("base"), F.lit(True).alias("served"))
    lines = (
        in_base.unionByName(served)
        .withColumn("FAMILY", family_of(F.col("brand_ds")))
        .dropna(subset=["FAMILY", "MES", *line])
        .groupBy("FAMILY", *line, "MES")
        # Every base row has served = false, so any of them marks the line as known to the base.
        .agg(F.bool_or("base").alias("base"), F.bool_or("served").alias("served"), F.bool_or(~F.col("served")).alias("known"))
    )
    return (
        lines.where("base OR served")
        .groupBy("FAMILY", F.col("brand_ds").alias("BRAND_DS"), "MES")
        .agg(
            F.count_if(F.expr("base AND served")).alias("IN_BOTH"),
            F.count_if(F.expr("base AND NOT served")).alias("ONLY_BASE"),
            F.count_if(F.expr("NOT base AND known")).alias("NOT_QUALIFYING"),
            F.count_if(F.expr("NOT base AND NOT known")).alias("ABSENT"),
        )
    )


def router_days(family: Family, sources: Sources, start: dt.date) -> DataFrame:
    """(code, access, day, model): router days since ``start``, with the smallest model of each.

    Codes are upper-cased.  ``access`` is the access id where the family matches on it, else empty.
    """
    rows = sources.table(family.router_table).where(F.col("data_day_dt") >= F.lit(start))
    if family.active_routers_only:
        rows = rows.where("active_router_lg")
    access = upper_key("IUA") if family.match_access_id else F.lit("")
    model = F.col("router_model_id") if family.name == "GMM" else F.col("conexion_data.model")
    keys = rows.select(upper_key("provcode_id").alias("code"), access.alias("access"), F.col("data_day_dt").alias("day"), model.alias("model"))
    return keys.dropna(subset=["code", "access"]).groupBy("code", "access", "day").agg(F.min("model").alias("model"))


def decoder_days(family: Family, sources: Sources, start: dt.date) -> DataFrame:
    """(customer_id, brand_ds, day, model): decoder days since ``start``, with the smallest model of each."""
    model = F.col("device_data.modelName") if family.name == "GMM" else F.col("deco_model")
    rows = sources.table(family.tv_table).where(F.col("data_day_dt") >= F.lit(start))
    return rows.groupBy("customer_id", "brand_ds", F.col("data_day_dt").alias("day")).agg(F.min(model).alias("model"))


def service_codes(family: Family, services: DataFrame) -> tuple[Column, Column]:
    """The upper-cased provisioning code of a service, and its access id where the family matches on it."""
    return upper_key("fix_access.provisioning_code"), upper_key("fix_access.iua") if family.match_access_id else F.lit("")


def last_seen(asked: DataFrame, days: DataFrame, keys: Sequence[str], on: str) -> DataFrame:
    """For each distinct (keys, ``on``) of ``asked``: ``seen``, the last (day, model) of ``days`` up to that date.

    Days without a model do not count.  Absent where there is none.
    """
    asks = asked.select(*keys, F.col(on).alias("day")).dropna().distinct().withColumn("seen", F.lit(None).cast("struct<day:date,model:string>"))
    sightings = days.where("model IS NOT NULL").select(*keys, "day", F.struct("day", "model").alias("seen"))
    # The range takes in all rows of the same day, so a sighting on the date itself counts.
    so_far = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = asks.withColumn("asks", F.lit(True)).unionByName(sightings.withColumn("asks", F.lit(False)))
    found = stacked.withColumn("seen", F.max("seen").over(so_far)).where("asks AND seen IS NOT NULL")
    return found.select(*keys, F.col("day").alias(on), "seen")


def device_history_as_of(family: Family, sources: Sources, window: RunWindow) -> DataFrame:
    """Each line and month with the router and decoder last seen up to the line's snapshot day.

    Snapshots attach any device of the window to any month; here later sightings never reach an
    earlier month.  Routers are found through the month's own services.  Ties on a day take the smallest model.
    """
    latest = latest_per_month(family, sources.table("customer_base"), window).where("PK IS NOT NULL")
    match = ["customer_id", "phone_nm", "brand_ds"] + (["service_id"] if family.join_on_service else [])
    lines = latest.select("PK", "MES", compact_date("fecha_datos").alias("SNAPSHOT_DT"), *match)
    code, access = service_codes(family, sources.table("services"))
    served = sources.table("services").where(
        (F.col("service_type") == "FIX") & (F.col("kpi") == "eop") & F.col("period").between(F.lit(window.start), F.lit(window.run_date))
    )
    codes = served.select(F.col("period").alias("MES"), *match, code.alias("code"), access.alias("access")).dropna().distinct()
    # Read three times below, and cheap to store: one narrow row per line, month and code.
    coded = lines.join(codes, ["MES", *match], "left").select("PK", "MES", "SNAPSHOT_DT", "customer_id", "brand_ds", "code", "access").checkpoint()
    by_code, by_owner = ["code", "access"], ["customer_id", "brand_ds"]
    routers = last_seen(coded, router_days(family, sources, window.start), by_code, "SNAPSHOT_DT").withColumnRenamed("seen", "router")
    decoders = last_seen(coded, decoder_days(family, sources, window.start), by_owner, "SNAPSHOT_DT").withColumnRenamed("seen", "decoder")
    # Newest day first, then the smallest model: the smallest (days before the snapshot, model).
    age = F.datediff("SNAPSHOT_DT", "router.day")
    best = F.min(F.when(F.col("router").isNotNull(), F.struct(age.alias("age"), F.col("router.model").alias("model"), F.col("router.day").alias("day"))))
    found = coded.join(routers, [*by_code, "SNAPSHOT_DT"], "left").groupBy("PK", "MES", "SNAPSHOT_DT", *by_owner).agg(best.alias("router"))
    return found.join(decoders, [*by_owner, "SNAPSHOT_DT"], "left").select(
        "PK",
        "MES",
        "SNAPSHOT_DT",
        F.col("router.model").alias("ROUTER_MODEL_ID"),
        F.col("router.day").alias("ROUTER_SEEN_DT"),
        F.col("decoder.model").alias("DECO_MODEL"),
        F.col("decoder.day").alias("DECO_SEEN_DT"),
    )


def routers_to_recover(family: Family, sources: Sources, start: dt.date) -> DataFrame:
    """Routers of ended fixed services that were still seen in months after the service's last one.

    A router whose code serves any fixed service again after that month is in use and left out.
    """
    services = sources.table("services")
    code, access = service_codes(family, services)
    fixed = services.where("service_type = 'FIX'").select("kpi", "period", "brand_ds", "customer_id", "service_id", code.alias("code"), access.alias("access"))
    ended = (
        fixed.where((F.col("kpi") == "churn") & (F.col("period") >= F.lit(start)) & F.col("brand_ds").isin(*family.brands))
        .dropna(subset=["code", "access"])
        .groupBy("brand_ds", "customer_id", "service_id", "code", "access")
        .agg(F.max("period").alias("churn"))
    )
    seen = router_days(family, sources, start).groupBy("code", "access").agg(F.collect_set("day").alias("days"))
    routers = (
        ended.join(seen, ["code", "access"])
        .groupBy("brand_ds", "customer_id", "service_id", "code")
        .agg(F.max("churn").alias("churn"), F.array_distinct(F.flatten(F.collect_set("days"))).alias("days"))
        .withColumn("days", F.filter("days", lambda day: month_of(day) > F.col("churn")))
        .where(F.size("days") > 0)
    )
    used = fixed.where("kpi = 'eop' AND code IS NOT NULL").groupBy("code").agg(F.max("period").alias("used"))
    free = F.col("used").isNull() | (F.col("used") <= F.col("churn"))
    return routers.join(used, "code", "left").where(free).select(
        F.col("brand_ds").alias("BRAND_DS"),
        F.col("customer_id").alias("CUSTOMER_ID"),
        F.col("service_id").alias("SERVICE_ID"),
        F.col("code").alias("PROVCODE_ID"),
        F.col("churn").alias("CHURN_MES"),
        F.array_max("days").alias("LAST_SEEN_DT"),
        F.size("days").cast("long").alias("DAYS_SEEN"),
    )
