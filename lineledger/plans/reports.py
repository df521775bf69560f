"""Reports over the snapshots, the staging tables and the raw sources.

Each function takes DataFrames and returns one; none collects rows to the
driver.  Aggregations run with map-side partial aggregation, so hot keys are
combined before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineledger.config import GMM_BRANDS, KRTV_BRANDS
from lineledger.functions import month_of, try_compact_date, upper_key
from lineledger.operators import stack_by_name
from lineledger.operators.relational import orderable


def labelled(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stack per-family frames with a FAMILY column in front."""
    return stack_by_name([df.select(F.lit(name).alias("FAMILY"), *df.columns) for name, df in frames])


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# -- over the snapshots ------------------------------------------------------


def device_coverage_monthly(snapshots: DataFrame) -> DataFrame:
    """Per FAMILY, brand and month: lines with a router, a decoder, both or neither."""
    cpe = F.col("DEVICE_TYPE") == F.lit("CPE")
    stb = F.col("DEVICE_TYPE2") == F.lit("STB")
    return snapshots.groupBy("FAMILY", F.col("brand_ds").alias("BRAND_DS"), "MES").agg(
        F.count(F.lit(1)).alias("LINES"),
        _count_if(cpe).alias("WITH_CPE"),
        _count_if(stb).alias("WITH_STB"),
        _count_if(cpe & stb).alias("WITH_BOTH"),
        _count_if(~F.coalesce(cpe, F.lit(False)) & ~F.coalesce(stb, F.lit(False))).alias("WITH_NONE"),
    )


def lines_without_devices(snapshots: DataFrame, month: dt.date) -> DataFrame:
    """Lines of ``month`` with neither a router model nor a decoder."""
    return snapshots.where(
        (F.col("MES") == F.lit(month)) & F.col("DEVICE_TYPE").isNull() & F.col("DEVICE_TYPE2").isNull()
    ).select("FAMILY", "PK", "brand_ds", "customer_id", "service_id", "phone_nm", "fecha_datos")


def line_month_movements(snapshots: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per FAMILY, brand and month: NEW, LOST and KEPT lines against the month before."""
    present = snapshots.where(F.col("PK").isNotNull()).select(
        "FAMILY", F.col("brand_ds").alias("BRAND_DS"), "PK", "MES"
    ).distinct()
    before = present.select(
        "FAMILY", "BRAND_DS", "PK", F.add_months("MES", 1).alias("MES"), F.lit(True).alias("was")
    )
    now = present.withColumn("is", F.lit(True))
    both = now.join(before, ["FAMILY", "BRAND_DS", "PK", "MES"], "full_outer").where(
        F.col("MES").between(F.lit(first), F.lit(last))
    )
    return both.groupBy("FAMILY", "BRAND_DS", "MES").agg(
        _count_if(F.col("is").isNotNull() & F.col("was").isNull()).alias("NEW"),
        _count_if(F.col("is").isNull() & F.col("was").isNotNull()).alias("LOST"),
        _count_if(F.col("is").isNotNull() & F.col("was").isNotNull()).alias("KEPT"),
    )


def line_tenure(snapshots: DataFrame) -> DataFrame:
    """Per FAMILY and line: first and last month and the months present."""
    return (
        snapshots.where(F.col("PK").isNotNull())
        .groupBy("FAMILY", "PK")
        .agg(
            F.min("MES").alias("FIRST_MES"),
            F.max("MES").alias("LAST_MES"),
            F.countDistinct("MES").alias("MONTHS"),
        )
    )


def top_router_models(snapshots: DataFrame, top: int = 3) -> DataFrame:
    """Per FAMILY, brand and month, the ``top`` router models attached to most lines."""
    counts = (
        snapshots.where(F.col("ROUTER_MODEL_ID").isNotNull())
        .groupBy("FAMILY", F.col("brand_ds").alias("BRAND_DS"), "MES", "ROUTER_MODEL_ID")
        .agg(F.count(F.lit(1)).alias("LINES"))
    )
    w = Window.partitionBy("FAMILY", "BRAND_DS", "MES").orderBy(
        F.col("LINES").desc(), F.col("ROUTER_MODEL_ID").asc()
    )
    return (
        counts.withColumn("RANK", F.row_number().over(w))
        .where(F.col("RANK") <= top)
        .select("FAMILY", "BRAND_DS", "MES", "RANK", "ROUTER_MODEL_ID", "LINES")
    )


def footprint_owner_mix(snapshots: DataFrame) -> DataFrame:
    """Lines per month and footprint owner across families (NULL is one group)."""
    return snapshots.groupBy("MES", "FOOTPRINT_OWNER").agg(F.count(F.lit(1)).alias("LINES"))


def lines_lost_router(snapshot: DataFrame, router_raw: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines whose matched active router was seen one month and not the next.

    A line has a router in a month when an active sighting that month carries
    its provisioning code, compared case-insensitively.
    """
    lines = snapshot.where(F.col("PK").isNotNull() & F.col("PROVISIONING_CODE").isNotNull()).select(
        "PK", "MES", "PROVISIONING_CODE", upper_key("PROVISIONING_CODE").alias("code")
    )
    seen = (
        router_raw.where((F.col("active_router_lg") == F.lit(True)) & F.col("provcode_id").isNotNull())
        .select(upper_key("provcode_id").alias("code"), month_of("data_day_dt").alias("MES"))
        .distinct()
        .withColumn("has_router", F.lit(True))
    )
    # A snapshot has one row per line and month, so the row before is the month before, if the line was there.
    before = F.lag(F.struct("MES", "has_router")).over(Window.partitionBy("PK").orderBy("MES"))
    flagged = lines.join(seen, ["code", "MES"], "left").withColumn("before", before)
    had_router = F.col("before.has_router") & (F.col("before.MES") == F.add_months("MES", -1))
    lost = had_router & F.col("has_router").isNull() & F.col("MES").between(F.lit(first), F.lit(last))
    return flagged.where(lost).select("PK", "MES", "PROVISIONING_CODE")


def lines_lost_decoder(
    snapshot: DataFrame, tv_raw: DataFrame, model_col: str, first: dt.date, last: dt.date, until: dt.date
) -> DataFrame:
    """Customers whose decoder was seen one month and not the next while keeping a line."""
    lines = (
        snapshot.where(F.col("customer_id").isNotNull() & F.col("brand_ds").isNotNull())
        .select(F.col("customer_id").alias("CUSTOMER_ID"), F.col("brand_ds").alias("BRAND_DS"), "MES")
        .distinct()
    )
    decs = (
        tv_raw.where(
            F.col("customer_id").isNotNull()
            & F.col("brand_ds").isNotNull()
            & F.col(model_col).isNotNull()
            & (F.col("data_day_dt") <= F.lit(until))
        )
        .select(
            F.col("customer_id").alias("CUSTOMER_ID"),
            F.col("brand_ds").alias("BRAND_DS"),
            month_of("data_day_dt").alias("MES"),
        )
        .distinct()
        .withColumn("dec", F.lit(True))
    )
    flagged = lines.join(decs, ["CUSTOMER_ID", "BRAND_DS", "MES"], "left")
    prev = flagged.select(
        "CUSTOMER_ID", "BRAND_DS", F.add_months("MES", 1).alias("MES"), F.col("dec").alias("had_dec")
    )
    return (
        flagged.join(prev, ["CUSTOMER_ID", "BRAND_DS", "MES"], "inner")
        .where(
            F.col("had_dec").isNotNull()
            & F.col("dec").isNull()
            & F.col("MES").between(F.lit(first), F.lit(last))
        )
        .select("CUSTOMER_ID", "BRAND_DS", "MES")
    )


# -- over staging tables -----------------------------------------------------


def services_without_router(service_router_tables: DataFrame) -> DataFrame:
    """Distinct services (per FAMILY) that matched no router."""
    return (
        service_router_tables.where(F.col("PROVCODE_ID_ROUTER").isNull())
        .select("FAMILY", "BRAND_DS", "CUSTOMER_ID", "SERVICE_ID_SEMANTIC", "PROVISIONING_CODE")
        .distinct()
    )


def orphan_routers(routers_table: DataFrame, services: DataFrame) -> DataFrame:
    """Router codes that match no service code, ignoring case, with months seen."""
    codes = (
        services.select(upper_key("fix_access.provisioning_code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    r = routers_table.where(F.col("PROVCODE_ID").isNotNull()).withColumn("code", upper_key("PROVCODE_ID"))
    return (
        r.join(codes, "code", "left_anti")
        .groupBy("PROVCODE_ID")
        .agg(F.countDistinct("MES").alias("MONTHS"))
    )


def customers_multi_decoder(decoder_tables: DataFrame) -> DataFrame:
    """Customers with two or more distinct decoder models."""
    return (
        decoder_tables.groupBy("FAMILY", "customer_id", "brand_ds")
        .agg(F.countDistinct("DECO_MODEL").alias("MODELS"))
        .where(F.col("MODELS") >= 2)
    )


def decoder_without_base(decoder_table: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Decoder owners with no qualifying line of the same customer and brand."""
    owners = decoder_table.select("customer_id", "brand_ds").distinct()
    # Reduced to distinct owners first: a customer holding a large share of
    # base rows becomes one row before the anti-join shuffle.
    q = qualifying.select("customer_id", "brand_ds").distinct().alias("q")
    o = owners.alias("o")
    cond = (F.col("o.customer_id") == F.col("q.customer_id")) & (F.col("o.brand_ds") == F.col("q.brand_ds"))
    return o.join(q, cond, "left_anti").select("customer_id", "brand_ds")


# -- over the base -----------------------------------------------------------


def tariff_changes(qualifying: DataFrame) -> DataFrame:
    """Lines with two or more distinct tariff texts within a month."""
    return (
        qualifying.where(F.col("PK").isNotNull())
        .groupBy("FAMILY", "PK", "MES")
        .agg(F.countDistinct("tariff_ds").alias("TARIFFS"))
        .where(F.col("TARIFFS") >= 2)
    )


def base_daily_counts(qualifying: DataFrame) -> DataFrame:
    """Qualifying rows and distinct lines per FAMILY, brand and day."""
    return qualifying.groupBy(
        "FAMILY", F.col("brand_ds").alias("BRAND_DS"), try_compact_date("fecha_datos").alias("DAY")
    ).agg(F.count(F.lit(1)).alias("ROWS"), F.countDistinct("PK").alias("LINES"))


def null_pk_lines(qualifying: DataFrame) -> DataFrame:
    """Qualifying rows whose line key is NULL, per FAMILY and month."""
    return (
        qualifying.where(F.col("PK").isNull())
        .groupBy("FAMILY", "MES")
        .agg(
            F.count(F.lit(1)).alias("NULL_PK_ROWS"),
            F.countDistinct(F.struct("customer_id", "service_id", "phone_nm")).alias("NULL_PK_DISTINCT"),
        )
    )


def pk_collisions(qualifying: DataFrame) -> DataFrame:
    """Line keys built from more than one (brand, customer, service, phone) tuple."""
    return (
        qualifying.where(F.col("PK").isNotNull())
        .groupBy("PK")
        .agg(F.countDistinct("brand_ds", "customer_id", "service_id", "phone_nm").alias("TUPLES"))
        .where(F.col("TUPLES") > 1)
    )


def late_base_rows(base: DataFrame) -> DataFrame:
    """Per month, rows loaded on or after the first instant of the next month."""
    day = try_compact_date("fecha_datos")
    valid = base.select(day.alias("d"), "load_ts").where(F.col("d").isNotNull())
    mes = month_of("d")
    closes = F.add_months(mes, 1).cast("timestamp_ntz")
    return valid.groupBy(mes.alias("MES")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        _count_if(F.col("load_ts") >= closes).alias("LATE_ROWS"),
    )


def brand_list_check(base: DataFrame, accepted: Sequence[str] = GMM_BRANDS + KRTV_BRANDS) -> DataFrame:
    """Brand values no family accepts, with their row counts (NULL is one value)."""
    b = F.col("brand_ds")
    return (
        base.where(b.isNull() | ~b.isin(*accepted))
        .groupBy(b.alias("BRAND_DS"))
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )


# -- over raw telemetry and services -----------------------------------------


def router_activity_monthly(router_raw: DataFrame, start: dt.date) -> DataFrame:
    """Per router code and month: distinct days seen and days seen active."""
    r = router_raw.where(F.col("data_day_dt") >= F.lit(start))
    return r.groupBy(F.col("provcode_id").alias("PROVCODE_ID"), month_of("data_day_dt").alias("MES")).agg(
        F.countDistinct("data_day_dt").alias("DAYS_SEEN"),
        F.countDistinct(F.when(F.col("active_router_lg") == F.lit(True), F.col("data_day_dt"))).alias(
            "ACTIVE_DAYS"
        ),
    )


def router_sightings(router_gmm: DataFrame, router_krtv: DataFrame) -> DataFrame:
    """Both families' router sightings in one shape: FAMILY, day, code, customer, model."""
    g = router_gmm.select(
        F.lit("GMM").alias("FAMILY"),
        "data_day_dt",
        "provcode_id",
        "customer_id",
        F.col("router_model_id").alias("model"),
    )
    k = router_krtv.select(
        F.lit("KRTV").alias("FAMILY"),
        "data_day_dt",
        "provcode_id",
        "customer_id",
        F.col("conexion_data.model").alias("model"),
    )
    return g.unionByName(k)


def router_first_last_seen(sightings: DataFrame) -> DataFrame:
    """Per FAMILY and code: first and last sighting and distinct owners."""
    return (
        sightings.where(F.col("provcode_id").isNotNull())
        .groupBy("FAMILY", F.col("provcode_id").alias("PROVCODE_ID"))
        .agg(
            F.min("data_day_dt").alias("FIRST_DT"),
            F.max("data_day_dt").alias("LAST_DT"),
            F.countDistinct("customer_id").alias("CUSTOMERS"),
        )
    )


def routers_multi_model(sightings: DataFrame, start: dt.date) -> DataFrame:
    """Codes reported with two or more models since ``start``."""
    return (
        sightings.where((F.col("data_day_dt") >= F.lit(start)) & F.col("provcode_id").isNotNull())
        .groupBy("FAMILY", F.col("provcode_id").alias("PROVCODE_ID"))
        .agg(
            F.countDistinct("model").alias("MODELS"),
            F.min("data_day_dt").alias("FIRST_DT"),
            F.max("data_day_dt").alias("LAST_DT"),
        )
        .where(F.col("MODELS") >= 2)
        .select("FAMILY", "PROVCODE_ID", "MODELS", "FIRST_DT", "LAST_DT")
    )


def shared_phone_services(services: DataFrame) -> DataFrame:
    """Phones carrying more than one service for one customer and brand."""
    return (
        services.where(F.col("phone_nm").isNotNull())
        .groupBy(
            F.col("brand_ds").alias("BRAND_DS"),
            F.col("customer_id").alias("CUSTOMER_ID"),
            F.col("phone_nm").alias("PHONE_NM"),
        )
        .agg(F.countDistinct("service_id").alias("SERVICES"))
        .where(F.col("SERVICES") > 1)
    )


def case_only_code_matches(services: DataFrame, routers_raw: DataFrame) -> DataFrame:
    """Services whose code matches a router only when case is ignored."""
    svc = services.where(F.col("fix_access.provisioning_code").isNotNull()).select(
        F.col("service_id").alias("SERVICE_ID"),
        F.col("fix_access.provisioning_code").alias("PROVISIONING_CODE"),
    ).distinct()
    codes = routers_raw.where(F.col("provcode_id").isNotNull()).select("provcode_id").distinct()
    folded = codes.select(upper_key("provcode_id").alias("folded")).distinct()
    exact = codes.select(F.col("provcode_id").alias("exact"))
    return (
        svc.join(folded, upper_key("PROVISIONING_CODE") == F.col("folded"), "left_semi")
        .join(exact, F.col("PROVISIONING_CODE") == F.col("exact"), "left_anti")
    )


def telemetry_repeats(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Stored rows against distinct rows for each table."""
    frames = []
    for name, df in tables:
        frames.append(
            row_counts(df).agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("ROWS"),
                F.count(F.lit(1)).alias("DISTINCT_ROWS"),
            ).select(F.lit(name).alias("SOURCE"), "ROWS", "DISTINCT_ROWS")
        )
    return stack_by_name(frames)


def row_counts(df: DataFrame) -> DataFrame:
    """Every distinct row of ``df`` with the number ``n`` of its copies.

    Where most rows differ, counting them before the shuffle only fills memory: a
    compressed file holds millions.  So rows are first spread over tasks that each
    count a bounded share.  Rows that make up over a hundredth of the table would all
    go to one of these tasks; they are few, so they are counted before the shuffle.
    """
    spread_by = orderable(df, df.columns)
    row = F.xxhash64(*spread_by)
    frequent = df.select(row.alias("row")).freqItems(["row"], 0.01).first()[0]
    # Up to 200 partitions are written without sorting rows in memory.
    tasks = min(200, df.count() // 200_000 + 1)
    often = df.where(row.isin(frequent))
    others = df.where(~row.isin(frequent)).repartition(tasks, *spread_by)
    return stack_by_name([d.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")) for d in (often, others)])


def router_model_swaps(snapshots: DataFrame, sightings: DataFrame) -> DataFrame:
    """Lines whose router was last seen with another model than in the month before.

    A month's model is the newest one reported for the line's provisioning code in that month (ties: the
    smallest); the row names the month of the new model.
    """
    newest = F.struct(-F.unix_date("data_day_dt"), "model")
    models = (
        sightings.where(F.col("provcode_id").isNotNull() & F.col("model").isNotNull())
        .groupBy("FAMILY", upper_key("provcode_id").alias("key"), month_of("data_day_dt").alias("MES"))
        .agg(F.min(newest)["model"].alias("ROUTER_MODEL_ID"))
    )
    lines = snapshots.where(F.col("PK").isNotNull()).select("FAMILY", "PK", "MES", upper_key("PROVISIONING_CODE").alias("key"))
    seen = lines.join(models, ["FAMILY", "key", "MES"])
    line = Window.partitionBy("FAMILY", "PK").orderBy("MES")
    previous = F.when(F.lag("MES").over(line) == F.add_months("MES", -1), F.lag("ROUTER_MODEL_ID").over(line))
    return (
        seen.withColumn("PREVIOUS_MODEL", previous)
        .where(F.col("PREVIOUS_MODEL") != F.col("ROUTER_MODEL_ID"))
        .select("FAMILY", "PK", "MES", "PREVIOUS_MODEL", "ROUTER_MODEL_ID")
    )


def history_partition_sizes(histories: DataFrame) -> DataFrame:
    """Rows, distinct line keys and NULL-key rows per FAMILY and stored month."""
    return histories.groupBy("FAMILY", "MES").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.countDistinct("PK").alias("LINES"),
        F.count(F.when(F.col("PK").isNull(), 1)).alias("NULL_PK_ROWS"),
    )


def unified_by_family_month(unified: DataFrame, histories: DataFrame, brands: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows per family and month of the published table and of the families' own histories.

    The published table has no family column, so ``brands`` tells whose a row is.
    """
    family = F.coalesce(*[F.when(F.col("brand_ds").isin(*names), F.lit(name)) for name, names in brands.items()])
    published = unified.select(family.alias("FAMILY"), "MES", F.lit(1).alias("u"), F.lit(0).alias("h"))
    own = histories.select("FAMILY", "MES", F.lit(0).alias("u"), F.lit(1).alias("h"))
    return published.unionByName(own).groupBy("FAMILY", "MES").agg(F.sum("u").alias("UNIFIED_ROWS"), F.sum("h").alias("HISTORY_ROWS"))
