"""Fixed services matched with the routers of the same month while both arrive as streams.

Either side may come first, by any delay: Spark keeps both in its state store and writes a match when the second one arrives.
Services are written too, each once.  Which of them have no router is only known for sure when their month is over, so
``service_month_routers`` works that out when the result is read.  A match that arrives later then replaces the empty row by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.config import Family, RunWindow
from lineledger.functions import month_of, upper_key
from lineledger.plans import staging
from lineledger.sources import Sources
from lineledger.streaming.jobs import read_stream

SERVICE = ("FAMILY", "MES", "BRAND_DS", "CUSTOMER_ID", "SERVICE_ID", "PROVISIONING_CODE")
SCHEMA = "FAMILY string, MES date, BRAND_DS string, CUSTOMER_ID string, SERVICE_ID string, PROVISIONING_CODE string"


def _service_months(spark: SparkSession, families: Sequence[Family], path: str, window: RunWindow) -> DataFrame:
    """Fixed end-of-period services of each family's brands, with the access id that a router must share."""

    def of(family: Family) -> DataFrame:
        source = Sources(spark).with_table("services", read_stream(spark, path))
        rows = staging.fixed_services(family, source, window).where(F.col("brand_ds").isin(*family.brands))
        values = ("brand_ds", "customer_id", "service_id", "fix_access.provisioning_code")
        named = [F.col(v).alias(name) for v, name in zip(values, SERVICE[2:])]
        return rows.select(F.lit(family.name).alias("FAMILY"), month_of("period").alias("MES"), *named, _access(family, "fix_access.iua").alias("access"))

    return reduce(DataFrame.unionByName, map(of, families))


def _router_months(spark: SparkSession, routers: Sequence[tuple[Family, str]], window: RunWindow) -> DataFrame:
    """Routers of each family, once for each month in which they were seen."""

    def of(family: Family, path: str) -> DataFrame:
        seen = staging.routers(family, Sources(spark).with_table(family.router_table, read_stream(spark, path)), window)
        columns = ("PROVCODE_ID", "ROUTER_MODEL_ID")
        return seen.select(F.lit(family.name).alias("of"), F.col("MES").alias("month"), *columns, _access(family, "IUA").alias("seen_access"))

    return reduce(DataFrame.unionByName, (of(*r) for r in routers))


def _access(family: Family, column: str) -> Column:
    return upper_key(column) if family.match_access_id else F.lit("")


def service_routers_stream(spark: SparkSession, services: str, routers: Sequence[tuple[Family, str]], folder: str, window: RunWindow) -> None:
    """Take in what has arrived in the service and router folders since the last call.

    Results and progress are kept under ``folder``; a call after a stop goes on where the last one was, and loses or repeats nothing.
    """
    families = [family for family, _ in routers]
    left, right = _service_months(spark, families, services, window), _router_months(spark, routers, window)
    same = (
        (F.col("FAMILY") == F.col("of")) & (F.col("MES") == F.col("month")) & (F.col("access") == F.col("seen_access"))
        & (upper_key("PROVISIONING_CODE") == upper_key("PROVCODE_ID"))
    )
    matches = left.join(right, same).select(*SERVICE, F.col("PROVCODE_ID").alias("PROVCODE_ID_ROUTER"), "ROUTER_MODEL_ID")
    seen = left.select(*SERVICE).distinct()
    started = [
        rows.writeStream.format("parquet").outputMode("append").option("path", f"{folder}/{name}")
        .option("checkpointLocation", f"{folder}/_checkpoint-{name}").trigger(availableNow=True).start()
        for name, rows in (("matches", matches), ("services", seen))
    ]
    for query in started:
        query.awaitTermination()


def service_month_routers(spark: SparkSession, folder: str) -> DataFrame:
    """Each service and month with its routers, or one row with NULLs where none was seen so far."""
    matches = spark.read.schema(f"{SCHEMA}, PROVCODE_ID_ROUTER string, ROUTER_MODEL_ID string").parquet(f"{folder}/matches").distinct()
    services = spark.read.schema(SCHEMA).parquet(f"{folder}/services")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in SERVICE])
    without = services.alias("s").join(matches.select(*SERVICE).distinct().alias("m"), same, "left_anti")
    return matches.unionByName(without, allowMissingColumns=True)
