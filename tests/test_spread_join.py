"""Frequent keys are found and spread over many tasks, with the same rows as a plain join."""

import datetime as dt

from pyspark.sql import functions as F

from lineledger.config import GMM, RunWindow
from lineledger.operators import heavy_keys, spread_left_join
from lineledger.plans import history as H
from lineledger.queries import fresh_store
from tests import builders as B


def test_heavy_keys_hold_a_large_share(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 25 == 1, "warm").otherwise(F.col("id").cast("string")).alias("k"))
    assert sorted(heavy_keys(rows, F.col("k"))) == ["hot", "warm"]
    assert heavy_keys(rows.where("false"), F.col("k")) == []
    assert heavy_keys(rows.select(F.lit(None).cast("string").alias("k")), F.col("k")) == []


def test_a_frequent_key_is_spread_and_rows_stay_the_same(spark):
    left = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k")).withColumn("number", F.lit("x"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("7", 3), ("none", 4), (None, 5)], "k string, v int").repartition(3)
    adaptive, broadcast = (spark.conf.get(c) for c in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spread_left_join(left, right, [(F.col("left.k"), "k")], ["hot"], ["id"])
        where = joined.where("left.k = 'hot'").groupBy(F.spark_partition_id().alias("task")).count().collect()
        got = sorted((r.id, r.v or 0) for r in joined.select("left.id", "right.v").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert len(where) == 8 and max(r["count"] for r in where) < 800
    assert got == sorted((r.id, r.v or 0) for r in left.join(right, "k", "left").collect())


def test_the_audit_counts_what_was_stored(spark):
    rows = [B.base(20241205), B.base(20241206), B.base(20241206, customer="2"), B.base(20241105), B.base(20241205, phone=None)]
    store = fresh_store(spark)
    run = H.FamilyRun(GMM, B.sources(spark, rows), store, RunWindow("2024-09-01", "2024-12-18"))
    run.stage()
    (seen,), (counted,) = run.audit().collect(), H.FamilyRun(GMM, run.sources, store, run.window).audit().collect()
    assert tuple(seen) == tuple(counted) == ("GMM", 3, dt.date(2024, 9, 1), dt.date(2024, 12, 18))
    assert run.current_rows == 3
