"""Hand-built cases for the semantics that are easy to get wrong."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lineledger.config import GMM, KRTV, RunWindow
from lineledger.operators import MergeConflict, upsert
from lineledger.plans import history as H
from lineledger.sources import TableStore, read_shards
from lineledger.sources.store import StoreError
from tests import builders as B

W = RunWindow(dt.date(2024, 9, 1), dt.date(2024, 12, 18))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: [(v is None, v) for v in t])


def test_partial_update_and_vanished_lines(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    first = B.sources(spark, [B.base(20241205, tariff="old"), B.base(20241205, customer="9", phone="900")],
                      [B.service()], [B.router_gmm()])
    H.FamilyRun(GMM, first, store, RunWindow(W.start, dt.date(2024, 12, 10))).run("current")
    second = B.sources(spark, [B.base(20241215, tariff="new")], [B.service()], [])
    H.FamilyRun(GMM, second, store, W).run("current")
    hist = {r.customer_id: r for r in store.read("gmm_history").collect()}
    line = hist["1"]
    assert (line.tariff_ds, line.fecha_datos) == ("old", 20241205)
    assert line.ROUTER_MODEL_ID is None and line.DEVICE_TYPE is None and line.SERVICE_ID_SEMANTIC == 10
    assert "9" in hist


def test_rollover_row_ignored_by_refresh_and_loaded_by_backfill(spark):
    src = B.sources(spark, [B.base(20241031, load=dt.datetime(2024, 11, 1, 3))])
    window = RunWindow(W.start, dt.date(2024, 11, 1))
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    assert H.FamilyRun(GMM, src, store, window).run("current").count() == 0
    assert H.FamilyRun(GMM, src, store, window).run("backfill").count() == 1


def test_mid_month_start_skips_that_month(spark):
    src = B.sources(spark, [B.base(20240916), B.base(20241016)])
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    hist = H.FamilyRun(GMM, src, store, RunWindow(dt.date(2024, 9, 15), W.run_date)).run("backfill")
    assert rows(hist, "MES") == [(dt.date(2024, 10, 1),)]


def test_shard_drift_reads_nulls_and_blocks_merge_until_rebuilt(spark):
    folder = tempfile.mkdtemp(prefix="shards-")
    old = B.frame(spark, [B.base(20240905)], B.BASE_DDL).drop("load_ts")
    new = B.frame(spark, [B.base(20241005, customer="2", phone="601")], B.BASE_DDL)
    old.write.parquet(os.path.join(folder, "CUSTOMER_BASE_202409"))
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    src_old = B.sources(spark).with_table("customer_base", read_shards(spark, os.path.join(folder, "CUSTOMER_BASE_*")))
    H.FamilyRun(GMM, src_old, store, W).run("backfill")
    new.write.parquet(os.path.join(folder, "CUSTOMER_BASE_202410"))
    both = read_shards(spark, os.path.join(folder, "CUSTOMER_BASE_*"))
    assert rows(both, "customer_id", "load_ts")[0] == ("1", None)
    src_new = B.sources(spark).with_table("customer_base", both)
    with pytest.raises(StoreError, match="no longer match"):
        H.FamilyRun(GMM, src_new, store, W).run("backfill")
    rebuilt = H.FamilyRun(GMM, src_new, store, W).rebuild()
    assert "load_ts" in rebuilt.columns and rebuilt.count() == 2


def test_empty_reload_clears_only_that_month(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    src = B.sources(spark, [B.base(20240905), B.base(20241005)])
    H.FamilyRun(GMM, src, store, W).run("backfill")
    only_sept = B.sources(spark, [B.base(20240905, tariff="changed")])
    hist = H.FamilyRun(GMM, only_sept, store, W).reload(dt.date(2024, 10, 1), dt.date(2024, 10, 31))
    assert rows(hist, "MES", "tariff_ds") == [(dt.date(2024, 9, 1), "t1")]


def test_merge_rejects_several_source_rows_for_one_target(spark):
    t = spark.createDataFrame([("a", 1, "x")], "k STRING, m INT, v STRING")
    s = spark.createDataFrame([("a", 1, "y"), ("a", 1, "z")], "k STRING, m INT, v STRING")
    with pytest.raises(MergeConflict):
        upsert(t, s, ["k", "m"], ["v"]).collect()


def test_merge_null_overwrites_and_null_keys_insert(spark):
    t = spark.createDataFrame([("a", 1, "x"), (None, 1, "n")], "k STRING, m INT, v STRING")
    s = spark.createDataFrame([("a", 1, None), (None, 1, "m"), ("b", 1, "w")], "k STRING, m INT, v STRING")
    out = rows(upsert(t, s, ["k", "m"], ["v"]), "k", "v")
    assert out == [("a", None), ("b", "w"), (None, "m"), (None, "n")]


def test_restart_after_any_step_ends_like_one_run(spark):
    src = B.sources(spark, [B.base(20241205), B.base(20241206, phone=None)], [B.service()], [B.router_gmm()])
    expected = None
    for step in H.STEPS:
        store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
        run = H.FamilyRun(GMM, src, store, W)
        try:
            run.run("current", stop_after=step)
        except H.RefreshStopped:
            pass
        final = run.run("current")
        non_null = rows(final.where(F.col("PK").isNotNull()), "PK", "MES", "SERVICE_ID_SEMANTIC")
        expected = expected or non_null
        assert non_null == expected
        merges_done = 1 if step == "history_commit" else 0
        assert final.where(F.col("PK").isNull()).count() == 1 + merges_done


def test_republishing_changed_months_equals_a_full_union(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    first = B.sources(spark, [B.base(20241005), B.base(20241205, brand="VIRGIN")])
    H.refresh_all((GMM, KRTV), first, store, W, mode="backfill")
    second = B.sources(spark, [B.base(20241005, tariff="x"), B.base(20241206, brand="VIRGIN", customer="7"),
                               B.base(20241207, customer="8", phone="601")])
    unified = H.refresh_all((GMM, KRTV), second, store, W)
    full = store.read("gmm_history").unionByName(store.read("krtv_history"))
    assert rows(unified, "PK", "MES", "tariff_ds") == rows(full, "PK", "MES", "tariff_ds")
    assert unified.count() == 4


def test_the_published_table_follows_every_change(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    both = lambda: rows(store.read("gmm_history").unionByName(store.read("krtv_history")), "PK", "MES", "tariff_ds")
    published = lambda df: rows(df, "PK", "MES", "tariff_ds")
    first = B.sources(spark, [B.base(20241005), B.base(20241205), B.base(20241205, brand="VIRGIN")])
    H.refresh_all((GMM, KRTV), first, store, W, mode="backfill")
    # A run of one family keeps the rows of the other.
    assert published(H.refresh_all((GMM,), first, store, W)) == both()
    assert published(H.refresh_all((GMM,), first, store, W, mode="backfill")) == both()
    # Months that a reload or a delete changed are published by the next run.
    H.FamilyRun(GMM, B.sources(spark, [B.base(20241006, tariff="new")]), store, W).reload(dt.date(2024, 10, 1), dt.date(2024, 10, 31))
    unified = published(H.refresh_all((KRTV,), first, store, W))
    assert unified == both() and any(r[2] == "new" for r in unified)
    H.delete_period(store, "gmm_history", dt.date(2024, 10, 1), dt.date(2024, 10, 31))
    assert published(H.publish(store)) == both()


def test_a_commit_between_read_and_write_is_not_overwritten(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="edge-"))
    src = B.sources(spark, [B.base(20241205)])
    H.FamilyRun(GMM, src, store, W).run("backfill")
    version = store.version("gmm_history")
    history = store.read("gmm_history")
    store.append("gmm_history", history)
    with pytest.raises(StoreError):
        store.rewrite_partitions("gmm_history", history, ["2024-12-01"], read_version=version)
