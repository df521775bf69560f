"""A snapshot kept up to date load by load equals one computed from all base rows."""

import datetime as dt

import pytest

from lineledger import queries as Q
from lineledger.config import GMM, RunWindow
from lineledger.plans import daily_load as D
from lineledger.plans import history as H
from lineledger.sources import Sources
from tests import builders as B
from tests.helpers import data_dir

T = dt.datetime


def test_only_winning_rows_of_the_load_are_changes(spark):
    rows = [
        B.base(20240905, load=T(2024, 9, 6)), B.base(20241005, load=T(2024, 10, 6)), B.base(20241005, customer="7", load=T(2024, 10, 6)),
        B.base(20240930, tariff="late", load=T(2024, 10, 9)), B.base(20241001, load=T(2024, 10, 9)), B.base(20241005, load=T(2024, 10, 9)),
        B.base(20241005, tariff="a", customer="7", load=T(2024, 10, 9)), B.base(20241006, customer="8", load=T(2024, 10, 9)), B.base(20241007, load=T(2024, 10, 10)),
    ]
    src, store, window = B.sources(spark, rows, tvs_gmm=[B.tv_gmm()]), Q.fresh_store(spark), RunWindow("2024-09-01", "2024-12-18")
    D.start_snapshot(GMM, src, store, window, T(2024, 10, 9))
    changes = D.take_in_load(GMM, src, store, window, T(2024, 10, 10)).collect()
    assert sorted((r.customer_id, r.fecha_datos, r.tariff_ds, r.DECO_MODEL, r.KIND) for r in changes) == [
        ("1", 20240930, "late", "D1", "replace"), ("7", 20241005, "a", None, "replace"), ("8", 20241006, "t1", None, "insert"),
    ]
    with pytest.raises(ValueError):
        D.take_in_load(GMM, src, store, window, T(2024, 10, 9))


def test_earlier_loads_are_not_read_again(spark):
    base = Sources(spark, data_dir("sf0.001")).table("customer_base")
    load = D.loaded_between(base, T(2024, 12, 18), T(2024, 12, 19))
    plan = load._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(load_ts,2024-12-18T00:00)" in plan


def test_a_missing_brand_is_added_once(spark):
    rows = [B.base(20240905), B.base(20240905, brand="PEPEPHONE"), B.base(20241005, brand="PEPEPHONE"), B.base(20241005, brand="PEPEPHONE", phone=None), B.base(20241005, brand="VIRGIN")]
    src, store, window = B.sources(spark, rows), Q.fresh_store(spark), RunWindow("2024-09-01", "2024-12-18")
    H.FamilyRun(GMM, src, store, window).run("backfill")
    count = lambda: sorted((r.brand_ds, r.PK is None) for r in store.read("gmm_history").collect())
    H.add_brands(GMM, ["PEPEPHONE"], src, store, window)
    assert count() == [("PEPEPHONE", False), ("PEPEPHONE", False), ("PEPEPHONE", True), ("YOIGO", False)]
    H.add_brands(GMM, ["PEPEPHONE"], src, store, window)
    assert count() == [("PEPEPHONE", False), ("PEPEPHONE", False), ("PEPEPHONE", True), ("PEPEPHONE", True), ("YOIGO", False)]
    assert H.publish(store).count() == 5
