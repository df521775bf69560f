"""Streaming jobs: the consumed stream equals the batch answer, across restarts."""

import datetime as dt
import os
import tempfile

import pytest

from lineledger import queries as Q
from lineledger.config import GMM, KRTV
from lineledger.sources import TableStore
from lineledger.streaming import base_latest_stream, late_quarantine_stream, newest_rows, routers_stream, service_month_routers, service_routers_stream
from lineledger.streaming import reference_sql as S
from tests import builders as B

CASES = [
    ("stream_routers_gmm", S.STREAM_ROUTERS_GMM_SQL),
    ("stream_decoders", S.STREAM_DECODERS_SQL),
    ("stream_router_activity", S.STREAM_ROUTER_ACTIVITY_SQL),
    ("stream_base_latest", S.STREAM_BASE_LATEST_SQL),
    ("stream_history_upsert", S.STREAM_HISTORY_UPSERT_SQL),
    ("stream_late_quarantine", S.STREAM_LATE_QUARANTINE_SQL),
    ("stream_service_month_routers", S.STREAM_SERVICE_MONTH_ROUTERS_SQL),
]


def _split(spark, path, parts, folder):
    """Write the table as ``parts`` files, in stored order, each its own slice."""
    df = spark.read.parquet(path)
    n = df.count()
    rows = df.collect()
    size = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        p = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(folder, pieces, upto):
    """Expose the first ``upto`` pieces in the streamed folder (files are moved in whole)."""
    for i, p in enumerate(pieces[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(folder, f"piece-{i}.parquet")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_batches_add_only_the_lines_they_touch_and_months_are_folded(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming, store = os.path.join(work, "incoming"), TableStore(spark, os.path.join(work, "store"))
    loads = [[B.base(20240905), B.base(20240905, customer="2")], [B.base(20240907)], [B.base(20240906)], [B.base(20240908, customer="2")]]
    counts = []
    for rows in loads:
        spark.createDataFrame(rows, B.BASE_DDL).coalesce(1).write.mode("append").parquet(incoming)
        base_latest_stream(spark, GMM, incoming, store, "latest", os.path.join(work, "cp"), Q.SCENARIO, fold=3)
        counts.append(store.read("latest").count())
    assert counts == [2, 3, 4, 2]
    assert sorted((r.customer_id, r.fecha_datos) for r in newest_rows(store, "latest").collect()) == [("1", 20240907), ("2", 20240908)]


def test_a_closed_month_takes_no_more_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming, store = os.path.join(work, "incoming"), TableStore(spark, os.path.join(work, "store"))
    for day in (20240905, 20241205, 20240925, 20241206):
        spark.createDataFrame([B.base(day)], B.BASE_DDL).coalesce(1).write.mode("append").parquet(incoming)
        base_latest_stream(spark, GMM, incoming, store, "latest", os.path.join(work, "cp"), Q.SCENARIO, closes_after="45 days")
    assert sorted(r.fecha_datos for r in newest_rows(store, "latest").collect()) == [20240905, 20241206]


def test_routers_and_services_meet_in_any_order(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    folder = lambda name: os.path.join(work, name)
    add = lambda name, rows, ddl: spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(folder(name))
    month = dt.date(2024, 9, 1)
    services = [B.service(code="pc1"), B.service(service_id="11", code="PC2"), B.service(service_id="12", code=None), B.service(service_id="13", code="PC3", iua="a", brand="R"), B.service(brand="OTHER")]
    routers = [(GMM, folder("gmm")), (KRTV, folder("krtv"))]
    steps = [
        [("services", services[:2], B.SERVICES_DDL), ("gmm", [B.router_gmm(code="PC2")], B.ROUTER_GMM_DDL), ("krtv", [B.router_krtv(code="PC3", iua="B")], B.ROUTER_KRTV_DDL)],
        [("gmm", [B.router_gmm(day=dt.date(2024, 9, 30)), B.router_gmm(code="PC2"), B.router_gmm(code="PC2", day=dt.date(2024, 10, 1), model="M2")], B.ROUTER_GMM_DDL)],
        [("services", services[2:], B.SERVICES_DDL), ("krtv", [B.router_krtv(code="PC3", iua="A")], B.ROUTER_KRTV_DDL)],
        [],
    ]
    found = []
    for step in steps:
        for table in step:
            add(*table)
        service_routers_stream(spark, folder("services"), routers, folder("out"), Q.SCENARIO)
        found.append(sorted((r.SERVICE_ID, r.PROVCODE_ID_ROUTER, r.ROUTER_MODEL_ID) for r in service_month_routers(spark, folder("out")).collect()))
    assert found[0] == [("10", None, None), ("11", "PC2", "M1")]
    assert found[1] == [("10", "PC1", "M1"), ("11", "PC2", "M1")]
    assert found[2] == found[3] == [*found[1], ("12", None, None), ("13", "PC3", "K1")]
    assert {r.MES for r in service_month_routers(spark, folder("out")).collect()} == {month}
