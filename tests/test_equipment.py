"""Jobs that go by sighting dates, month close, rebuild from several shards, and published tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lineledger import queries as Q
from lineledger.config import GMM, RunWindow
from lineledger.plans import equipment as E
from lineledger.plans import equipment_sql as S
from lineledger.sources.store import StoreError
from tests import builders as B
from tests.helpers import assert_same, data_dir, duck

D = dt.date
W = RunWindow(D(2024, 9, 1), D(2024, 12, 18))
CASES = [
    ("base_services_reconciliation", S.BASE_SERVICES_RECONCILIATION_SQL),
    ("device_history_as_of", S.DEVICE_HISTORY_AS_OF_SQL),
    ("routers_to_recover", S.ROUTERS_TO_RECOVER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_dated_jobs_match_reference_sql(spark, scale, name, sql):
    src = data_dir(scale)
    assert_same(getattr(Q, name)(spark, src), duck(src).sql(sql).df())


def test_lines_are_told_apart_by_what_the_base_knows(spark):
    base = [B.base(20240905, customer=c, billing=b) for c, b in (("1", "POSTPAID"), ("2", "POSTPAID"), ("3", "PREPAID"), ("3", None))]
    src = B.sources(spark, base + [B.base(20240931, customer="4", billing="PREPAID")], [B.service(customer=c) for c in "11345"])
    found = E.base_services_reconciliation(src.table("customer_base"), src.table("services"), W).collect()
    assert [tuple(r) for r in found] == [("GMM", "YOIGO", D(2024, 9, 1), 1, 1, 1, 2)]


def test_later_devices_never_reach_earlier_months(spark):
    base = [B.base(20240905), B.base(20241020)]
    services = [B.service(period=D(2024, m, 1), code="pc1") for m in (9, 10)]
    routers = [B.router_gmm(model=m, day=d) for m, d in (("M9", D(2024, 9, 5)), ("M8", D(2024, 9, 5)), ("M1", D(2024, 9, 6)), (None, D(2024, 10, 1)))]
    src = B.sources(spark, base, services, routers, tvs_gmm=[B.tv_gmm(day=D(2024, 10, 21))])
    found = sorted(tuple(r)[1:] for r in E.device_history_as_of(GMM, src, W).collect())
    assert found == [
        (D(2024, 9, 1), D(2024, 9, 5), "M8", D(2024, 9, 5), None, None),
        (D(2024, 10, 1), D(2024, 10, 20), "M1", D(2024, 9, 6), None, None),
    ]


def test_only_idle_routers_of_ended_services_are_recovered(spark):
    ended = [B.service(customer=c, code=p, kpi="churn") for c, p in (("1", "pc1"), ("2", "PC2"), ("3", "PC3"))]
    seen = [B.router_gmm(code=p, day=d) for p, d in (("PC1", D(2024, 9, 30)), ("PC1", D(2024, 10, 2)), ("PC1", D(2024, 11, 3)), ("PC2", D(2024, 10, 2)), ("PC3", D(2024, 9, 9)))]
    src = B.sources(spark, services=ended + [B.service(customer="9", code="pc2", period=D(2024, 10, 1))], routers_gmm=seen + seen)
    found = [tuple(r) for r in E.routers_to_recover(GMM, src, W.start).collect()]
    assert found == [("YOIGO", "1", "10", "PC1", D(2024, 9, 1), D(2024, 11, 3), 2)]


def test_a_published_table_follows_its_source(spark):
    store = Q.fresh_store(spark)
    for rows in (spark.range(3), spark.range(5), spark.range(2).withColumn("more", F.lit("x"))):
        store.replace("numbers", rows)
        store.export("numbers", "published_numbers")
        assert_same(spark.table("published_numbers"), rows.toPandas())
    other = Q.fresh_store(spark)
    other.replace("others", spark.range(1))
    with pytest.raises(StoreError):
        other.export("others", "published_numbers")
    assert spark.table("published_numbers").count() == 2


def test_a_published_table_keeps_its_months_apart(spark):
    store = Q.fresh_store(spark)
    rows = spark.sql("SELECT id, make_date(2024, CAST(id % 3 + 1 AS int), 1) AS MES, 'a' AS v FROM range(9)")
    store.replace("months", rows, partition_by="MES")
    store.export("months", "published_months")
    assert_same(spark.table("published_months"), rows.toPandas()[["id", "v", "MES"]])

    def files():
        return {(r.MES.month, r.f) for r in spark.table("published_months").select("MES", F.input_file_name().alias("f")).collect()}

    first = files()
    march = spark.sql("SELECT 50L AS id, DATE'2024-03-01' AS MES, 'b' AS v")
    store.rewrite_partitions("months", march, ["2024-03-01"])
    store.delete_partitions("months", ["2024-01-01"])
    store.append("months", spark.sql("SELECT 60L AS id, DATE'2024-04-01' AS MES, 'c' AS v"))
    store.append("months", spark.sql("SELECT 61L AS id, DATE'2024-04-01' AS MES, 'c' AS v"))
    store.export("months", "published_months")
    assert_same(spark.table("published_months"), store.read("months").toPandas()[["id", "v", "MES"]])
    # February was not touched: readers still get the same files.
    assert {f for f in files() if f[0] == 2} == {f for f in first if f[0] == 2}
    one = spark.table("published_months").where("MES = DATE'2024-03-01'")
    assert len(one.inputFiles()) == 1 and [r.id for r in one.collect()] == [50]
    store.replace("months", rows.drop("v"), partition_by="MES")
    store.export("months", "published_months")
    assert spark.table("published_months").columns == ["id", "MES"]
