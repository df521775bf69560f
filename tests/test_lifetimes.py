"""Line periods, router swaps, device survival, near codes and estimated overlaps."""

import datetime as dt

import pytest

from lineledger import queries as Q
from lineledger.plans import lifetimes as L
from lineledger.plans import lifetimes_sql as S
from lineledger.plans.near_codes import near_code_matches
from tests.helpers import data_dir, duck, spark_rows, normalise

D = dt.date


def same_rows(found, expected):
    """Equal rows, numbers to nine digits."""
    short = lambda rows: sorted(tuple(f"{float(v):.9g}" if v.count(".") == 1 and v.replace(".", "").isdigit() else v for v in r) for r in rows)
    assert found.columns == list(expected.columns)
    assert short(spark_rows(found)[1]) == short(normalise(expected))


def source_views(src):
    con = duck(src)
    for name in ("port_readings", "swap_orders"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{src}/{name}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [("device_swap_audit", S.DEVICE_SWAP_AUDIT_SQL), ("device_survival", S.DEVICE_SURVIVAL_SQL)],
)
def test_jobs_match_reference_sql(spark, scale, name, sql):
    src = data_dir(scale)
    expected = source_views(src).sql(sql).df()
    assert len(expected)
    same_rows(getattr(Q, name)(spark, src), expected)


def test_changes_and_missing_months_end_a_period(spark):
    months = [(9, "a", 1), (10, "a", 2), (11, None, 3), (12, None, 4)]
    rows = [("GMM", "k", D(2024, m, 1), t, day) for m, t, day in months] + [("GMM", "k", D(2025, 2, 1), None, 5), ("GMM", None, D(2025, 2, 1), None, 5)]
    found = L.line_history_periods(spark.createDataFrame(rows, "FAMILY string, PK string, MES date, tariff_ds string, fecha_datos long"))
    assert sorted((r.FROM_MES.month, r.TO_MES.month, r.MONTHS, r.tariff_ds) for r in found.collect()) == [(2, 2, 1, None), (9, 10, 2, "a"), (11, 12, 2, None)]


def test_survival_of_a_hand_worked_model(spark):
    day = lambda m: D(2024, m, 5)
    seen = {"a": [9, 12], "b": [9], "c": [9, 10], "d": [10, 11], "e": [12], "f": [9, 11]}
    rows = [("GMM", "CPE", "M", (k, ""), day(m)) for k, months in seen.items() for m in months] + [("GMM", "CPE", None, ("x", ""), day(9)), ("GMM", "CPE", "M", (None, ""), day(9))]
    table = spark.createDataFrame(rows, "FAMILY string, DEVICE_TYPE string, MODEL string, device struct<a:string,b:string>, day date")
    found = L.device_survival(table, D(2024, 9, 1), D(2024, 12, 31)).orderBy("AGE").collect()
    assert [(r.AGE, r.AT_RISK, r.LOST, round(r.SURVIVAL, 6)) for r in found] == [(1, 6, 1, round(5 / 6, 6)), (2, 4, 2, round(5 / 12, 6)), (3, 2, 1, round(5 / 24, 6)), (4, 1, 0, round(5 / 24, 6))]


def test_codes_one_character_apart(spark):
    services = [("s1", "c", "ABC"), ("s1", None, "ABC"), (None, "c", "ABC"), ("s2", "c", "AA"), ("s3", "c", "X"), ("s4", "c", "ok"), ("s5", "c", None), ("s6", "c", "Ñ😀")]
    routers = [("c", "AB"), ("d", "ABD"), ("c", "BBD"), (None, "AAA"), ("c", ""), ("c", "ok"), ("c", "ol"), ("c", None), ("c", "Ñ")]
    found = near_code_matches(spark.createDataFrame(services, "service_id string, customer_id string, code string"), spark.createDataFrame(routers, "customer_id string, code string"))
    assert set(map(tuple, found.collect())) == {
        ("s1", "ABC", "AB", True), (None, "ABC", "AB", True), ("s1", "ABC", "ABD", False), (None, "ABC", "ABD", False), ("s2", "AA", "AB", True),
        ("s2", "AA", "AAA", False), ("s3", "X", "", True), ("s3", "X", "Ñ", True), ("s6", "Ñ😀", "Ñ", True),
    }
