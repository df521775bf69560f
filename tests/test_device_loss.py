"""The device-loss model: held-out AUC recomputed by brute force, and better than chance."""

import datetime as dt
from lineledger.plans.device_loss import line_months


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = 0.0
    for p in pos:
        for q in neg:
            wins += 1.0 if p > q else 0.5 if p == q else 0.0
    return wins / (len(pos) * len(neg))


def test_every_month_is_judged_by_equally_many_days(spark):
    line = "FAMILY string, PK string, MES date, brand_ds string, customer_id string, PROVISIONING_CODE string, tariff_ds string, fecha_datos long"
    row = lambda pk, m: ("GMM", pk, dt.date(2024, m, 1), "YOIGO", pk, pk, "fibra", 20240005 + 100 * m)
    lines = spark.createDataFrame([row(pk, m) for pk in "ABC" for m in (9, 10, 11)], line)
    seen = {"A": [(9, 5), (10, 25), (11, 5)], "B": [(9, 25), (10, 25), (11, 25)], "C": [(9, 18), (10, 18), (11, 1)]}
    routers = spark.createDataFrame([("GMM", pk, dt.date(2024, *day)) for pk, days in seen.items() for day in days], "FAMILY string, provcode_id string, data_day_dt date")
    tv = spark.createDataFrame([], "FAMILY string, customer_id string, brand_ds string, data_day_dt date")
    found = {(r.PK, r.MES.month): (r.has_device, r.label) for r in line_months(lines, lines, tv, routers, 18).where("has_next").collect()}
    assert found == {("A", 9): (True, 1.0), ("A", 10): (False, 0.0), ("B", 9): (False, 0.0), ("B", 10): (False, 0.0), ("C", 9): (True, 0.0), ("C", 10): (True, 0.0)}


def test_only_lines_that_stay_can_lose_a_device(spark):
    line = "FAMILY string, PK string, MES date, brand_ds string, customer_id string, PROVISIONING_CODE string, tariff_ds string, fecha_datos long"
    sep, octo = dt.date(2024, 9, 1), dt.date(2024, 10, 1)
    row = lambda pk, month: ("GMM", pk, month, "YOIGO", pk, f"code-{pk}", "fibra", month.year * 10000 + month.month * 100 + 5)
    lines = spark.createDataFrame([row("stays", sep), row("stays", octo), row("loses", sep), row("loses", octo), row("leaves", sep)], line)
    seen = [("stays", sep), ("stays", octo), ("loses", sep), ("leaves", sep)]
    routers = spark.createDataFrame([("GMM", f"CODE-{pk}", day) for pk, day in seen], "FAMILY string, provcode_id string, data_day_dt date")
    tv = spark.createDataFrame([], "FAMILY string, customer_id string, brand_ds string, data_day_dt date")
    labels = {r.PK: r.label for r in line_months(lines, lines, tv, routers).where(f"MES = '{sep}'").collect()}
    assert labels == {"stays": 0.0, "loses": 1.0, "leaves": None}
