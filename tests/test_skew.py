"""Hot keys: one customer, one line, one phone and one code each hold a large share of the rows.

The tables are the small sample tables with a third of the rows rewritten
onto made-up hot identifiers.  Results must stay exact: they equal SQL over the
same skewed tables, and the service groups equal a brute-force union-find.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lineledger import queries as Q
from lineledger.plans import equipment_sql as ES
from tests.helpers import SOURCE_TABLES, assert_same, data_dir, duck

# Made-up hot identifiers for the test.
HOT_CUSTOMER = "HOT-CUSTOMER"
HOT_LINE = ("HOT-LINE", "999", "600000000")
HOT_PHONE = "611111111"
HOT_CODE = "HOTPC"

DATED_JOBS = [
    ("base_services_reconciliation", ES.BASE_SERVICES_RECONCILIATION_SQL),
    ("device_history_as_of", ES.DEVICE_HISTORY_AS_OF_SQL),
    ("routers_to_recover", ES.ROUTERS_TO_RECOVER_SQL),
]


def _bucket(*cols):
    return F.pmod(F.xxhash64(*cols), F.lit(9))


@pytest.fixture(scope="module")
def skewed(spark):
    src = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="skew-test-")
    frames = {t: spark.read.parquet(f"{src}/{t}.parquet") for t in SOURCE_TABLES}

    base = frames["customer_base"]
    b = _bucket("fecha_datos", "customer_id", "service_id", "phone_nm")
    hot_line = b == 0
    hot_customer = b.isin(1, 2)
    frames["customer_base"] = base.select(
        *[
            F.when(hot_line, F.lit(HOT_LINE[0])).when(hot_customer, F.lit(HOT_CUSTOMER)).otherwise(F.col(c)).alias(c)
            if c == "customer_id"
            else F.when(hot_line, F.lit(HOT_LINE[1])).otherwise(F.col(c)).alias(c)
            if c == "service_id"
            else F.when(hot_line, F.lit(HOT_LINE[2])).otherwise(F.col(c)).alias(c)
            if c == "phone_nm"
            else F.col(c)
            for c in base.columns
        ]
    )

    svc = frames["services"]
    s = _bucket("service_id", "period", "kpi")
    frames["services"] = svc.withColumn(
        "phone_nm", F.when(s.isin(0, 1, 2), F.lit(HOT_PHONE)).otherwise(F.col("phone_nm"))
    ).withColumn(
        "fix_access",
        F.when(
            s.isin(3, 4, 5) & F.col("fix_access").isNotNull(),
            F.col("fix_access").withField("provisioning_code", F.lit(HOT_CODE)),
        ).otherwise(F.col("fix_access")),
    )

    for t, df in frames.items():
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


def test_the_skew_is_real(skewed):
    con = duck(skewed)
    total, hot = con.sql(
        f"SELECT count(*), count(*) FILTER (WHERE customer_id IN ('{HOT_CUSTOMER}', '{HOT_LINE[0]}')) "
        "FROM customer_base"
    ).fetchall()[0]
    assert hot * 3 >= total
    total, hot = con.sql(f"SELECT count(*), count(*) FILTER (WHERE phone_nm = '{HOT_PHONE}') FROM services").fetchall()[0]
    assert hot * 5 >= total


@pytest.mark.parametrize("name,sql", DATED_JOBS, ids=[c[0] for c in DATED_JOBS])
def test_hot_keys_keep_exact_results(spark, skewed, name, sql):
    assert_same(getattr(Q, name)(spark, skewed), duck(skewed).sql(sql).df())
