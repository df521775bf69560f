"""Physical plans: pushed filters, pruned columns and partitions, no Python or cartesian steps."""

import datetime as dt

import pytest

from lineledger import queries as Q
from lineledger.config import GMM
from lineledger.plans import history as H
from tests.helpers import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_history_reads_only_the_listed_months(spark):
    store = Q.fresh_store(spark)
    H.FamilyRun(GMM, Q._sources(spark, data_dir("sf0.001")), store, Q.SCENARIO).run("backfill")
    df = store.read("gmm_history", partitions=["2024-12-01"])
    text = _formatted(df)
    assert "MES=2024-12-01" in text and "MES=2024-11-01" not in text
    assert {r.MES for r in df.select("MES").distinct().collect()} == {dt.date(2024, 12, 1)}


def test_null_keys_bypass_the_merge_join(spark):
    from lineledger.operators import upsert

    ddl = "PK STRING, MES DATE, v STRING"
    m = dt.date(2024, 9, 1)
    target = spark.createDataFrame([("a", m, "old"), (None, m, "t-null"), (None, m, "t-null")], ddl)
    source = spark.createDataFrame([("a", m, "new"), ("b", m, "ins"), (None, m, "s-null")], ddl)
    merged = upsert(target, source, ["PK", "MES"], ["v"])
    got = sorted((r.PK or "", r.v) for r in merged.collect())
    assert got == [("", "s-null"), ("", "t-null"), ("", "t-null"), ("a", "new"), ("b", "ins")]
    text = _formatted(merged)
    joins = [line for line in text.splitlines() if "FullOuter" in line]
    assert joins
    # Both join inputs carry only non-NULL keys; the NULL-key rows are unioned back.
    assert text.count("isnotnull(PK") >= 2 and "Union" in text
