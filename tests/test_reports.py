"""Reports against their reference SQL, and the approximate reports against exact counts."""

import pytest
from lineledger.plans import reports as R


def test_copies_are_counted_in_bounded_shares(spark):
    rows = spark.range(450_000).selectExpr("if(id < 200000, null, id) AS a", "named_struct('b', if(id < 200001, null, 'x')) AS s")
    counts = R.row_counts(rows.unionAll(rows.where("a % 2 = 1")))
    assert {(r.n, r["count"]) for r in counts.groupBy("n").count().collect()} == {(200_000, 1), (1, 125_000), (2, 125_000)}
    # 575,000 rows are counted in three shares, and nothing is grouped before they are dealt out.
    plan = counts._jdf.queryExecution().executedPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(plan) if "REPARTITION_BY_NUM" in line)
    assert ", 3), REPARTITION_BY_NUM" in plan[dealt] and not any("Aggregate" in line for line in plan[dealt:])


def _exact(con, sql):
    return {tuple(r[:-1]): r[-1] for r in con.sql(sql).fetchall()}
