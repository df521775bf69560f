"""A write task that dies half-way and is retried leaves every row exactly once.

Task retries need a session that allows them (``local[N,F]``), so the scenario
runs in its own Python process with its own Spark session.
"""

import os
import subprocess
import sys
import tempfile

SCRIPT = r"""
import sys

from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lineledger.sources import TableStore

spark = (
    SparkSession.builder.master("local[4,3]")
    .config("spark.ui.enabled", "false")
    .config("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    .getOrCreate()
)
spark.sparkContext.setLogLevel("OFF")
store = TableStore(spark, sys.argv[1])


def dies_once(batches):
    ctx = TaskContext.get()
    for i, batch in enumerate(batches):
        if i == 3 and ctx.partitionId() == 1 and ctx.attemptNumber() == 0:
            # Stands in for a lost executor: the first attempt of this task
            # stops after part of its rows have reached the writer.
            raise RuntimeError("task attempt lost")
        yield batch


rows = spark.range(0, 20000, numPartitions=4).select(
    F.col("id"), F.date_add(F.lit("2024-09-01").cast("date"), (F.col("id") % 3).cast("int") * 31).alias("MES")
)
flaky = rows.mapInPandas(dies_once, rows.schema)
store.replace("t_plain", flaky)
store.replace("t_months", flaky, partition_by="MES")
store.create_if_absent("t_appended", rows.schema, partition_by="MES")
store.append("t_appended", flaky)
for name in ("t_plain", "t_months", "t_appended"):
    df = store.read(name)
    print(name, df.count(), df.select("id").distinct().count())
"""


def test_retried_write_task_keeps_each_row_once():
    root = tempfile.mkdtemp(prefix="retry-test-")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo + os.pathsep + os.environ.get("PYTHONPATH", "")}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, os.path.join(root, "store")],
        cwd=repo, env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-3000:]
    lines = [line.split() for line in out.stdout.splitlines() if line.startswith("t_")]
    assert lines == [[name, "20000", "20000"] for name in ("t_plain", "t_months", "t_appended")]
