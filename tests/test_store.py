"""The table store: versions, atomic month rewrites, races, drops and appends."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from lineledger.sources import TableStore
from lineledger.sources.store import StoreError

SCHEMA = StructType(
    [StructField("k", StringType()), StructField("v", LongType()), StructField("MES", DateType())]
)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))


def _rows(df):
    return sorted((r.k, r.v, r.MES) for r in df.collect())


def test_create_only_if_absent(spark):
    st = _store(spark)
    assert st.create_if_absent("t", SCHEMA, partition_by="MES")
    assert not st.create_if_absent("t", StructType([StructField("x", LongType())]), partition_by=None)
    assert st.schema("t") == SCHEMA and st.read("t").count() == 0


def test_rewrite_touches_only_listed_months(spark):
    st = _store(spark)
    st.create_if_absent("t", SCHEMA, partition_by="MES")
    sep, oct_ = dt.date(2024, 9, 1), dt.date(2024, 10, 1)
    st.rewrite_partitions("t", spark.createDataFrame([("a", 1, sep), ("b", 2, oct_)], SCHEMA), ["2024-09-01", "2024-10-01"])
    st.rewrite_partitions("t", spark.createDataFrame([("c", 3, oct_)], SCHEMA), ["2024-10-01"])
    assert _rows(st.read("t")) == [("a", 1, sep), ("c", 3, oct_)]
    st.rewrite_partitions("t", spark.createDataFrame([], SCHEMA), ["2024-10-01"])
    assert st.partitions("t") == ["2024-09-01"]


def test_rows_outside_the_listed_months_are_rejected_and_invisible(spark):
    st = _store(spark)
    st.create_if_absent("t", SCHEMA, partition_by="MES")
    before = st.version("t")
    with pytest.raises(StoreError, match="outside"):
        st.rewrite_partitions("t", spark.createDataFrame([("a", 1, dt.date(2024, 9, 1))], SCHEMA), ["2024-10-01"])
    assert st.version("t") == before and st.read("t").count() == 0


def test_stale_writer_loses_the_race(spark):
    st = _store(spark)
    st.create_if_absent("t", SCHEMA, partition_by="MES")
    entry = st._latest("t")
    st.delete_partitions("t", [])
    with pytest.raises(StoreError, match="another writer"):
        st._commit("t", entry, entry["version"])


def test_superseded_folders_stay(spark):
    st = _store(spark)
    df = spark.createDataFrame([("a", 1, dt.date(2024, 9, 1))], SCHEMA)
    st.replace("t", df)
    (old,) = st.commits("t")[""]
    st.replace("t", df)
    assert os.path.isdir(f"{st.root}/t/commit={old}".replace("file:", "")) and st.commits("t")[""] != [old]
    assert st.read("t").count() == 1


def test_drop_then_recreate_with_new_columns(spark):
    st = _store(spark)
    st.replace("t", spark.createDataFrame([("a", 1, dt.date(2024, 9, 1))], SCHEMA), partition_by="MES")
    assert st.drop("t") and not st.exists("t")
    with pytest.raises(StoreError):
        st.read("t")
    wider = StructType(SCHEMA.fields[:2] + [StructField("w", StringType())] + SCHEMA.fields[2:])
    assert st.create_if_absent("t", wider, partition_by="MES")
    assert st.read("t").columns == ["k", "v", "w", "MES"] and st.read("t").count() == 0


def test_append_keeps_markers(spark):
    st = _store(spark)
    st.create_if_absent("q", SCHEMA)
    for i in range(3):
        st.append("q", spark.createDataFrame([(f"r{i}", i, None)], SCHEMA), markers={"stream:q": i})
    assert st.markers("q") == {"stream:q": 2}
    assert st.read("q").count() == 3


def test_schema_mismatch_is_reported(spark):
    st = _store(spark)
    st.create_if_absent("t", SCHEMA, partition_by="MES")
    with pytest.raises(StoreError, match="no longer match"):
        st.check_columns("t", spark.createDataFrame([("a", "x", dt.date(2024, 9, 1))], "k STRING, v STRING, MES DATE"))
