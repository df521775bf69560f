"""Streaming jobs.

Sources are Parquet folders (or single files) read with the file stream
source; every job keeps its progress in a checkpoint folder, so a restarted
job resumes after the last completed batch.

Two kinds of sink are used:

* Deduplicating jobs (router sightings, decoders) append to a Parquet file
  sink, whose own commit log makes the output exactly-once.
* Keyed jobs (newest base row, enriched history, router activity, late-row
  routing) merge each micro-batch into a table of the ``TableStore`` inside
  ``foreachBatch``.  The batch id is committed in the same log entry as the
  data, so a batch replayed after a failure is recognised and skipped.  A new
  checkpoint is a new stream: it starts over and skips nothing.

Each function processes what is available and returns when it is consumed
(``availableNow``); with ``every`` (e.g. ``"1 minute"``) the same query keeps
running on a processing-time trigger instead.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from lineledger.config import Family, RunWindow
from lineledger.functions import month_of, nulls_last_key, try_compact_date
from lineledger.operators import first_per_key, upsert
from lineledger.operators.relational import orderable
from lineledger.plans import snapshot as snap
from lineledger.plans.history import history_schema
from lineledger.plans import staging
from lineledger.sources import Sources, TableStore


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source wants a folder or a glob; a single file becomes a glob that
    matches exactly that file (its last character as a one-letter class).
    """
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet folder or file as a stream with the stored schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


@dataclass
class StreamRun:
    """A started streaming job: its output schema and its query.

    Run to the end (the default), the query has finished when this is
    returned; with ``every`` the query keeps running on that interval and the
    caller stops it.
    """

    schema: StructType
    query: StreamingQuery


def _run(writer, checkpoint: str, schema: StructType, every: str | None) -> StreamRun:
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=every).start()
    return StreamRun(schema, query)


def _marker(store: TableStore, stream: str, checkpoint: str) -> str:
    """Names a stream's progress after the id in its checkpoint, since a new checkpoint counts from 0 again."""
    return f"stream:{stream}:{json.loads(store.read_text(f'{checkpoint}/metadata'))['id']}"


def _applied(store: TableStore, table: str, marker: str, batch_id: int) -> bool:
    return store.markers(table).get(marker, -1) >= batch_id


def _months(df: DataFrame) -> list[str]:
    # One value per month touched by the batch: a bounded, tiny collect.
    return sorted(r[0].isoformat() for r in df.select("MES").distinct().collect() if r[0] is not None)


# -- deduplicating jobs ------------------------------------------------------


def routers_stream(
    spark: SparkSession,
    family: Family,
    router_path: str,
    sink: str,
    checkpoint: str,
    window: RunWindow,
    every: str | None = None,
) -> StreamRun:
    """Maintain the distinct monthly router sightings in a Parquet sink.

    The batch definition is reused as is: on a stream its ``distinct`` becomes
    a stateful deduplication, so a tuple seen again in a later batch adds no row.
    """
    stream = read_stream(spark, router_path)
    src = Sources(spark).with_table(family.router_table, stream)
    out = staging.routers(family, src, window)
    return _run(
        out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, out.schema, every
    )


def decoders_stream(
    spark: SparkSession,
    families: Sequence[tuple[Family, str]],
    sink: str,
    checkpoint: str,
    window: RunWindow,
    every: str | None = None,
) -> StreamRun:
    """Maintain the distinct decoders of several families (FAMILY first) in one sink."""
    frames = []
    for fam, path in families:
        src = Sources(spark).with_table(fam.tv_table, read_stream(spark, path))
        dec = staging.decoders(fam, src, window)
        frames.append(dec.select(F.lit(fam.name).alias("FAMILY"), *dec.columns))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return _run(
        out.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint, out.schema, every
    )


# -- keyed jobs ----------------------------------------------------------------


def router_activity_stream(
    spark: SparkSession,
    router_path: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    start: dt.date,
    every: str | None = None,
) -> StreamRun:
    """Days seen and days active per router code and month, updated per batch.

    The streaming aggregation keeps, per code and month, the set of days seen
    and the set of active days (at most one month of days each); every batch
    emits the updated groups, which replace their rows in the table.  A NULL
    code is one group, so the merge matches keys NULL-safely.
    """
    stream = read_stream(spark, router_path).where(F.col("data_day_dt") >= F.lit(start))
    active_day = F.when(F.col("active_router_lg") == F.lit(True), F.col("data_day_dt"))
    agg = stream.groupBy(F.col("provcode_id").alias("PROVCODE_ID"), month_of("data_day_dt").alias("MES")).agg(
        F.collect_set("data_day_dt").alias("days"), F.collect_set(active_day).alias("active_days")
    )
    schema = StructType.fromDDL("PROVCODE_ID STRING, MES DATE, DAYS_SEEN BIGINT, ACTIVE_DAYS BIGINT")
    store.create_if_absent(table, schema, partition_by="MES")

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(store, table, checkpoint)
        if _applied(store, table, marker, batch_id):
            return
        rows = batch.select(
            "PROVCODE_ID",
            "MES",
            F.size("days").cast("long").alias("DAYS_SEEN"),
            F.size("active_days").cast("long").alias("ACTIVE_DAYS"),
        ).persist()
        try:
            months = _months(rows)
            version = store.version(table)
            target = store.read(table, partitions=months)
            merged = upsert(
                target, rows, ["PROVCODE_ID", "MES"], ["DAYS_SEEN", "ACTIVE_DAYS"], check=False, null_safe=True
            )
            store.rewrite_partitions(table, merged, months, markers={marker: batch_id}, read_version=version)
        finally:
            rows.unpersist()

    return _run(agg.writeStream.outputMode("update").foreachBatch(apply), checkpoint, schema, every)


def latest_schema(base_schema: StructType) -> StructType:
    """Base columns followed by ``MES`` and ``PK``."""
    return StructType(
        list(base_schema.fields) + [StructField("MES", DateType(), True), StructField("PK", StringType(), True)]
    )


def _keep_newest(
    family: Family, batch: DataFrame, kept: DataFrame, window: RunWindow, base_columns: list[str]
) -> DataFrame:
    """Newest row per (PK, MES) over the rows kept so far and a batch's qualifying rows.

    Taking the first row is associative, so ranking the batch and the kept rows
    together gives the same winner as ranking every row ever seen.
    """
    fresh = snap.qualifying_base(family, batch, window).select(*base_columns, "MES", "PK")
    both = kept.select(*base_columns, "MES", "PK").unionByName(fresh)
    return first_per_key(both, ["PK", "MES"], snap.base_order(base_columns, both))


def newest_rows(store: TableStore, table: str) -> DataFrame:
    """The newest row per line and month of a table that ``base_latest_stream`` fills."""
    rows = store.read(table)
    base_columns = [c for c in rows.columns if c not in ("MES", "PK")]
    return first_per_key(rows, ["PK", "MES"], snap.base_order(base_columns, rows))


def base_latest_stream(
    spark: SparkSession,
    family: Family,
    base_path: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    window: RunWindow,
    every: str | None = None,
    closes_after: str | None = None,
    fold: int = 20,
) -> StreamRun:
    """Keep the newest qualifying base row per line and month as base rows stream in.

    The newest rows live in Spark's state store.  A batch adds only the rows of the lines it touches to the table, so a
    few late rows never rewrite a month.  ``newest_rows`` picks the newest of them; a month with more than ``fold`` additions is reduced to
    these.  Months stay open, and late rows always count, unless ``closes_after`` (such as ``"60 days"``, from the month's first day)
    closes them: then the state forgets a month once the stream is that far ahead, and later rows for it are ignored.
    """
    stream = read_stream(spark, base_path)
    base_columns = list(stream.columns)
    schema = latest_schema(stream.schema)
    store.create_if_absent(table, schema, partition_by="MES")
    rows = snap.qualifying_base(family, stream, window).withColumn("month", F.col("MES").cast("timestamp"))
    if closes_after:
        rows = rows.withWatermark("month", closes_after)
    others = [F.col(c) for c in orderable(stream, base_columns) if c != "fecha_datos"]
    rank = nulls_last_key([-F.col("fecha_datos"), *others])
    newest = rows.groupBy("month", "PK").agg(F.min_by(F.struct(*base_columns, "MES"), rank).alias("row"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(store, table, checkpoint)
        if not _applied(store, table, marker, batch_id):
            store.append(table, batch.select("row.*", "PK"), markers={marker: batch_id})
        spread = [month for month, commits in store.commits(table).items() if len(commits) > fold]
        if spread:
            version = store.version(table)
            kept = newest_rows(store, table).where(F.col("MES").isin(*[dt.date.fromisoformat(m) for m in spread]))
            store.rewrite_partitions(table, kept, spread, read_version=version)

    return _run(newest.writeStream.outputMode("update").foreachBatch(apply), checkpoint, schema, every)


def history_upsert_stream(
    spark: SparkSession,
    family: Family,
    base_path: str,
    static: Sources,
    store: TableStore,
    table: str,
    checkpoint: str,
    window: RunWindow,
    every: str | None = None,
) -> StreamRun:
    """Merge arriving base rows, enriched, into a history keyed by (PK, MES).

    Services, routers and decoders are static: their reduced lookups are
    stored once before the stream starts.  For every (PK, MES) a batch touches,
    the row is recomputed from the newest base row and replaced whole.
    """
    stream = read_stream(spark, base_path)
    merge = history_merger(family, stream.schema, static, store, table, checkpoint, window)
    return _run(stream.writeStream.foreachBatch(merge), checkpoint, history_schema(stream.schema), every)


def history_merger(
    family: Family, base_schema: StructType, static: Sources, store: TableStore, table: str, checkpoint: str, window: RunWindow
) -> Callable[[DataFrame, int], None]:
    """A function of (batch, its number) that merges base rows, enriched, into the history ``table``."""
    base_columns = base_schema.fieldNames()
    srb, decb = snap.snapshot_lookups(family, static, window)
    store.replace(f"{table}__service_routers", srb)
    store.replace(f"{table}__decoders", decb)
    lookups = (store.read(f"{table}__service_routers"), store.read(f"{table}__decoders"))
    store.create_if_absent(table, history_schema(base_schema), partition_by="MES")

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(store, table, checkpoint)
        if _applied(store, table, marker, batch_id):
            return
        batch = batch.persist()
        try:
            months = _months(snap.qualifying_base(family, batch, window))
            if months:
                version = store.version(table)
                kept = store.read(table, partitions=months)
                newest = _keep_newest(family, batch, kept, window, base_columns)
                rows = snap.enrich(family, newest, lookups, base_columns)
                store.rewrite_partitions(table, rows, months, markers={marker: batch_id}, read_version=version)
        finally:
            batch.unpersist()

    return apply


def late_quarantine_stream(
    spark: SparkSession,
    family: Family,
    base_path: str,
    static: Sources,
    store: TableStore,
    quarantine: str,
    table: str,
    checkpoint: str,
    window: RunWindow,
    every: str | None = None,
) -> StreamRun:
    """Route base rows that arrive after their month closed to a quarantine table, and merge the others.

    A row is late when ``load_ts`` is on or after the first instant of the
    month after its snapshot day; rows whose day is NULL or not a date go to
    the quarantine too.  On-time rows are merged into the history ``table`` as
    ``history_upsert_stream`` does.
    """
    stream = read_stream(spark, base_path)
    month = month_of(try_compact_date("fecha_datos"))
    closed = F.add_months("MES", 1).cast("timestamp_ntz")
    late = F.col("MES").isNull() | F.coalesce(F.col("load_ts") >= closed, F.lit(False))
    schema = StructType(list(stream.schema.fields) + [StructField("MES", DateType(), True)])
    store.create_if_absent(quarantine, schema)
    merge = history_merger(family, stream.schema, static, store, table, checkpoint, window)

    def apply(batch: DataFrame, batch_id: int) -> None:
        marker = _marker(store, quarantine, checkpoint)
        tagged = batch.withColumn("MES", month).withColumn("__late", late).persist()
        try:
            if not _applied(store, quarantine, marker, batch_id):
                store.append(quarantine, tagged.where("__late").drop("__late"), markers={marker: batch_id})
            merge(tagged.where("NOT __late").select(*batch.columns), batch_id)
        finally:
            tagged.unpersist()

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, schema, every)
