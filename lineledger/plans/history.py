"""History operations: create, merge, backfill, reload, delete, rebuild, publish.

A family history holds every customer-base column followed by the 19 history
columns, partitioned by ``MES``.  Its logical key is ``(PK, MES)``.  Merges only
ever rewrite the months present in their slice; every change is one commit of
the table store, so readers see either the old or the new month, never a half
written one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from lineledger.config import (
    BASE_KEY_PARTS,
    FAMILIES,
    HISTORY_COLUMNS,
    HISTORY_KEY,
    UPDATABLE_COLUMNS,
    Family,
    RunWindow,
    month_start,
    next_month,
)
from lineledger.functions import compact_date
from lineledger.operators import audit_row, first_per_key, load_audit, stack_by_name, upsert
from lineledger.plans.snapshot import base_order, enrich, monthly_snapshot, qualifying_base, snapshot_lookups
from lineledger.plans.staging import decoders, routers, service_routers
from lineledger.sources import Sources, TableStore

UNIFIED = "unified_history"
STEPS = ("routers", "decoders", "service_routers", "ensure_history", "snapshot", "history_write", "history_commit")


class RefreshStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def table_names(family: Family) -> dict[str, str]:
    prefix = family.name.lower()
    return {
        "routers": f"{prefix}_routers",
        "decoders": f"{prefix}_decoders",
        "service_routers": f"{prefix}_service_routers",
        "snapshot": f"{prefix}_snapshot",
        "history": f"{prefix}_history",
    }


def history_schema(base_schema: StructType) -> StructType:
    """Every base column with its type, then the 19 history columns."""
    fields = list(base_schema.fields)
    fields += [StructField(n, _parse_datatype_string(t), True) for n, t in HISTORY_COLUMNS]
    return StructType(fields)


def months_between(lo: dt.date, hi: dt.date) -> list[dt.date]:
    """Month starts m with lo <= m <= hi (a month counts by its first day)."""
    out = []
    m = month_start(lo)
    if m < lo:
        m = next_month(m)
    while m <= hi:
        out.append(m)
        m = next_month(m)
    return out


def ensure_history(store: TableStore, name: str, base_schema: StructType) -> bool:
    """Create the empty month-partitioned history if absent; True if created."""
    return store.create_if_absent(name, history_schema(base_schema), partition_by="MES")


def merge_slice(
    store: TableStore,
    name: str,
    slice_df: DataFrame,
    months: Sequence[dt.date],
    on_written: Callable[[], None] | None = None,
    unique_source: bool = False,
) -> None:
    """MERGE ``slice_df`` into the history, rewriting only ``months``.

    Matched ``(PK, MES)`` rows take the 17 updatable columns from the slice,
    NULLs included; unmatched slice rows are inserted whole; history rows the
    slice does not mention stay.  The slice must have the history's columns,
    otherwise the merge fails and the history is left as it was.  Set
    ``unique_source`` when the slice is known to hold one row per non-NULL key
    (a snapshot is, by construction) to skip the duplicate-match check.
    """
    version = store.version(name)
    store.check_columns(name, slice_df)
    keys = [m.isoformat() for m in months]
    columns = store.schema(name).fieldNames()
    source = slice_df.where(F.col("MES").isin(*[F.lit(m) for m in months])) if months else slice_df.where(F.lit(False))
    source = source.select(*columns)
    # Months the history does not hold yet take the slice's rows as they are:
    # a merge into nothing is an insert, so only months already stored are joined.
    stored = sorted(set(store.partitions(name)) & set(keys))
    if stored:
        in_stored = F.col("MES").isin(*[F.lit(dt.date.fromisoformat(k)) for k in stored])
        merged = upsert(
            store.read(name, partitions=stored),
            source.where(in_stored),
            list(HISTORY_KEY),
            list(UPDATABLE_COLUMNS),
            check=not unique_source,
        ).unionByName(source.where(~in_stored))
    else:
        merged = source
    store.rewrite_partitions(name, merged, keys, before_commit=on_written, read_version=version)


def delete_period(store: TableStore, name: str, lo: dt.date, hi: dt.date) -> list[str]:
    """Delete the months whose first day lies in [lo, hi]; returns those removed."""
    months = [p for p in store.partitions(name) if lo <= dt.date.fromisoformat(p) <= hi]
    return store.delete_partitions(name, months)


def drop_history(store: TableStore, name: str) -> bool:
    """Drop a history, e.g. before recreating it with new base columns."""
    return store.drop(name)


def unify(store: TableStore, names: Sequence[str], target: str = UNIFIED) -> DataFrame:
    """Publish every row of the named histories, stacked by name, as ``target``.

    The published table remembers which commits of each history it was made from, so only
    months that changed since then are written again, whatever changed them.  With
    other histories or columns than before, the table is replaced in full.
    """
    now = {n: store.commits(n) for n in names}
    before = store.markers(target).get("histories") if store.exists(target) else None
    if before is not None and before.keys() == now.keys():
        months = sorted({m for n in names for m in now[n].keys() | before[n].keys() if now[n].get(m) != before[n].get(m)})
        stacked = stack_by_name([store.read(n, partitions=months) for n in names])
        kinds = lambda schema: {f.name.lower(): f.dataType for f in schema.fields}
        if kinds(store.schema(target)) == kinds(stacked.schema):
            store.rewrite_partitions(target, stacked, months, markers={"histories": now})
            return store.read(target)
    store.replace(target, stack_by_name([store.read(n) for n in names]), partition_by="MES", markers={"histories": now})
    return store.read(target)


def publish(store: TableStore) -> DataFrame:
    """Publish the histories of every family that has one."""
    names = [table_names(family)["history"] for family in FAMILIES.values()]
    return unify(store, [n for n in names if store.exists(n)])


@dataclass
class FamilyRun:
    """One family's run against a table store.

    ``run(mode)`` performs the steps of the daily job in order; ``mode`` is
    ``'current'`` (merge the run date's month, the daily default) or
    ``'backfill'`` (merge every month of the window, for a first load).
    ``stop_after`` names a step after which the run raises ``RefreshStopped``;
    it lets operators stage a run partially and exercises restarts.
    """

    family: Family
    sources: Sources
    store: TableStore
    window: RunWindow
    #: Snapshot rows of the run date's month, counted while the snapshot was stored.
    current_rows: int | None = None

    @property
    def names(self) -> dict[str, str]:
        return table_names(self.family)

    def _step(self, step: str, stop_after: str | None) -> None:
        if stop_after == step:
            raise RefreshStopped(f"stopped after step {step!r}")

    def stage(self, stop_after: str | None = None) -> None:
        """Replace the staging tables and the stored snapshot."""
        fam, src, store, w, n = self.family, self.sources, self.store, self.window, self.names
        store.replace(n["routers"], routers(fam, src, w))
        self._step("routers", stop_after)
        store.replace(n["decoders"], decoders(fam, src, w))
        self._step("decoders", stop_after)
        store.replace(n["service_routers"], service_routers(fam, src, w, store.read(n["routers"])))
        self._step("service_routers", stop_after)
        ensure_history(store, n["history"], src.table("customer_base").schema)
        self._step("ensure_history", stop_after)
        snapshot = monthly_snapshot(
            fam,
            src,
            w,
            service_router_table=store.read(n["service_routers"]),
            decoder_table=store.read(n["decoders"]),
        )
        counted = Observation()
        in_month = F.count_if(F.col("MES") == F.lit(w.current_month)).alias("rows")
        store.replace(n["snapshot"], snapshot.observe(counted, in_month), partition_by="MES")
        self.current_rows = counted.get["rows"]
        self._step("snapshot", stop_after)

    def merge_months(self, mode: str) -> list[dt.date]:
        if mode == "current":
            return [self.window.current_month]
        if mode == "backfill":
            return months_between(self.window.start, self.window.run_date)
        raise ValueError(f"unknown mode {mode!r}")

    def merge(self, mode: str = "current", stop_after: str | None = None) -> None:
        """Merge the stored snapshot's months for ``mode`` into the history."""
        n = self.names
        months = self.merge_months(mode)
        slice_df = self.store.read(n["snapshot"], partitions=[m.isoformat() for m in months])

        def written() -> None:
            self._step("history_write", stop_after)

        merge_slice(self.store, n["history"], slice_df, months, on_written=written, unique_source=True)
        self._step("history_commit", stop_after)

    def run(self, mode: str = "current", stop_after: str | None = None) -> DataFrame:
        if stop_after is not None and stop_after not in STEPS:
            raise ValueError(f"unknown step {stop_after!r}; steps are {STEPS}")
        self.stage(stop_after)
        self.merge(mode, stop_after)
        return self.store.read(self.names["history"])

    def reload(self, lo: dt.date, hi: dt.date) -> DataFrame:
        """Replace the months whose first day lies in [lo, hi] with fresh snapshot rows.

        The months are removed and loaded again in one commit, so base columns
        are refreshed too and a month without snapshot rows ends up empty.
        """
        n = self.names
        self.stage()
        months = months_between(lo, hi)
        existing = {dt.date.fromisoformat(p) for p in self.store.partitions(n["history"])}
        keys = [m.isoformat() for m in sorted(set(months) | {m for m in existing if lo <= m <= hi})]
        fresh = self.store.read(n["snapshot"], partitions=keys)
        self.store.check_columns(n["history"], fresh)
        self.store.rewrite_partitions(n["history"], fresh, keys)
        return self.store.read(n["history"])

    def rebuild(self) -> DataFrame:
        """Drop the history, recreate it from the current base columns and backfill."""
        drop_history(self.store, self.names["history"])
        return self.run(mode="backfill")

    def audit(self) -> DataFrame:
        """Rows of the stored snapshot in the slice a daily refresh merges.

        They are known without reading the table where this run stored it.
        """
        if self.current_rows is not None:
            return audit_row(self.store.spark, self.current_rows, self.family.name, self.window.start, self.window.run_date)
        slice_df = self.store.read(
            self.names["snapshot"], partitions=[self.window.current_month.isoformat()]
        )
        return load_audit(slice_df, self.family.name, self.window.start, self.window.run_date)


def run_families(
    families: Sequence[Family],
    sources: Sources,
    store: TableStore,
    window: RunWindow,
    mode: str = "current",
    parallel: bool = True,
) -> list[str]:
    """Run every family's refresh with one shared window; returns the history names.

    Families share no table, so their runs are submitted from separate driver
    threads and Spark schedules their jobs side by side; a failure in one is
    raised after the others finish.
    """
    runs = [FamilyRun(fam, sources, store, window) for fam in families]
    if parallel and len(runs) > 1:
        with ThreadPoolExecutor(max_workers=len(runs)) as pool:
            futures = [pool.submit(r.run, mode) for r in runs]
            errors = [f.exception() for f in futures]
        for e in errors:
            if e is not None:
                raise e
    else:
        for r in runs:
            r.run(mode)
    return [table_names(fam)["history"] for fam in families]


def refresh_all(
    families: Sequence[Family],
    sources: Sources,
    store: TableStore,
    window: RunWindow,
    mode: str = "current",
    parallel: bool = True,
) -> DataFrame:
    """The scheduled run: refresh ``families`` with one window, then publish all stored histories."""
    run_families(families, sources, store, window, mode, parallel)
    return publish(store)


def close_month(families: Sequence[Family], sources: Sources, store: TableStore, window: RunWindow) -> DataFrame:
    """The first run of a month: reload the month before in full, load the new one, then publish.

    A daily refresh keeps the base columns of rows it has already merged, so late base
    rows of the closed month only reach the history here.
    """
    closed = month_start(window.current_month - dt.timedelta(days=1))
    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        list(pool.map(lambda family: FamilyRun(family, sources, store, window).reload(closed, window.current_month), families))
    return publish(store)


def add_brands(family: Family, brands: Sequence[str], sources: Sources, store: TableStore, window: RunWindow) -> None:
    """Add the lines of ``brands``, which the family's list left out, to every month of its history.

    Rows already stored stay as they are.  A line that a month holds already is not added again; lines with a
    NULL key can't be told apart and are added on every call.
    """
    name = table_names(family)["history"]
    version = store.version(name)
    missing = monthly_snapshot(replace(family, brands=tuple(brands)), sources, window)
    history = store.read(name)
    known = history.where(F.col("PK").isNotNull() & F.col("brand_ds").isin(*brands)).select(*HISTORY_KEY).distinct()
    store.append(name, missing.join(known, list(HISTORY_KEY), "left_anti"), read_version=version)


def rebuild_all(families: Sequence[Family], sources: Sources, store: TableStore, window: RunWindow) -> DataFrame:
    """Drop and recreate the histories from the current base columns, backfill them, then publish."""
    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        list(pool.map(lambda family: FamilyRun(family, sources, store, window).rebuild(), families))
    return publish(store)


def compare_histories(a: DataFrame, b: DataFrame) -> DataFrame:
    """Per non-NULL (PK, MES): 'only_history', 'only_backfill' or 'differs'.

    Rows equal in every column (NULLs equal) are omitted.
    """
    cols = [c for c in a.columns if c not in HISTORY_KEY]
    left = a.where(F.col("PK").isNotNull()).select(
        "PK", "MES", F.struct(*cols).alias("a"), F.lit(True).alias("in_a")
    )
    right = b.where(F.col("PK").isNotNull()).select(
        "PK", "MES", F.struct(*cols).alias("b"), F.lit(True).alias("in_b")
    )
    joined = left.join(right, ["PK", "MES"], "full_outer")
    kind = (
        F.when(F.col("in_b").isNull(), F.lit("only_history"))
        .when(F.col("in_a").isNull(), F.lit("only_backfill"))
        .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("differs"))
    )
    return joined.select("PK", "MES", kind.alias("KIND")).where(F.col("KIND").isNotNull())


def repeated_keys(history: DataFrame) -> DataFrame:
    """(PK, MES) groups holding more than one row, NULL PKs grouped together."""
    return (
        history.groupBy("PK", "MES")
        .agg(F.count(F.lit(1)).alias("ROWS"))
        .where(F.col("ROWS") > 1)
    )


def replay_daily(
    family: Family,
    sources: Sources,
    store: TableStore,
    start: dt.date,
    first_run: dt.date,
    last_run: dt.date,
) -> DataFrame:
    """Rebuild a history as daily refreshes from ``first_run`` to ``last_run`` leave it.

    One merge per run date, in date order, each merging that run's snapshot
    rows for the run's month.  Merging a row with the values it already has
    changes nothing, so a run only merges the rows that differ from the run
    before; those of all runs are worked out and stored in one pass.
    """
    n = table_names(family)
    ensure_history(store, n["history"], sources.table("customer_base").schema)
    staged = n["snapshot"] + "_changes"
    store.replace(staged, snapshot_changes(family, sources, start, first_run, last_run), partition_by="RUN_DATE")
    day = first_run
    while day <= last_run:
        rows = store.read(staged, partitions=[day.isoformat()]).drop("RUN_DATE")
        merge_slice(store, n["history"], rows, [month_start(day)], unique_source=True)
        day += dt.timedelta(days=1)
    return store.read(n["history"])


def snapshot_changes(
    family: Family, sources: Sources, start: dt.date, first_run: dt.date, last_run: dt.date
) -> DataFrame:
    """Rows that each daily run adds to or changes in the snapshot of its month, with their ``RUN_DATE``.

    Routers and services have no upper date bound, so what a line gets from them
    only changes with the columns it is matched on; decoders count from the day
    they are first seen.  Rows with a NULL key are returned for every run, since
    every merge inserts them again.
    """
    window = RunWindow(start, last_run)
    base = sources.table("customer_base")
    columns = list(base.columns)
    rows = qualifying_base(family, base, window, base_since=month_start(first_run)).withColumn(
        "RUN_DATE", F.greatest(compact_date("fecha_datos"), F.lit(first_run))
    )
    newest = first_per_key(rows, ["PK", "MES", "RUN_DATE"], base_order(columns, rows))
    line = Window.partitionBy("PK", "MES").orderBy("RUN_DATE")
    matched_on = F.struct(*BASE_KEY_PARTS)
    last_day = F.least(F.last_day("MES"), F.lit(last_run))
    periods = (
        newest.withColumn("__same", matched_on.eqNullSafe(F.lag(matched_on).over(line)))
        .where(F.col("PK").isNull() | ~F.col("__same"))
        .withColumn("__until", F.coalesce(F.date_sub(F.lead("RUN_DATE").over(line), 1), last_day))
    )
    seen = decoders_first_seen(family, sources, window).groupBy("customer_id", "brand_ds").agg(
        F.collect_list(F.struct("first_day", "DECO_MODEL")).alias("__decoders")
    )
    later = F.filter(F.col("__decoders.first_day"), lambda d: (d > F.col("RUN_DATE")) & (d <= F.col("__until")))
    changed = F.array_distinct(F.concat(F.array("RUN_DATE"), F.coalesce(later, F.array().cast("array<date>"))))
    runs = F.when(F.col("PK").isNull(), F.sequence("RUN_DATE", "__until")).otherwise(changed)
    by_then = F.filter("__decoders", lambda d: d["first_day"] <= F.col("RUN_DATE"))
    latest = (
        periods.join(seen, ["customer_id", "brand_ds"], "left")
        .withColumn("RUN_DATE", F.explode(runs))
        .withColumn("DECO_MODEL", F.array_min(F.transform(by_then, lambda d: d["DECO_MODEL"])))
    )
    service_router, _ = snapshot_lookups(family, sources, window)
    return enrich(family, latest, (service_router, None), [*columns, "RUN_DATE"]).hint("rebalance", "RUN_DATE")


def decoders_first_seen(family: Family, sources: Sources, window: RunWindow) -> DataFrame:
    """First day in the window each (customer, brand, decoder model) was seen."""
    raw = sources.table(family.tv_table)
    model = F.col("device_data.modelName") if family.name == "GMM" else F.col("deco_model")
    kept = raw.where(
        F.col("data_day_dt").between(F.lit(window.start), F.lit(window.run_date))
        & F.col("customer_id").isNotNull()
        & model.isNotNull()
    )
    return kept.groupBy("customer_id", "brand_ds", model.alias("DECO_MODEL")).agg(
        F.min("data_day_dt").alias("first_day")
    )
