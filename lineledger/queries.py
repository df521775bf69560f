"""Named jobs over a folder of source tables, for the standard scenario.

Each function takes a SparkSession and the folder holding the six source
tables (``<name>.parquet``) and returns a DataFrame.  They run the library's
jobs with the scenario's fixed dates, start 2024-09-01 and run date
2024-12-18 (history jobs also replay a backfill on 2024-12-10 first), so that
results are reproducible and can be compared with the reference SQL kept next
to each job.  Jobs that store tables write them in a fresh folder under the
session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger import streaming as ST
from lineledger.config import GMM, GMM_BRANDS, KRTV, KRTV_BRANDS, Family, RunWindow
from lineledger.operators import stack_by_name
from lineledger.plans import daily_load as D
from lineledger.plans import device_loss as DL
from lineledger.plans import equipment as E
from lineledger.plans import groups as G
from lineledger.plans import history as H
from lineledger.plans import lifetimes as L
from lineledger.plans import near_codes as N
from lineledger.plans import quality
from lineledger.plans import reports as R
from lineledger.sources import SOURCE_TABLES, Sources, TableStore, workspace_root
from lineledger.sources.store import new_commit_id

SCENARIO = RunWindow(start=dt.date(2024, 9, 1), run_date=dt.date(2024, 12, 18))
# Run date of the backfill that seeds the history before a daily refresh.
BACKFILL_DATE = dt.date(2024, 12, 10)


def _sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)


def _replaced(spark: SparkSession, table: str, family: Family, rows: DataFrame) -> DataFrame:
    """Stores ``rows`` as the family's table and returns what was stored."""
    store, name = fresh_store(spark), H.table_names(family)[table]
    store.replace(name, rows, partition_by="MES" if table == "snapshot" else None)
    return store.read(name)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per family, the snapshot rows in the slice a refresh merges, counted while the snapshot is stored."""
    store = fresh_store(spark)
    runs = [_run(spark, source_dir, store, family) for family in (GMM, KRTV)]
    for run in runs:
        run.stage()
    return stack_by_name([run.audit() for run in runs])


# -- history scenarios -------------------------------------------------------


def fresh_store(spark: SparkSession) -> TableStore:
    """A new, empty table store under the session's checkpoint directory."""
    return TableStore(spark, f"{workspace_root(spark)}/lineledger-{new_commit_id()}")


def _run(spark, source_dir, store, family, run_date=None) -> H.FamilyRun:
    window = SCENARIO if run_date is None else SCENARIO.with_run_date(run_date)
    return H.FamilyRun(family, _sources(spark, source_dir), store, window)


def ensure_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the empty GMM history (once) and return its rows: none."""
    store = fresh_store(spark)
    base = _sources(spark, source_dir).table("customer_base")
    name = H.table_names(GMM)["history"]
    H.ensure_history(store, name, base.schema)
    H.ensure_history(store, name, base.schema)
    return store.read(name)


def _backfill(spark, source_dir, family, run_date=None, store=None):
    store = store or fresh_store(spark)
    _run(spark, source_dir, store, family, run_date).run("backfill")
    return store


def history_backfill_gmm(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the GMM history: every month of the window."""
    store = _backfill(spark, source_dir, GMM)
    return store.read(H.table_names(GMM)["history"])


def history_backfill_krtv(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the KRTV history: every month of the window."""
    store = _backfill(spark, source_dir, KRTV)
    return store.read(H.table_names(KRTV)["history"])


def _daily(spark, source_dir, family, store=None):
    store = _backfill(spark, source_dir, family, BACKFILL_DATE, store)
    _run(spark, source_dir, store, family).run("current")
    return store


def daily_refresh_gmm(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMM daily refresh on 2024-12-18 over a history backfilled on 2024-12-10."""
    store = _daily(spark, source_dir, GMM)
    return store.read(H.table_names(GMM)["history"])


def daily_refresh_krtv(spark: SparkSession, source_dir: str) -> DataFrame:
    """KRTV daily refresh on 2024-12-18 over a history backfilled on 2024-12-10."""
    store = _daily(spark, source_dir, KRTV)
    return store.read(H.table_names(KRTV)["history"])


def daily_refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both family refreshes with one run date, then the unified table."""
    store = fresh_store(spark)
    src = _sources(spark, source_dir)
    H.run_families((GMM, KRTV), src, store, SCENARIO.with_run_date(BACKFILL_DATE), mode="backfill")
    return H.refresh_all((GMM, KRTV), src, store, SCENARIO)


def unified_history_by_family_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per family and month of the published table and of both histories, after a scheduled run."""
    store = fresh_store(spark)
    src = _sources(spark, source_dir)
    H.run_families((GMM, KRTV), src, store, SCENARIO.with_run_date(BACKFILL_DATE), mode="backfill")
    unified = H.refresh_all((GMM, KRTV), src, store, SCENARIO)
    stored = R.labelled([(f.name, store.read(H.table_names(f)["history"])) for f in (GMM, KRTV)])
    return R.unified_by_family_month(unified, stored, {"GMM": GMM_BRANDS, "KRTV": KRTV_BRANDS})


def unified_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both backfilled histories published as one stacked table."""
    store = fresh_store(spark)
    names = H.run_families((GMM, KRTV), _sources(spark, source_dir), store, SCENARIO, mode="backfill")
    return H.unify(store, names)


def history_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload October and November of a GMM history from a fresh snapshot."""
    store = _backfill(spark, source_dir, GMM, BACKFILL_DATE)
    run = _run(spark, source_dir, store, GMM)
    return run.reload(dt.date(2024, 10, 1), dt.date(2024, 11, 30))


def delete_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete October and November from a backfilled GMM history."""
    store = _backfill(spark, source_dir, GMM)
    name = H.table_names(GMM)["history"]
    H.delete_period(store, name, dt.date(2024, 10, 1), dt.date(2024, 11, 30))
    return store.read(name)


def restart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A GMM refresh stopped after writing its files, then run again to the end."""
    store = _backfill(spark, source_dir, GMM, BACKFILL_DATE)
    run = _run(spark, source_dir, store, GMM)
    try:
        run.run("current", stop_after="history_write")
    except H.RefreshStopped:
        pass
    return run.run("current")


def daily_replay_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The GMM history as daily refreshes from 2024-11-01 to 2024-12-18 leave it."""
    store = fresh_store(spark)
    return H.replay_daily(
        GMM, _sources(spark, source_dir), store, SCENARIO.start, dt.date(2024, 11, 1), SCENARIO.run_date
    )


def month_close_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The run of 2025-01-03: December reloaded in full, January loaded, and the unified table published by name.

    Sources are read as named tables.  Before, both histories and the published table are as the run of 2024-12-18 left them.
    """
    run = new_commit_id().replace("-", "_")
    views = [f"raw_{run}_{name}" for name in SOURCE_TABLES]
    for name, view in zip(SOURCE_TABLES, views):
        spark.read.parquet(f"{source_dir}/{name}.parquet").createOrReplaceTempView(view)
    src, store, published = Sources(spark, catalog=f"raw_{run}_"), fresh_store(spark), f"unified_history_{run}"
    H.refresh_all((GMM, KRTV), src, store, SCENARIO, mode="backfill")
    store.export(H.UNIFIED, published)
    H.close_month((GMM, KRTV), src, store, SCENARIO.with_run_date(dt.date(2025, 1, 3)))
    store.export(H.UNIFIED, published)
    for view in views:
        spark.catalog.dropTempView(view)
    return spark.table(published).select(*store.schema(H.UNIFIED).fieldNames())


def rebuild_for_new_shard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both histories recreated from all base shards, the later of which brings a column, and published again."""
    src, store = _sources(spark, source_dir), fresh_store(spark)
    H.run_families((GMM, KRTV), src, store, SCENARIO, mode="backfill")
    shards = src.table("customer_base").unionByName(spark.read.parquet(f"{source_dir}/base_shard_2025.parquet"), allowMissingColumns=True)
    return H.rebuild_all((GMM, KRTV), src.with_table("customer_base", shards), store, SCENARIO.with_run_date(dt.date(2025, 2, 10)))


def daily_load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the load of 2024-12-18 adds to or replaces in both stored snapshots, late rows included."""
    src, store = _sources(spark, source_dir), fresh_store(spark)
    day = dt.datetime.combine(SCENARIO.run_date, dt.time())
    changes = []
    for family in (GMM, KRTV):
        D.start_snapshot(family, src, store, SCENARIO, day)
        changes.append((family.name, D.take_in_load(family, src, store, SCENARIO, day + dt.timedelta(days=1))))
    return R.labelled(changes)


def missed_brand_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unified table after the lines of a brand that the GMM list misspells were added to every month."""
    src, store = _sources(spark, source_dir), fresh_store(spark)
    H.run_families((GMM, KRTV), src, store, SCENARIO, mode="backfill")
    H.add_brands(GMM, ("PEPEPHONE",), src, store, SCENARIO)
    return H.publish(store)


def history_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """(PK, MES) pairs where the refreshed history differs from a fresh backfill."""
    refreshed = daily_refresh_gmm(spark, source_dir)
    backfilled = history_backfill_gmm(spark, source_dir)
    return H.compare_histories(refreshed, backfilled)


def history_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """(PK, MES) pairs stored more than once in the unified history after a refresh."""
    return H.repeated_keys(daily_refresh_all(spark, source_dir))



# -- reports -----------------------------------------------------------------

# Months the scenario's reports cover and the range movement reports compare.
FIRST_COMPARED = dt.date(2024, 10, 1)
LAST_COMPARED = dt.date(2024, 12, 1)


def router_activity_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days seen and days active per GMM router code and month."""
    return R.router_activity_monthly(_sources(spark, source_dir).table("router_gmm"), SCENARIO.start)


def history_partition_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, lines and NULL-key rows per family and month of the backfilled histories."""
    store = fresh_store(spark)
    H.run_families((GMM, KRTV), _sources(spark, source_dir), store, SCENARIO, mode="backfill")
    stored = R.labelled([(f.name, store.read(H.table_names(f)["history"])) for f in (GMM, KRTV)])
    return R.history_partition_sizes(stored)


def base_services_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines found in the customer base, in the fixed services, or in both, per family, brand and month."""
    src = _sources(spark, source_dir)
    return E.base_services_reconciliation(src.table("customer_base"), src.table("services"), SCENARIO)


def device_history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Router and decoder last seen up to each line's snapshot day, per line and month."""
    src = _sources(spark, source_dir)
    return R.labelled([(f.name, E.device_history_as_of(f, src, SCENARIO)) for f in (GMM, KRTV)])


def routers_to_recover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routers still seen after their fixed service ended and not in use again."""
    src = _sources(spark, source_dir)
    return R.labelled([(f.name, E.routers_to_recover(f, src, SCENARIO.start)) for f in (GMM, KRTV)])


def _sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _sources(spark, source_dir)
    return R.router_sightings(src.table("router_gmm"), src.table("router_krtv"))


def router_first_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sighting and owners per family and router code."""
    return R.router_first_last_seen(_sightings(spark, source_dir))


def routers_multi_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Router codes reported with more than one model since the start."""
    return R.routers_multi_model(_sightings(spark, source_dir), SCENARIO.start)


def late_base_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows per month loaded after the month closed."""
    return R.late_base_rows(_sources(spark, source_dir).table("customer_base"))


def brand_list_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base brand values that no family accepts."""
    return R.brand_list_check(_sources(spark, source_dir).table("customer_base"))


def telemetry_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored against distinct rows for each source table."""
    src = _sources(spark, source_dir)
    names = ("customer_base", "services", "router_gmm", "router_krtv", "tv_gmm", "tv_krtv")
    return R.telemetry_repeats([(n, src.table(n)) for n in names])


def validate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of values that would stop the refresh; raises if one would."""
    src = _sources(spark, source_dir)
    checks = quality.source_checks(src.table("customer_base"), src.table("services"), SCENARIO.start)
    return quality.require_clean_sources(spark, checks)


def read_base_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer-base shard read as one table, columns aligned by name."""
    return _sources(spark, source_dir).table("customer_base")


def line_history_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods without a change in both backfilled histories, per line."""
    store = fresh_store(spark)
    H.run_families((GMM, KRTV), _sources(spark, source_dir), store, SCENARIO, mode="backfill")
    return L.line_history_periods(R.labelled([(f.name, store.read(H.table_names(f)["history"])) for f in (GMM, KRTV)]))


def device_swap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services whose router changed between two months, and whether a work order documents it."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return L.device_swap_audit(read("port_readings"), read("swap_orders"))


def device_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated share of routers and decoders still in use after each number of months, per model."""
    src = _sources(spark, source_dir)
    seen = L.device_sightings(*(src.table(t) for t in ("router_gmm", "router_krtv", "tv_gmm", "tv_krtv")))
    return L.device_survival(seen, SCENARIO.start, dt.date(2024, 12, 31))


# -- streaming ---------------------------------------------------------------


def _stream_folder(spark: SparkSession) -> str:
    return f"{workspace_root(spark)}/lineledger-{new_commit_id()}"


def stream_routers_gmm(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMM monthly router sightings maintained from router telemetry read as a stream."""
    root = _stream_folder(spark)
    run = ST.routers_stream(
        spark, GMM, f"{source_dir}/router_gmm.parquet", f"{root}/routers", f"{root}/_checkpoint", SCENARIO
    )
    return spark.read.schema(run.schema).parquet(f"{root}/routers")


def stream_decoders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct decoders of both families maintained from TV telemetry streams."""
    root = _stream_folder(spark)
    run = ST.decoders_stream(
        spark,
        [(GMM, f"{source_dir}/tv_gmm.parquet"), (KRTV, f"{source_dir}/tv_krtv.parquet")],
        f"{root}/decoders",
        f"{root}/_checkpoint",
        SCENARIO,
    )
    return spark.read.schema(run.schema).parquet(f"{root}/decoders")


def stream_router_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days seen and active per GMM router code and month, from a stream."""
    store = fresh_store(spark)
    ST.router_activity_stream(
        spark, f"{source_dir}/router_gmm.parquet", store, "router_activity", f"{store.root}/_checkpoint", SCENARIO.start
    )
    return store.read("router_activity")


def stream_base_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest qualifying GMM base row per line and month, kept up to date from a stream."""
    store = fresh_store(spark)
    ST.base_latest_stream(
        spark, GMM, f"{source_dir}/customer_base.parquet", store, "gmm_latest", f"{store.root}/_checkpoint", SCENARIO
    )
    return ST.newest_rows(store, "gmm_latest")


def stream_service_month_routers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fixed services with the routers seen in the same month, or with none, from three streams."""
    root = _stream_folder(spark)
    routers = [(family, f"{source_dir}/{family.router_table}.parquet") for family in (GMM, KRTV)]
    ST.service_routers_stream(spark, f"{source_dir}/services.parquet", routers, root, SCENARIO)
    return ST.service_month_routers(spark, root)


def stream_history_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """GMM history merged continuously from streamed base rows and static lookups."""
    store = fresh_store(spark)
    ST.history_upsert_stream(
        spark,
        GMM,
        f"{source_dir}/customer_base.parquet",
        _sources(spark, source_dir),
        store,
        "gmm_history",
        f"{store.root}/_checkpoint",
        SCENARIO,
    )
    return store.read("gmm_history")


def stream_late_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base rows routed to quarantine because they arrived after their month closed."""
    store = fresh_store(spark)
    ST.late_quarantine_stream(
        spark, GMM, f"{source_dir}/customer_base.parquet", _sources(spark, source_dir), store, "quarantine", "history",
        f"{store.root}/_checkpoint", SCENARIO,
    )
    return store.read("quarantine")
