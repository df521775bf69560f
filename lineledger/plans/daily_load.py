"""Keeps a stored monthly snapshot up to date from each new load of the customer base.

Which row wins a line and month depends on the base rows alone, and the newest of the
newest is the newest of all.  So the stored winners of a month only need to meet the best rows of the new load: earlier loads
are never read again, and months that a load does not touch are neither read nor written.  Late rows reach their
month like any others.

The stored snapshot remembers up to which load time it holds the base.  A run starts from there, so a run that
stopped half way, or one that is repeated, ends in the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineledger.config import Family, RunWindow
from lineledger.functions import nulls_last_key
from lineledger.operators import upsert
from lineledger.operators.relational import orderable
from lineledger.plans.history import table_names
from lineledger.plans.snapshot import enrich, latest_per_month, snapshot_lookups
from lineledger.sources import Sources, TableStore

LOADED = "loaded_until"


def _names(family: Family) -> dict[str, str]:
    stored = table_names(family)["snapshot"]
    return {k: f"{stored}_{k}" for k in ("kept", "services", "decoders", "candidates", "changes")}


def loaded_between(base: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Base rows loaded from ``since`` on and before ``until``; rows without a load time belong to no load."""
    when = F.col("load_ts") < F.lit(until).cast("timestamp_ntz")
    return base.where(when if since is None else (F.col("load_ts") >= F.lit(since).cast("timestamp_ntz")) & when)


def start_snapshot(family: Family, sources: Sources, store: TableStore, window: RunWindow, until: dt.datetime) -> DataFrame:
    """Store the snapshot of everything loaded before ``until``, and the lookups that enrich it."""
    names = _names(family)
    services, decoders = snapshot_lookups(family, sources, window)
    store.replace(names["services"], services)
    store.replace(names["decoders"], decoders)
    base = loaded_between(sources.table("customer_base"), None, until)
    lookups = store.read(names["services"]), store.read(names["decoders"])
    rows = enrich(family, latest_per_month(family, base, window), lookups, base.columns)
    store.replace(names["kept"], rows, partition_by="MES", markers={LOADED: until.isoformat()})
    return store.read(names["kept"])


def _rank(row: str, base_columns: list[str]) -> Column:
    """Orders whole base rows as the snapshot does: newest day first, then by the other columns, NULLs last."""
    others = [F.col(f"{row}.{c}") for c in base_columns if c != "fecha_datos"]
    return nulls_last_key([-F.col(f"{row}.fecha_datos"), *others])


def take_in_load(family: Family, sources: Sources, store: TableStore, window: RunWindow, until: dt.datetime) -> DataFrame:
    """Bring the stored snapshot up to ``until`` and return the rows that were added or replaced, with ``KIND``.

    ``KIND`` is 'insert' where the line had no row in that month, or 'replace'.  The NULL keys of a month are one line.  Services, routers and decoders
    are those stored with the snapshot; after they change, ``start_snapshot`` enriches every row again.
    """
    names = _names(family)
    since = dt.datetime.fromisoformat(store.markers(names["kept"])[LOADED])
    if until < since:
        raise ValueError(f"the snapshot already holds all loads before {since}")
    if until == since and store.exists(names["changes"]):
        return store.read(names["changes"])

    load = loaded_between(sources.table("customer_base"), since, until)
    base_columns = load.columns
    store.replace(names["candidates"], latest_per_month(family, load, window), partition_by="MES")
    months = store.partitions(names["candidates"])
    ordered = orderable(load, base_columns)
    row = F.struct(*base_columns)
    new = store.read(names["candidates"]).select("PK", "MES", row.alias("new")).alias("n")
    old = store.read(names["kept"], partitions=months).select("PK", "MES", row.alias("old")).alias("o")
    same = F.col("n.PK").eqNullSafe(F.col("o.PK")) & (F.col("n.MES") == F.col("o.MES"))
    ahead = F.col("old").isNull() | (_rank("new", ordered) < _rank("old", ordered))
    kind = F.when(F.col("old").isNull(), "insert").otherwise("replace").alias("KIND")
    won = new.join(old, same, "left").where(ahead).select("new.*", "n.PK", "n.MES", kind)
    lookups = store.read(names["services"]), store.read(names["decoders"])
    changes = enrich(family, won, lookups, [*base_columns, "KIND"])
    columns = store.schema(names["kept"]).fieldNames()
    store.replace(names["changes"], changes.select(*columns, "KIND"), partition_by="MES")

    touched = store.partitions(names["changes"])
    kept = store.read(names["kept"], partitions=touched)
    values = [c for c in columns if c not in ("PK", "MES")]
    merged = upsert(kept, store.read(names["changes"]).drop("KIND"), ["PK", "MES"], values, check=False, null_safe=True)
    store.rewrite_partitions(names["kept"], merged, touched, markers={LOADED: until.isoformat()})
    return store.read(names["changes"])


def kept_snapshot(family: Family, store: TableStore) -> DataFrame:
    """The stored snapshot as the last load left it."""
    return store.read(_names(family)["kept"])
