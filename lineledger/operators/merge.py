"""Keyed merge (MERGE INTO ... WHEN MATCHED UPDATE / WHEN NOT MATCHED INSERT).

Parquet has no row-level update, so the merge is composed from one full outer
join on the key:

* matched target rows take the listed columns from their source row, chosen
  with an explicit match marker so that a NULL in the source overwrites a value
  (``coalesce`` would keep the old value instead);
* source rows whose key matches no target row are appended whole;
* every other target row is kept unchanged.

Keys compare with ``=``: a NULL key part never matches, so NULL-key source rows
are always inserted, as standard MERGE does.  Rows with a NULL key part bypass
the join altogether.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCHED = "__matched"
_IN_TARGET = "__in_target"


class MergeConflict(ValueError):
    """Several source rows would update the same target row."""


def _equal(a, b, null_safe: bool):
    return a.eqNullSafe(b) if null_safe else a == b


def check_single_match(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any target row would be matched by more than one source row.

    Only keys repeated in the source are joined back to the target, so the
    check shuffles source keys once and touches the target only through a
    semi-join on that (normally empty) set.
    """
    not_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        not_null = term if not_null is None else not_null & term
    repeated = (
        source.where(not_null).groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    )
    clash = repeated.join(target.select(*keys), list(keys), "left_semi")
    rows = clash.limit(1).collect()
    if rows:
        raise MergeConflict(
            f"several source rows match the target row with key {rows[0].asDict()}"
        )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    check: bool = True,
    null_safe: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the merged rows.

    The result has the target's columns in the target's order; the source is
    bound by name and must carry every target column.  With ``null_safe`` a
    NULL key part matches NULL, for tables whose NULL key is one group.
    """
    columns = target.columns
    missing = [c for c in columns if c not in source.columns]
    extra = [c for c in source.columns if c not in columns]
    if missing or extra:
        raise ValueError(
            f"source and target columns differ: missing {missing}, extra {extra}"
        )
    if check:
        check_single_match(target, source, keys)

    bypass = []
    if not null_safe:
        # A row with a NULL key part matches nothing: target rows stay, source
        # rows are inserts.  They skip the join, where they would all hash to
        # one reducer per month, however many of them there are.
        has_null = None
        for k in keys:
            term = F.col(k).isNull()
            has_null = term if has_null is None else has_null | term
        bypass = [target.where(has_null), source.select(*columns).where(has_null)]
        target, source = target.where(~has_null), source.where(~has_null)

    # One full outer join on the key shuffles each side once: matched pairs
    # give updated rows, target-only rows stay, source-only rows are inserts.
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    s = source.select(*columns).withColumn(_MATCHED, F.lit(True)).alias("s")
    cond = None
    for k in keys:
        term = _equal(F.col(f"t.{k}"), F.col(f"s.{k}"), null_safe)
        cond = term if cond is None else cond & term
    in_target = F.col(f"t.{_IN_TARGET}").isNotNull()
    in_source = F.col(f"s.{_MATCHED}").isNotNull()
    out = []
    for c in columns:
        if c in update_columns:
            out.append(F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    merged = t.join(s, cond, "full_outer").select(*out)
    for rows in bypass:
        merged = merged.unionByName(rows)
    return merged
