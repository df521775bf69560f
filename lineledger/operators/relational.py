"""Relational building blocks: distinct, top-1 per key, union."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_RANK = "__rank"


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove repeated rows, NULLs comparing equal.

    Spark plans this as a partial aggregate before the shuffle and a final
    one after it, so repeated rows are collapsed map-side first.
    """
    return df.distinct()


def orderable(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Columns a sort can use: maps cannot be ordered, so they are skipped."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in columns if not _has_map(types[c])]


def _has_map(t) -> bool:
    if isinstance(t, MapType):
        return True
    if isinstance(t, ArrayType):
        return _has_map(t.elementType)
    if isinstance(t, StructType):
        return any(_has_map(f.dataType) for f in t.fields)
    return False


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ROW_NUMBER() = 1).

    NULL key values form one group, as in a window partition.  Spark inserts a
    partial top-1 (WindowGroupLimit) before the shuffle, so a hot key sends at
    most one row per map task across the network instead of all of its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(_RANK, F.row_number().over(window))
        .where(F.col(_RANK) == 1)
        .drop(_RANK)
    )


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL that binds columns by name and refuses any schema mismatch.

    A positional union silently shifts values when one side gains a column;
    binding by name with ``allowMissingColumns=False`` fails loudly instead.
    """
    if not frames:
        raise ValueError("nothing to stack")
    first = frames[0]
    names = [f.name.lower() for f in first.schema.fields]
    out = first
    for other in frames[1:]:
        theirs = [f.name.lower() for f in other.schema.fields]
        if sorted(theirs) != sorted(names):
            raise ValueError(
                f"cannot stack tables with different columns: {names} vs {theirs}"
            )
        out = out.unionByName(other, allowMissingColumns=False)
    return out
