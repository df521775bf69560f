"""Left join that spreads the rows of very frequent keys over many tasks.

Adaptive execution splits a skewed key only where the other side is a shuffle of its own, not where it comes straight out
of an aggregate, and never where both sides hold many rows of one key.  Here the frequent keys are found first, in one pass with a small
sketch.  Their rows are dealt out over ``SPREAD`` numbers, and each number gets its own copy of the other side's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 64
#: Keys with a larger share of the rows than this are spread, so there are at most 100 of them.
SHARE = 0.01


def heavy_keys(rows: DataFrame, key: Column, share: float = SHARE) -> list[str]:
    """Text values of ``key`` with more than ``share`` of all rows, at most 1 / share.

    The sketch counts each key up to an error of a tenth of the share, so keys near the limit may be missing or
    included.  The choice changes how a join is spread, not what it returns.
    """
    kept = int(1 / share)
    counts = rows.select(key.alias("key")).agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(key, {kept}, {64 * kept})").alias("top")).first()
    return [t["item"] for t in counts["top"] or [] if t["item"] is not None and t["count"] > share * counts["rows"]]


def spread_left_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[Column, str]], heavy: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Each row of ``left`` with the ``right`` rows whose columns equal its keys, or with NULLs.

    Columns of both sides are reached as ``left.<name>`` and ``right.<name>``, in ``keys`` as in the result.  ``keys`` pairs an expression over
    the left side with a column of the right one; the first pair holds the ``heavy`` values, whose rows are dealt out by the left columns ``by``.
    """
    same = [key == F.col(f"right.{column}") for key, column in keys]
    if heavy:
        key, column = keys[0]
        number = F.pmod(F.xxhash64(*[F.col(f"left.{c}") for c in by]), F.lit(SPREAD)).cast("int")
        copies = F.when(F.col(column).isin(*heavy), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
        right = right.withColumn("__copy", F.explode(copies))
        same.append(F.when(key.isin(*heavy), number).otherwise(0) == F.col("right.__copy"))
    return left.alias("left").join(right.alias("right"), same, "left")
