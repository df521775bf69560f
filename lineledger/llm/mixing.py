"""Mixes sources to target weights by systematic sampling.

A source's target divided by its size is the expected number of copies of each of
its documents.  Expected copies are summed up along the source, a random offset (one
for each source) is added, and a document is emitted once for every whole number that
the sum crosses.  Documents stand in order of size, so each part of the size range
gets its share and a source's total misses its target by about one long document at most.

The running sum is built in two levels: within the parts of a range-partitioned table,
and over the totals of these parts.  A source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.common import stored, text_key

# Copies are summed as whole multiples of 2^-24, so that sums are exact and reruns agree.
UNIT = 2**24


def count_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sources: DataFrame, max_copies: int = 3) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight): all sizes, shared by weight.

    No target exceeds ``max_copies`` times its source's size; what is cut off goes to the
    others by weight, as often as needed.  In order of size / weight the sources that hit their limit come
    first, and the level that the rest reach is the highest of the levels below.
    """
    everything = Window.partitionBy(F.lit(1))
    limit = F.col("source_size") * F.lit(max_copies)
    by_ratio = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    level = sources.withColumn("level", (total - before) / after).withColumn("level", F.max("level").over(everything))
    return level.withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight"))).drop("level")


def plan_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (id, source, size, perhaps more) with ``source_size``, ``target`` and ``copies``.

    ``targets`` has source, source_size and target.  A source of size 0 yields no copies.  Further columns that
    have the name of a new one are replaced.
    """
    own = ("id", "source", "size")
    more = [c for c in docs.columns if c not in (*own, "source_size", "target", "copies")]
    docs = docs.select(*own, F.struct(F.lit(0).alias("none"), *[F.col(c).alias(f"more_{c}") for c in more]).alias("more"))
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("source"), F.lit("\0"))), F.lit(UNIT))
    rates = targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("step"), offset.alias("offset"))
    parts = stored(
        docs.repartitionByRange(F.col("source"), F.col("size"), F.col("id")).select("*", F.spark_partition_id().alias("part"))
    )
    rows = parts.join(rates, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    totals = rows.groupBy("source", "part").agg(F.sum("step").alias("total"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("of"), F.col("part").alias("in"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    along = Window.partitionBy("source", "part").orderBy("size", "id", "more")
    summed = rows.withColumn("upto", F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    end = F.col("start") + F.col("upto") + F.col("offset")
    copies = F.floor(end / UNIT) - F.floor((end - F.col("step")) / UNIT)
    return (
        summed.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
        .withColumn("copies", copies.cast("int"))
        .select(*own, *[F.col("more")[f"more_{c}"].alias(c) for c in more], "source_size", "target", "copies")
    )


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Targets for rows of (source, size): sources in code-point order, null last, take ``weights`` in turn."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    return fill_targets(sources.withColumn("weight", weight))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, or left out.

    Rows that agree in id, source and text count as one document and are taken equally often.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), text_key(F.col(text_col)).alias("body")
        )
    )
    copies = plan_copies(sized.distinct(), source_targets(sized), seed).where("copies > 0").select("id", F.col("source").alias("of"), "body", "copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key"), F.col(source_col).alias("from"), text_key(F.col(text_col)).alias("body_key"))
    same = F.col("key").eqNullSafe(F.col("id")) & F.col("from").eqNullSafe(F.col("of")) & (F.col("body_key") == F.col("body"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*")
