"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns ``points`` places on a ring of 64-bit hashes.  A document belongs to
the first point clockwise of its own hash.  Every shard has a capacity, and
capacities add up to the number of documents with at most one between them.  What a
full shard cannot take continues clockwise to the next shard with room, so the balance
is exact and most documents stay with their first shard when shards come or go.

Spark counts the documents of each arc, the driver walks that table of shards x
points rows once round the ring, and an equi-join on the arc hands every document its
shard.  Hashes of ids spread evenly over arcs, whatever their texts are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.common import stored

_HALF = 2**63


def ring_points(shards: int, points: int) -> list[tuple[int, int]]:
    """(place on the ring, shard), sorted; a shard's places depend on its own number alone."""
    place = lambda s, p: int.from_bytes(hashlib.blake2b(f"{s}/{p}".encode(), digest_size=8).digest(), "big") - _HALF
    return sorted((place(s, p), s) for s in range(shards) for p in range(points))


def allot(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(arc, first document, end, shard, slot of the first) for each run of an arc's documents.

    ``counts`` has the documents of each arc and ``owners`` the shard of each arc.  First
    every shard takes its own arcs in ring order; what it has no room for then moves on
    clockwise, one arc at a time.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, runs, waiting = [0] * shards, [], []

    def take(arc: int, start: int, end: int, shard: int) -> int:
        n = min(end - start, room[shard] - used[shard])
        if n:
            runs.append((arc, start, start + n, shard, used[shard]))
            used[shard] += n
        return start + n

    for arc, owner in enumerate(owners):
        start = take(arc, 0, counts.get(arc, 0), owner)
        if start < counts.get(arc, 0):
            waiting.append((arc, start, counts[arc]))
    for arc, start, end in waiting:
        step = arc
        while start < end:
            step = (step + 1) % len(owners)
            start = take(arc, start, end, owners[step])
    return runs


def assign_shards(docs: DataFrame, key: Column, shards: int, points: int = 64) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), which replace columns of these names.

    Shards differ by one document at most.  Rows with equal or null keys are spread
    like any others; ``docs`` should be narrow, since its rows are shuffled.
    """
    ring = ring_points(shards, points)
    # Binary search over the sorted places: the tree below has log2(shards x points) tests on each path.
    def arc_of(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low % len(ring))
        middle = (low + high) // 2
        return F.when(F.col("hash") <= ring[middle][0], arc_of(low, middle)).otherwise(arc_of(middle + 1, high))

    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(key).alias("hash"))
    order = Window.partitionBy("arc").orderBy("hash", "row")
    placed = stored(rows.withColumn("arc", arc_of(0, len(ring))).select("row", "arc", (F.row_number().over(order) - 1).alias("nth")))
    counts = {r["arc"]: r["n"] for r in placed.groupBy("arc").agg(F.count("*").alias("n")).collect()}
    runs = allot(counts, [shard for _, shard in ring], shards)
    if not runs:
        return placed.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    by_arc: dict[int, list] = {}
    for run in runs:
        by_arc.setdefault(run[0], []).append(run)
    table = docs.sparkSession.createDataFrame([(a, [x[1:] for x in r]) for a, r in by_arc.items()], "arc int, runs array<struct<start:long,end:long,to:int,base:long>>")
    run = F.filter("runs", lambda x: (x["start"] <= F.col("nth")) & (F.col("nth") < x["end"]))[0]
    return placed.join(F.broadcast(table), "arc").select("row", "nth", run.alias("run")).select(
        *kept, F.col("run.to").alias("shard"), (F.col("run.base") + F.col("nth") - F.col("run.start")).alias("slot")
    )
