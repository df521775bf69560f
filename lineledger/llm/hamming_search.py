"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: after removing the mean, learned rotations turn each vector, and
the signs are its bits.  A code is split into bytes, and each byte has an index from its
value to the codes that hold it.  If two codes of m bytes differ in fewer than
m x (r + 1) bits, at least one byte differs in r bits at most.  So looking up all byte values
within r bits finds every code in that radius.  The radius grows until enough codes lie in it;
all of these are then ranked by their true distance.

The index is built in blocks of vectors.  Queries are packed into blocks too, and each
block of vectors meets each block of queries once; tasks hold two blocks and return the
nearest few of each query, so nothing grows with the number of rows but the number of pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.common import stored

_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotations(sample: np.ndarray, rotations: int, rounds: int = 20, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(mean, matrix): the matrix joins rotations, each turned until signs lose least of the sample."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    random = np.random.RandomState(seed)
    found = []
    for _ in range(rotations):
        turn, _ = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.sign(centred @ turn).T @ centred)
            turn = (u @ v).T
        found.append(turn)
    return mean, np.hstack(found)


def encode(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    mean, matrix = model
    return np.packbits((vectors - mean) @ matrix > 0, axis=1)


class MultiIndex:
    """For each byte of the codes, the codes in order of its value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order)]

    def search(self, code: np.ndarray, enough: int) -> np.ndarray:
        """Every code within the smallest radius that holds ``enough`` codes (all, if there are fewer)."""
        seen = np.zeros(len(self.codes), dtype=bool)
        for reach in range(9):
            for order, bounds, value in zip(self.order, self.bounds, code):
                for v in np.flatnonzero(_NEAR[value] == reach):
                    seen[order[bounds[v] : bounds[v + 1]]] = True
            found = np.flatnonzero(seen)
            far = np.bitwise_count(self.codes[found] ^ code).sum(axis=1)
            complete = len(code) * (reach + 1) - 1
            if (far <= complete).sum() >= enough or len(found) == len(seen):
                radius = np.partition(far, enough - 1)[enough - 1] if len(far) > enough else len(code) * 8
                return found[far <= radius]
        return np.arange(len(seen))


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rotations: int = 4,
    enough: int = 400,
    sample_rows: int = 20_000,
    block_rows: int = 16_384,
    query_rows: int = 1024,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows nearest to each query row, itself excepted.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.  Rows with a
    null id, or a vector that is null, zero, or holds null or non-finite numbers, take no part, nor
    do vectors of another length than the most frequent one.  Codes are learned from at most
    ``sample_rows`` rows.  ``enough`` codes are ranked by distance in each block at least.
    """
    number = F.col(vector_col).cast("array<double>")
    # NaN ranks above every number in Spark, so one comparison drops it together with infinity.
    finite = F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(number, lambda x: x != 0)
    usable = vectors.where(F.col(id_col).isNotNull() & finite).select(F.col(id_col).cast("long").alias("id"), number.alias("v"), is_query.alias("asks"))
    lengths = usable.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("count"), F.count_if("asks").alias("queries")).orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    rows = usable.where(F.size("v") == lengths["n"])
    share = min(1.0, sample_rows / lengths["count"])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(2**31)) <= int(share * 2**31)).limit(sample_rows).select("v").collect()
    model = learn_rotations(np.array([r["v"] for r in sample]), rotations)

    def pack(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= size:
                every = pd.concat(held, ignore_index=True)
                yield packed(every[:size])
                held = [every[size:]]
        if sum(map(len, held)):
            yield packed(pd.concat(held, ignore_index=True))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        values = np.stack(rows["v"].to_list())
        return pd.DataFrame({"ids": [rows["id"].to_numpy(dtype=np.int64).tobytes()], "vs": [values.astype(np.float64).tobytes()]})

    as_blocks = "ids binary, vs binary"
    asking = rows.where("asks").select("id", "v").repartition(max(1, lengths["queries"] // query_rows))
    queries = stored(asking.mapInPandas(lambda b: pack(b, query_rows), as_blocks).select("*", F.monotonically_increasing_id().alias("asked")))
    # One number for each block of queries; every block of vectors is sent to all of them.
    numbers = F.array(*[F.lit(r["asked"]) for r in queries.select("asked").collect()]).cast("array<long>")
    blocks = rows.select("id", "v").mapInPandas(lambda b: pack(b, block_rows), as_blocks)
    width = lengths["n"]

    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pairs:
            for ids, vs, asking, qs in zip(batch["ids"], batch["vs"], batch["q_ids"], batch["q_vs"]):
                ids, asking = np.frombuffer(ids, dtype=np.int64), np.frombuffer(asking, dtype=np.int64)
                block, wanted = np.frombuffer(vs).reshape(-1, width), np.frombuffer(qs).reshape(-1, width)
                index, found = MultiIndex(encode(block, model)), []
                for query, vector, code in zip(asking, wanted, encode(wanted, model)):
                    near = index.search(code, enough)
                    near = near[ids[near] != query]
                    score = np.sqrt(((block[near] - vector) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], score))[:k]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[near[best]], "score": score[best]}))
                yield pd.concat(found)

    each = blocks.select("ids", "vs", F.explode(numbers).alias("asked"))
    pairs = each.join(queries.select("asked", F.col("ids").alias("q_ids"), F.col("vs").alias("q_vs")), "asked").drop("asked")
    found = pairs.mapInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
