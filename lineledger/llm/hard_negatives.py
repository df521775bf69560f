"""Hard negatives for contrastive training, found with a multiway hyperplane tree.

An anchor's positives are the rows of its label that score highest, by inner product.  Its hard
negatives are rows of other labels that score nearly as high as a positive, within a window below it.

Rows get one more coordinate that gives all of them the same norm.  A higher inner product then means a smaller
distance, so the rows within a score window lie in a ring around the anchor.  The tree follows GNAT: a node has
up to ``fanout`` split points, each row belongs to the nearest one, and every split point keeps the smallest and the largest distance
to the rows below each of its siblings.  A sibling is skipped if one of these ranges cannot meet the ring.

Split points are learned from a bounded sample, the ranges from all rows.  Leaves are compared row by row, so results
are exact.  A leaf with many rows, such as copies of one vector, is cut into parts, which different tasks read.  A task holds one
part, and the anchors that come to it stream by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.common import stored

#: Anchors compared with a part at once.
TOGETHER = 128
_MOST = float(2**31 - 1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def raised(rows: np.ndarray, square: float) -> np.ndarray:
    """Rows with a last coordinate that gives all of them the same squared norm."""
    return np.c_[rows, np.sqrt(np.maximum(square - (rows**2).sum(axis=1), 0))]


class SplitTree:
    """Split points over a sample; ``points[n]`` are those of node n and ``below[n]`` its children, leaves as -1 - leaf."""

    def __init__(self, sample: np.ndarray, leaf_share: float, fanout: int, seed: int = 1) -> None:
        self.points: list[np.ndarray] = []
        self.below: list[np.ndarray] = []
        self.shares: list[float] = []
        self.paths: list[list[tuple[int, int]]] = []
        self.ranges: list[tuple[np.ndarray, np.ndarray]] = []
        random = np.random.RandomState(seed)
        waiting: list[tuple[np.ndarray, list[tuple[int, int]]]] = [(np.arange(len(sample)), [])]
        while waiting:
            members, path = waiting.pop()
            crowded = len(members) > leaf_share * len(sample) and len(members) > 4 * fanout
            points = self._spread(sample[random.permutation(members)[: 4 * fanout]], fanout) if crowded else sample[:0]
            if len(points) < 2:
                child = -1 - len(self.paths)
                self.paths.append(path)
                self.shares.append(len(members) / max(1, len(sample)))
            else:
                child = len(self.points)
                self.points.append(points)
                self.below.append(np.zeros(len(points), dtype=np.int64))
                nearest = distances(sample[members], points).argmin(axis=1)
                waiting += [(members[nearest == i], [*path, (child, i)]) for i in range(len(points))]
            if path:
                self.below[path[-1][0]][path[-1][1]] = child

    @staticmethod
    def _spread(candidates: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` different candidates, each the farthest from those before."""
        chosen, apart = [0], distances(candidates, candidates[:1])[:, 0]
        while len(chosen) < count and apart.max() > 1e-6 * (1 + np.abs(candidates).max()):
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, distances(candidates, candidates[chosen[-1:]])[:, 0])
        return candidates[chosen]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf = np.zeros(len(rows), dtype=np.int64)
        waiting = [(0, np.arange(len(rows)))] if self.points else []
        while waiting:
            node, members = waiting.pop()
            child = self.below[node][distances(rows[members], self.points[node]).argmin(axis=1)]
            leaf[members] = -1 - child
            waiting += [(c, members[child == c]) for c in np.unique(child[child >= 0])]
        return leaf

    def reach(self, leaf: int, rows: np.ndarray) -> np.ndarray:
        """Distances of a leaf's rows to all split points on its path, side by side."""
        return np.hstack([distances(rows, self.points[node]) for node, _ in self.paths[leaf]] or [np.zeros((len(rows), 0))])

    def set_ranges(self, found: dict[int, tuple[np.ndarray, np.ndarray]]) -> None:
        """Takes the (smallest, largest) distances that ``reach`` gives over all rows of each leaf."""
        self.ranges = [(np.full((len(p),) * 2, np.inf), np.full((len(p),) * 2, -np.inf)) for p in self.points]
        for leaf, (near, far) in found.items():
            at = 0
            for node, child in self.paths[leaf]:
                end = at + len(self.points[node])
                low, high = self.ranges[node]
                low[child], high[child] = np.minimum(low[child], near[at:end]), np.maximum(high[child], far[at:end])
                at = end

    def search(self, centres: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, positions in ``centres``) where the leaf may hold rows at a distance from ``inner`` to ``outer``."""
        if not self.points:
            yield 0, np.arange(len(centres))
        waiting = [(0, np.arange(len(centres)))] if self.points else []
        while waiting:
            node, asking = waiting.pop()
            away = distances(centres[asking], self.points[node])
            for child, low, high in zip(self.below[node], *self.ranges[node]):
                least = np.maximum(away - high, low - away).max(axis=1)
                most = (away + high).min(axis=1)
                meets = asking[(least <= outer[asking]) & (most >= inner[asking])]
                if len(meets):
                    if child < 0:
                        yield int(-1 - child), meets
                    else:
                        waiting.append((int(child), meets))


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of different rows, ties by smaller id."""
    if len(scores) > 4 * count:
        # Copies of a row may fill the first places, so ties and a margin stay in.
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - 4 * count)[len(scores) - 4 * count])
    else:
        kept = np.arange(len(scores))
    order = kept[np.lexsort((ids[kept], -scores[kept]))]
    new = np.r_[True, (ids[order[1:]] != ids[order[:-1]]) | (scores[order[1:]] != scores[order[:-1]])] if len(order) else []
    found = order[new] if len(order) else order
    if len(found) < count and len(kept) < len(scores):
        order = np.lexsort((ids, -scores))
        found = order[np.r_[True, (ids[order[1:]] != ids[order[:-1]]) | (scores[order[1:]] != scores[order[:-1]])]]
    return found[:count]


class _Miner:
    """What every task needs: the tree, the sample and the two searches."""

    def __init__(self, tree: SplitTree, sample: pd.DataFrame, square: float, total: int, part_rows: int, positives: int, negatives: int, low: int, high: int) -> None:
        self.tree, self.square, self.positives, self.negatives, self.low, self.high = tree, square, positives, negatives, low, high
        self.parts = np.array([max(1, round(share * total / part_rows)) for share in tree.shares])
        self.sample = (sample["id"].to_numpy(), sample["kind"].to_numpy(), _matrix(sample["v"]))

    def place(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaf = self.tree.locate(raised(_matrix(batch["v"]), self.square))
            mixed = batch["id"].to_numpy(dtype=np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
            yield batch.assign(leaf=leaf, part=mixed.astype(np.int64) % self.parts[leaf])

    def measure(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for leaf, rows in batch.groupby("leaf"):
                away = self.tree.reach(leaf, raised(_matrix(rows["v"]), self.square))
                near, far = found.get(leaf, (away[0], away[0]))
                found[leaf] = [np.minimum(near, away.min(axis=0)), np.maximum(far, away.max(axis=0))]
        yield pd.DataFrame([(leaf, *both) for leaf, both in found.items()], columns=["leaf", "near", "far"])

    def wanted(self, ids: np.ndarray, kinds: np.ndarray, rows: np.ndarray, asking: pd.DataFrame, scores: np.ndarray) -> Iterator[tuple]:
        """(anchor, floor, positions, scores) of the best rows for each anchor and each of its limits.

        Without limits an anchor looks for positives.  A limit is a positive's score; its negatives score no higher.
        """
        for n, (key, id_, kind, limits) in enumerate(zip(asking["anchor"], asking["id"], asking["kind"], asking["limits"])):
            if limits is None:
                fit = np.flatnonzero((kinds == kind) & (ids != id_))
                best = fit[_best(ids[fit], scores[n, fit], self.positives)]
                yield n, key, None, best
            else:
                other = np.flatnonzero(kinds != kind)
                score = scores[n, other] * 100
                for limit in limits:
                    fit = other[(score <= self.high * limit) & (score >= self.low * limit)]
                    yield n, key, limit, fit[_best(ids[fit], scores[n, fit], self.negatives)]

    def visit(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each anchor once for every part of a leaf that its ring may meet."""
        ids, kinds, known = self.sample
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                asking = batch[start : start + TOGETHER]
                rows = _matrix(asking["v"])
                which, inner, outer = [], [], []
                # The sample gives a first bound: enough rows score at least that much.
                for n, _, limit, best in self.wanted(ids, kinds, known, asking, rows @ known.T):
                    count = self.positives if limit is None else self.negatives
                    least = rows[n] @ known[best[-1]] if len(best) == count else -np.inf
                    top = np.inf if limit is None else limit * self.high / 100
                    if limit is not None:
                        least = max(least, limit * self.low / 100)
                    if least <= top:
                        which.append(n)
                        inner.append(top)
                        outer.append(least)
                which = np.array(which, dtype=np.int64)
                reach = self.square + (rows[which] ** 2).sum(axis=1)
                slack = 1e-6 * (1 + np.sqrt(reach))
                ring = [np.sqrt(np.maximum(reach - 2 * np.array(s, dtype=float), 0)) for s in (inner, outer)]
                centres = np.c_[rows, np.zeros(len(rows))][which]
                for leaf, found in self.tree.search(centres, ring[0] - slack, ring[1] + slack):
                    anchors = asking.iloc[np.unique(which[found])]
                    yield anchors.assign(leaf=leaf, parts=self.parts[leaf])

    def compare(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive part by part, first the part's own rows, then the anchors that visit it."""
        here, held, part = None, [], None
        for batch in batches:
            for (leaf, number, asks), rows in batch.groupby(["leaf", "part", "asks"]):
                if here != (leaf, number):
                    here, held, part = (leaf, number), [], None
                if not asks:
                    held.append(rows)
                    continue
                if held:
                    every = pd.concat(held)
                    part, held = (every["id"].to_numpy(), every["kind"].to_numpy(), _matrix(every["v"])), []
                if part is not None:
                    for start in range(0, len(rows), TOGETHER):
                        yield self.found(*part, rows[start : start + TOGETHER])

    def found(self, ids: np.ndarray, kinds: np.ndarray, part: np.ndarray, asking: pd.DataFrame) -> pd.DataFrame:
        scores = _matrix(asking["v"]) @ part.T
        rows = [
            pd.DataFrame({"anchor": key, "limit": pd.array([limit] * len(best), dtype="Int64"), "id": ids[best], "score": scores[n, best].astype(np.int64)})
            for n, key, limit, best in self.wanted(ids, kinds, part, asking, scores)
            if len(best)
        ]
        return pd.concat(rows) if rows else pd.DataFrame({"anchor": [], "limit": [], "id": [], "score": []}, dtype="int64")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
    scale: int = 256,
    fanout: int = 16,
    part_rows: int = 16_384,
    sample_rows: int = 10_000,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become whole numbers, floor(``scale`` x), and a score is the inner product with the anchor.  For
    each anchor and each of its ``positives`` best other rows with the same label, the ``negatives`` best rows of other labels whose
    score lies between ``low`` and ``high`` percent of the positive's are returned, ranked from 1, ties by smaller id.

    Rows with a null id or label take no part, nor do vectors that are null or hold null or non-finite numbers, or have another length than the
    most frequent one.  Equal rows count once.  Rows that share an id but not their vector count each, but are no negatives or positives of
    one another.  Whole numbers end at 2^31, and scores beyond 2^53 are rounded.  At most ``sample_rows`` rows are sent to the driver to
    learn the split points.
    """
    number = F.col(vector_col).cast("array<double>")
    # NaN ranks above every number in Spark, so one comparison drops it together with infinity.
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.forall(number, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(number, lambda x: F.least(F.greatest(F.floor(x * scale).cast("double"), F.lit(-_MOST)), F.lit(_MOST)).cast("int"))
    rows = vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("kind"), whole.alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")
    )
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("count"), F.max(square).alias("square")).orderBy(F.desc("count"), "n").first()
    out = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], out)
    rows = rows.where(F.size("v") == lengths["n"])
    share = int(min(1.0, sample_rows / lengths["count"]) * 2**31)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(2**31)) <= share).select("id", "kind", "v").limit(sample_rows).toPandas()
    if not len(sample):
        sample = rows.select("id", "kind", "v").limit(1).toPandas()

    tree = SplitTree(raised(_matrix(sample["v"]), lengths["square"]), part_rows / lengths["count"], fanout)
    miner = _Miner(tree, sample, lengths["square"], lengths["count"], part_rows, positives, negatives, low, high)
    placed = stored(rows.mapInPandas(miner.place, "id long, kind long, v array<int>, is_anchor boolean, leaf long, part long"))
    _learn_ranges(placed, miner)

    anchors = stored(placed.where("is_anchor").select("id", "kind", "v").distinct().withColumn("anchor", F.monotonically_increasing_id()))
    best = _first(_compared(placed, anchors.withColumn("limits", F.lit(None).cast("array<long>")), miner), ["anchor"], positives)
    pairs = stored(best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("limit")))
    limits = pairs.groupBy("anchor").agg(F.collect_set("limit").alias("limits"))
    below = _first(_compared(placed, anchors.join(limits, "anchor"), miner), ["anchor", "limit"], negatives)
    found = below.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(pairs, ["anchor", "limit"])
    named = found.join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", F.col("limit").alias("positive_score"), "negative_score")


def _learn_ranges(placed: DataFrame, miner: _Miner) -> None:
    """Smallest and largest distances over all rows: a few numbers for each leaf, whatever the number of rows."""
    width = max(sum(len(miner.tree.points[node]) for node, _ in path) for path in miner.tree.paths)
    if width:
        measured = placed.select("leaf", "v").mapInPandas(miner.measure, "leaf long, near array<double>, far array<double>")
        ends = [F.min(F.get("near", F.lit(i))).alias(f"near{i}") for i in range(width)] + [F.max(F.get("far", F.lit(i))).alias(f"far{i}") for i in range(width)]
        found = measured.groupBy("leaf").agg(*ends).collect()
        miner.tree.set_ranges({r["leaf"]: tuple(np.array([r[f"{end}{i}"] for i in range(width)], dtype=float) for end in ("near", "far")) for r in found})


def _compared(placed: DataFrame, anchors: DataFrame, miner: _Miner) -> DataFrame:
    """(anchor, limit, id, score): the best rows of every part for each anchor that visits it."""
    columns = "id long, kind long, v array<int>, anchor long, limits array<long>, leaf long, parts long"
    visits = anchors.select("id", "kind", "v", "anchor", "limits").mapInPandas(miner.visit, columns)
    each = visits.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts").withColumn("asks", F.lit(True))
    own = placed.select("id", "kind", "v", "leaf", "part", F.lit(False).alias("asks"))
    both = own.unionByName(each, allowMissingColumns=True).repartition("leaf", "part").sortWithinPartitions("leaf", "part", "asks")
    return both.mapInPandas(miner.compare, "anchor long, limit long, id long, score long")
