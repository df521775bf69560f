"""SimHash near-duplicates by a self-join of binary tries.

A fingerprint has a bit set where most of the text's shingle hashes have it.  Texts
are linked when their fingerprints differ in few bits, and linked texts form groups.

Fingerprints are cut into ``BLOCKS`` parts.  Two of them that differ in at most ``distance``
bits agree in all parts but ``distance``, so they meet below one node of a trie that
reads those parts first.  There is a trie for each choice of parts; its nodes at that depth are spread over
the cluster.  Below a node, pairs of trie nodes are followed down together, level by
level: a pair adds a differing bit whenever it takes different branches and is dropped beyond the budget.
Equal fingerprints are one leaf, and at most 2^22 different ones fit below such a node
with the default distance, so no group of copies can overwhelm a task.  Nodes hand on
a link from each fingerprint to one of its connected neighbours, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lineledger.llm.common import stored, text_key

BLOCKS = 6
_SEED = 42


def simhash(text: str, shingle: int = 3) -> int:
    """64-bit fingerprint of word shingles, repeats included; a text without words has 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[start : start + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit integer; a null text counts as empty."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t or "", shingle) for t in texts], dtype="int64")

    return run(text)


def trie_orders(distance: int) -> list[list[tuple[int, int]]]:
    """For each trie the (lowest bit, width) of the parts in the order it reads them, shared parts first."""
    cuts = [round(64 * i / BLOCKS) for i in range(BLOCKS + 1)]
    parts = [(a, b - a) for a, b in zip(cuts, cuts[1:])]
    return [[p for i, p in enumerate(parts) if i not in left] + [parts[i] for i in left] for left in combinations(range(BLOCKS), distance)]


def near_leaves(codes: np.ndarray, node: np.ndarray, depth: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in ``codes`` (sorted within each node, no code twice) within ``distance`` bits.

    ``node`` numbers the trie node of each code, all at ``depth``.  A trie node is a range
    of positions; the pairs of one level are followed to the next all at once.
    """
    start = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    end = np.r_[start[1:], len(codes)]
    keep = end - start > 1
    a0, a1 = start[keep], end[keep]
    b0, b1, spent = a0, a1, np.zeros(len(a0), dtype=np.int8)
    for level in range(depth, 64):
        bit = (codes >> np.uint64(63 - level)) & np.uint64(1)
        zeros = np.r_[0, np.cumsum(bit == 0)]  # codes are sorted, so a node's zeros come first
        a, b = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        same = a0 == b0
        branches = [(a0, a, b0, b, spent), (a, a1, b, b1, spent), (a0, a, b, b1, spent + 1)]
        other = (a[~same], a1[~same], b0[~same], b[~same], spent[~same] + 1)
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*branches, other))
        live = (a1 > a0) & (b1 > b0) & (spent <= distance) & ~((a0 == b0) & (a1 - a0 == 1))
        a0, a1, b0, b1, spent = a0[live], a1[live], b0[live], b1[live], spent[live]
    return a0, b0


def spanning_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that links lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        np.minimum.at(label, before[left], low)
        np.minimum.at(label, before[right], low)
        label = label[label]
        if (label == before).all():
            return label


def fingerprint_links(codes: DataFrame, distance: int) -> DataFrame:
    """(a, b) links over distinct fingerprints ``code`` that connect whatever lies within ``distance`` bits."""
    orders = trie_orders(distance)
    depth = min(sum(w for _, w in order[: BLOCKS - distance]) for order in orders)

    def arranged(order: list[tuple[int, int]]) -> Column:
        value, free = F.lit(0).cast("long"), 64
        for low, width in order:
            free -= width
            part = F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << width) - 1))
            value = value.bitwiseOR(F.shiftleft(part, free))
        return value

    paths = codes.select("code", F.posexplode(F.array(*map(arranged, orders))).alias("trie", "path"))
    top = F.shiftrightunsigned("path", 64 - depth)
    spread = paths.withColumn("node", top).repartition("trie", "node").sortWithinPartitions("trie", "node", "path")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch["trie"] == batch["trie"].iloc[-1]) & (batch["node"] == batch["node"].iloc[-1])
            rest = batch[last]
            yield links(batch[~last])
        if rest is not None:
            yield links(rest)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        trie, node, code = (rows[c].to_numpy() for c in ("trie", "node", "code"))
        if len(rows) < 2:
            return pd.DataFrame({"a": code[:0], "b": code[:0]})
        group = np.cumsum(np.r_[0, (trie[1:] != trie[:-1]) | (node[1:] != node[:-1])])
        path = rows["path"].to_numpy().view(np.uint64)
        # Signed order puts the upper half first, but a node's paths agree in their first bits.
        label = spanning_labels(len(rows), *near_leaves(path, group, depth, distance))
        linked = label != np.arange(len(rows))
        return pd.DataFrame({"a": code[linked], "b": code[label[linked]]})

    return spread.mapInPandas(join, "a long, b long").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, label) for the nodes of ``links`` (a, b): the smallest node that links lead to.

    Each round every node takes the smallest label among its neighbours, then the label of
    its label, so long chains need few rounds.
    """
    edges = stored(links.union(links.select("b", "a")).toDF("node", "to").distinct())
    labels = stored(edges.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("label")))
    while True:
        offered = edges.join(labels.select(F.col("node").alias("to"), "label"), "to").groupBy("node").agg(F.min("label").alias("offer"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = stored(
            labels.join(offered, "node").join(jump, "label").select("node", F.least("offer", "next", "label").alias("label"), F.col("label").alias("old"))
        )
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int) -> DataFrame:
    """(id, body, code, group) of every row; ``body`` is a hash of the text and ``group`` the smallest fingerprint linked."""
    signed = stored(docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("body"), fingerprints(F.col(text_col), shingle).alias("code")))
    codes = signed.select("code").distinct()
    linked = smallest_reachable(fingerprint_links(codes, distance)).withColumnRenamed("node", "code")
    return signed.join(linked, "code", "left").select("id", "body", "code", F.coalesce("label", "code").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component) of every row: the smallest id of the texts that links lead to.

    ``fingerprint`` is 16 hex digits.  Null ids belong to groups but never name them, unless a
    group has no other.  Texts without words have fingerprint 0 and are linked like any other.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, distance)
    # Stored first, so that Spark can split a large group in the join.
    components = stored(groups.groupBy("group").agg(F.min("id").alias("component")))
    named = groups.join(components, "group")
    return named.select("id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, null last.

    Among rows that agree in id and text, the smallest by all columns stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, distance)
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "body")).alias("first"))
    named = lambda column: F.coalesce(column.cast("string"), F.lit("null"))
    keepers = first.select(named(F.col("first.id")).alias("key"), F.col("first.body").alias("body")).distinct()
    rows = docs.select(named(F.col(id_col)).alias("key"), text_key(F.col(text_col)).alias("body"), F.struct("*").alias("row"))
    kept = rows.join(keepers, ["key", "body"], "left_semi")
    return kept.groupBy("key", "body").agg(F.min("row").alias("row")).select("row.*")
