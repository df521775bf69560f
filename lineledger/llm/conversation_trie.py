"""Prefix trie of conversations, built from the leaves up by peeling off last turns.

A node is a distinct sequence of first turns; its members are the conversations that start
with it.  The work descends from the greatest depth: nodes that survive from the depth below
lose their last turn, conversations that end here join them, and equal sequences are merged.
One aggregation per depth thus finds the nodes and sums up what their subtrees hold, so
a shared prefix is handled once, not once for each conversation.

Below the deepest prefix that two different conversations share there is nothing to merge.  These
tails become nodes all at once, so a single very long conversation costs no passes of its own.
The number of passes is the length of the longest shared prefix.

Turns are compared by two 64-bit hashes of role and text; texts themselves are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineledger.llm.common import stored
from lineledger.llm.mixing import count_words

#: Ids of conversations are listed in ranges of 2^PART_BITS values before they are hashed.
PART_BITS = 16


def gathered(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, turns) with an array of (role, text) per conversation, in order of the turn number, null first.

    Null roles and texts become empty.  Rows that repeat a turn number all stay, in order of role, then text.
    Rows without an id belong to no conversation.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    row = F.struct(F.col(turn_col).alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))
    listed = turns.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return listed.select(id_col, F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))


def _name(turns: Column) -> Column:
    return F.struct(F.xxhash64(turns).alias("a"), F.xxhash64(F.lit("prefix"), turns).alias("b"))


def _first(turns: str, n: int | Column) -> Column:
    return F.slice(turns, 1, n)


def _shared(sequences: DataFrame, depth: int) -> bool:
    """Whether two different sequences agree in their first ``depth`` turns."""
    prefixes = sequences.where(F.col("length") >= depth).groupBy(_name(_first("turns", depth))).count()
    return not prefixes.where("count > 1").isEmpty()


def longest_shared_prefix(sequences: DataFrame, longest: int) -> int:
    """Length of the longest prefix that two different sequences share, found by doubling and halving."""
    low, high = 0, 1
    while high <= longest and _shared(sequences, high):
        low, high = high, 2 * high
    high = min(high, longest + 1)
    while high - low > 1:
        middle = (low + high) // 2
        if _shared(sequences, middle):
            low = middle
        else:
            high = middle
    return low


def _tails(sequences: DataFrame, below: int) -> DataFrame:
    """The nodes deeper than ``below``, each on the path of a single sequence."""
    depth = F.explode(F.sequence(F.lit(below + 1), F.col("length"))).alias("depth")
    nodes = sequences.where(F.col("length") > below).select("*", depth)
    rest = F.slice("turns", F.col("depth"), F.col("length") - F.col("depth") + 1)
    words = F.aggregate(rest, F.lit(0).cast("long"), lambda total, t: total + t["words"])
    return nodes.select(
        _first("turns", F.col("depth")).alias("turns"), "depth", "conv_id", "n_convs",
        (F.col("depth") < F.col("length")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        F.when(F.col("n_convs") > 1, (F.col("n_convs") - 1) * words).otherwise(0).cast("long").alias("saved_tokens"),
    )


def _peeled(deeper: DataFrame, sequences: DataFrame, depth: int) -> DataFrame:
    """Nodes at ``depth``: those one turn ``deeper`` without their last turn, merged with the sequences that end here."""
    none = F.lit(0).cast("long")
    stripped = deeper.select(_first("turns", depth).alias("turns"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens")
    ended = sequences.where(F.col("length") == depth).select("turns", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stripped.unionByName(ended).groupBy("turns").agg(F.min("conv_id").alias("conv_id"), *sums)
    last_words = F.coalesce(F.try_element_at("turns", F.lit(-1))["words"], none)
    return merged.select(
        "turns", F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * last_words).alias("saved_tokens"),
    )


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the listed parts of each node; they arrive in order, and only one part is held."""
    key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if key == (a, b):
                digest.update(b"," + ids.encode())
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if key:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def ended_here(conversations: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) by node: digest of the ids of the conversations that end there, ascending, joined by commas.

    However many conversations end at one node, a task holds 2^PART_BITS different ids of them at most.
    """
    part = F.shiftright("conv_id", PART_BITS)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = conversations.select(_name(F.col("turns")).alias("node"), "conv_id").groupBy("node", part.alias("part")).agg(ids.alias("ids"))
    return parts.select("node.*", "part", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInPandas(_digests, "a long, b long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node for rows of (id, array of (role, text)); ids are whole numbers.

    ``conv_id`` is the smallest member and ``depth`` the number of turns; the two name the node.
    ``parent_conv_id`` is the parent's ``conv_id`` (null for the root).  ``n_convs`` counts members, ``n_children`` children
    and ``n_leaves`` childless nodes in the subtree.  ``saved_tokens`` are the words that need no second reading if
    every node of the subtree is read once instead of once per member.  ``ends_sha256`` is the digest of the members without further turns.

    A null array or one without turns ends at the root, a null role or text counts as empty, and rows
    with a null id take no part.  Without any conversation there is no node.  Repeated ids count each.
    """
    text = lambda t, part: F.coalesce(t[part], F.lit(""))
    turn = lambda t: F.struct(
        F.xxhash64(text(t, "role"), text(t, "text")).alias("a"),
        F.xxhash64(F.lit("turn"), text(t, "text"), text(t, "role")).alias("b"),
        count_words(t["text"]).alias("words"),
    )
    turns = F.transform(F.coalesce(F.col(turns_col), F.array().cast("array<struct<role:string,text:string>>")), turn)
    hashed = stored(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), turns.alias("turns")))
    sequences = stored(
        hashed.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).withColumn("length", F.size("turns"))
    )
    longest = sequences.agg(F.max("length")).first()[0] or 0
    split = longest_shared_prefix(sequences, longest)
    levels = [stored(_tails(sequences, split))]
    deeper = levels[0].where(F.col("depth") == split + 1)
    for depth in range(split, -1, -1):
        levels.append(stored(_peeled(deeper, sequences, depth)))
        deeper = levels[-1]

    root = deeper.first()
    nodes = reduce(DataFrame.unionByName, levels).select("*", _name(F.col("turns")).alias("node"))
    above = stored(nodes.where("depth > 0 AND n_children > 0").select(F.col("node").alias("above"), F.col("conv_id").alias("above_id")))
    parent = _name(_first("turns", F.greatest(F.col("depth") - 1, F.lit(0))))
    # Every first turn has the root as its parent, so that one is no join.
    deep = nodes.where("depth > 1").withColumn("above", parent).join(above, "above").drop("above")
    top = nodes.where("depth <= 1").withColumn("above_id", F.when(F.col("depth") == 1, F.lit(root and root["conv_id"]).cast("long")))
    ends = ended_here(hashed).select(F.struct("a", "b").alias("node"), "ends_sha256")
    named = deep.unionByName(top).join(ends, "node", "left")
    return named.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("above_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
