"""The prefix trie against one built by walking every conversation from the root.  All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from lineledger.llm.conversation_trie import gathered, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations):
    members = defaultdict(list)
    for c, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, d == len(turns)))
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c, end in found if end))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        yield (min(c for c, _ in found), len(node), parent, len(found), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())


def trie(spark, conversations):
    rows = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role:string,text:string>>").repartition(3)
    return sorted((tuple(r) for r in prefix_trie(rows).select(*COLUMNS).collect()), key=str)


def test_nodes_match_brute_force(spark):
    rng = random.Random(5)
    said = [("user", "hello there"), ("user", "hello"), ("assistant", "hello"), (None, "a b c"), ("user", None), ("", "")]
    conversations = [(n * 40_000, [rng.choice(said) for _ in range(rng.randrange(6))]) for n in range(60)]
    conversations += [(7, None), (9, []), (-5, [said[0]] * 3), (11, [said[0]] * 30), (12, [said[0]] * 30), (13, [said[1]] * 40 + [said[0]])]
    assert trie(spark, conversations) == sorted(brute_force(conversations), key=str)


@pytest.mark.parametrize("conversations", [[(3, [])], [(3, [("user", "a")])], [(4, [("u", "x y")] * 9), (2, [("u", "x y")] * 9)], [(1, [("u", "a")]), (2, [("u", "b")])]])
def test_small_tries(spark, conversations):
    assert trie(spark, conversations) == sorted(brute_force(conversations), key=str)


def test_without_conversations(spark):
    assert trie(spark, []) == []
    assert trie(spark, [(None, [("user", "a")])]) == []


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c", "x"), (1, None, None, "a", "x"), (1, 1, "user", None, "x"), (1, 1, "user", None, "x"), (None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string")
    (row,) = gathered(turns).collect()
    assert (row.conv_id, [tuple(t) for t in row.turns]) == (1, [("", "a"), ("user", ""), ("user", ""), ("user", "c")])
