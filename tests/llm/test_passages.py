"""Passages that earlier documents hold, against a comparison of all windows."""

import hashlib
import random

import pytest

from lineledger.llm.passages import drop_repeated_passages


def brute_force(rows, window):
    order = lambda i: (i is not None, i or 0)
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, ws in words:
        for n in range(len(ws) - window + 1):
            key = tuple(ws[n : n + window])
            first[key] = min(first.get(key, order(i)), order(i))
    for i, ws in words:
        gone = [False] * len(ws)
        for n in range(len(ws) - window + 1):
            if first[tuple(ws[n : n + window])] < order(i):
                gone[n : n + window] = [True] * window
        gaps = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = b" ".join(w for w, g in zip(ws, gone) if not g)
        yield (i, len(ws), sum(gone), gaps, hashlib.sha256(kept).hexdigest(), kept.decode())


@pytest.mark.parametrize("window, gram", [(12, 5), (12, 12), (50, 20)])
def test_passages_match_brute_force(spark, window, gram):
    rng = random.Random(window + gram)
    words = lambda n: rng.choice([" ", "\n", "\t "]).join(rng.choice(["ona", "tre", "éau", "sh"]) + str(rng.randrange(30)) for _ in range(n))
    passage = words(2 * window).split()
    texts = [f"{words(rng.randrange(60))} {' '.join(passage[rng.randrange(window):][:rng.randrange(2 * window)])} {words(30)}" for _ in range(60)]
    texts += [f"{words(9)} {' '.join(passage)} {' '.join(passage)}" for _ in range(9)]
    texts += [None, "", "short", "a " * 200, "b a " * 90, "a " * 130, texts[0], texts[0], "ü" * 70, " ".join(passage), " x " * 99, " x\x0b" * 99]
    rows = [(n * 3 % 83 if n else None, t) for n, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "odd") for r in rows], "doc_id long, text string, kept string").repartition(5)
    got = sorted(map(tuple, drop_repeated_passages(docs, window=window, gram=gram).collect()), key=str)
    assert got == sorted(brute_force(rows, window), key=str)


def test_rows_that_share_an_id_keep_their_text(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([("a", text), ("a", text), ("a", "x " + text), ("b", text + " end")], "doc_id string, text string")
    assert sorted((r.id, r.n_removed, r.kept[-3:]) for r in drop_repeated_passages(docs).collect()) == [("a", 0, " 59"), ("a", 0, " 59"), ("a", 0, " 59"), ("b", 60, "end")]


def test_an_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
