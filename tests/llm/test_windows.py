"""Repeated byte windows against a brute-force count of every window."""

import hashlib
import random
from collections import Counter

import pytest

from lineledger.llm.windows import drop_repeated_windows


def brute_force(texts, window):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if count[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        kept = bytes(b for b, g in zip(d, gone) if not g)
        gaps = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(d), sum(gone), gaps, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("kinds_in_task", [None, 0, 3])
def test_windows_match_brute_force(spark, kinds_in_task):
    rng = random.Random(3)
    words = lambda n: " ".join(rng.choice(["ona", "tre", "éau", "sh", "ll", "x"]) + str(rng.randrange(99)) for _ in range(n))
    passage = words(40)
    texts = [words(rng.randrange(60)) + passage[: rng.randrange(200)] + words(30) for _ in range(40)]
    texts += [words(20) + passage + words(20) for _ in range(12)]
    texts += [None, "", "short", "a" * 500, "ab" * 300, texts[0], texts[0], "ü" * 70, passage]
    rows = [(n if n % 9 else None, t, "odd") for n, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(5)
    found = drop_repeated_windows(docs, window=64, kinds_in_task=kinds_in_task).collect()
    got = Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found)
    assert got == Counter(brute_force(texts, 64))


def test_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_windows(docs).count() == 0
