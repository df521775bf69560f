"""SimHash groups and vector search against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from lineledger.llm.hamming_search import nearest
from lineledger.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicates, smallest_reachable


def test_links_connect_whatever_lies_within_two_bits(spark):
    rng = random.Random(6)
    codes = {rng.getrandbits(64) for _ in range(300)}
    for code in list(codes)[:60]:
        for _ in range(12):
            code ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            codes.add(code)
    signed = np.array(sorted(codes), dtype=np.uint64).view(np.int64).tolist()
    label = {c: c for c in signed}
    changed = True
    while changed:
        changed = False
        for a in signed:
            low = min(label[b] for b in signed if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
            changed |= low < label[a]
            label[a] = min(low, label[a])
    links = fingerprint_links(spark.createDataFrame([(c,) for c in signed], "code long").repartition(5), 2)
    got = {r.node: r.label for r in smallest_reachable(links).collect()}
    assert {c: got.get(c, c) for c in signed} == label


def test_one_document_of_each_group_stays(spark):
    text = "some words that are repeated in more than one document of this table"
    rows = [(4, text, "x"), (2, text, "y"), (2, text, "y"), (None, text, "z"), (7, "something else entirely here", "x"), (8, None, "x"), (9, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [(2, text, "y"), (7, rows[4][1], "x"), (8, None, "x")]
    groups = {(r.id, r.component) for r in near_duplicates(docs).collect()}
    assert groups == {(4, 2), (2, 2), (None, 2), (7, 7), (8, 8), (9, 8)}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.RandomState(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[100:300] = vectors[100]
    rows = [(n, v.tolist(), n) for n, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2010, [0.0] * 16, 0), (2020, [float("nan")] * 16, 0), (2030, [1.0], 0), (None, [1.0] * 16, 0), (2040, [None] * 16, 0)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)
    found = nearest(docs, F.col("vec_id") % 50 == 0, block_rows=300, query_rows=8, enough=100).collect()
    hits = 0
    for query in range(0, 1500, 50):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        got = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in got] == list(range(1, 11))
        assert all(r.score == distance[r.id] for r in got)
        hits += len({r.id for r in got} & set(best))
    assert len(found) == 300 and hits >= 0.9 * 300
    assert nearest(docs.limit(0), F.lit(True)).count() == 0
