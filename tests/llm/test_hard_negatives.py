"""Hard negatives against a comparison of every anchor with every row."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lineledger.llm.hard_negatives import SplitTree, distances, hard_negatives


def brute_force(rows, anchors, k=5, scale=256, low=80, high=100):
    rows = {(i, label, tuple(int(np.floor(x * scale)) for x in v)) for i, v, label in rows}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for i, label, v in (r for r in rows if anchors(r[0])):
        scored = sorted({(-dot(v, w), j, other) for j, other, w in rows if j != i})
        for p, j, _ in [s for s in scored if s[2] == label][:k]:
            fit = [s for s in scored if s[2] != label and low * -p <= 100 * -s[0] <= high * -p][:k]
            for rank, (n, negative, _) in enumerate(fit, 1):
                yield i, j, rank, negative, -p, -n


@pytest.mark.parametrize("part_rows, sample_rows", [(16_384, 10_000), (20, 10_000), (20, 150)])
def test_negatives_match_brute_force(spark, part_rows, sample_rows):
    rng = np.random.RandomState(part_rows)
    centres = rng.normal(size=(5, 6))
    rows = [(n, [float(np.float32(x)) for x in centres[n % 5] + rng.normal(size=6) * 0.4], int(rng.randint(3))) for n in range(400)]
    rows += [(n, rows[7][1], n % 3) for n in range(400, 560)]  # one vector many times
    rows += [rows[3], rows[20], rows[20], (600, [0.0] * 6, 1), (601, [-x for x in rows[0][1]], 1)]
    odd = [(None, rows[0][1], 1), (700, None, 1), (710, rows[0][1], None), (720, [1.0] * 5, 0), (730, [1.0, None, 0.0, 0.0, 0.0, 0.0], 0), (740, [float("nan")] * 6, 0), (750, [float("inf")] * 6, 0)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, leaf string").repartition(4)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, fanout=4, part_rows=part_rows, sample_rows=sample_rows)
    got = sorted(tuple(r) for r in found.collect())
    assert got == sorted(brute_force(rows, lambda i: i % 10 == 0))
    assert len(got) > 100


def test_without_rows_or_negatives(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") > 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 2)], schema), F.col("vec_id") > 0).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 2), (2, [1.0], 2)], schema), F.col("vec_id") > 0).count() == 0


def test_distant_siblings_are_skipped():
    rng = np.random.RandomState(2)
    rows = np.concatenate([rng.normal(size=(200, 3)) + 40 * np.eye(3)[n] for n in range(3)])
    tree = SplitTree(rows, 0.05, 4)
    leaf = tree.locate(rows)
    away = {n: tree.reach(n, rows[leaf == n]) for n in set(leaf.tolist())}
    tree.set_ranges({n: (a.min(axis=0), a.max(axis=0)) for n, a in away.items()})
    centre, inner, outer = rows[:1], np.array([1.0]), np.array([2.0])
    visited = {n for n, _ in tree.search(centre, inner, outer)}
    ring = distances(centre, rows)[0]
    assert set(leaf[(ring >= 1) & (ring <= 2)].tolist()) <= visited
    assert len(visited) < len(away) / 2
