"""Line dedup, source mix and shards over small made-up corpora."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lineledger.llm.line_dedup import drop_repeated_lines
from lineledger.llm.mixing import count_words, fill_targets, mix, plan_copies, source_targets
from lineledger.llm.sharding import assign_shards


def brute_force(texts, min_words):
    """Lines covered by a window of any number of lines with enough words that also starts earlier."""
    lines = [t.split("\n") for t in texts]
    gone = [set() for _ in texts]
    for width in range(1, max(map(len, lines)) + 1):
        seen = set()
        for d, own in enumerate(lines):
            for i in range(len(own) - width + 1):
                window = tuple(own[i : i + width])
                if window in seen and sum(max(1, len(x.split())) for x in window) >= min_words:
                    gone[d].update(range(i, i + width))
                seen.add(window)
    return ["\n".join(x for i, x in enumerate(own) if i not in gone[d]) for d, own in enumerate(lines)]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    pool = ["a b", "c", "", "d e f", "one two three four five six", "x y z w"]
    texts = ["\n".join(rng.choice(pool) + ("" if rng.random() < 0.6 else str(rng.randrange(99))) for _ in range(rng.randrange(1, 14))) for _ in range(60)]
    texts += ["", texts[3], "\n".join(["c"] * 40)]
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "doc_id long, text string, gone int").repartition(7)
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs, min_words=6).collect()}
    assert got == dict(enumerate(brute_force(texts, 6)))


def test_runs_of_any_number_of_lines_go(spark):
    menu = "\n".join(f"item{n}" for n in range(15))
    three = "one two three four\nfive six seven eight\nnine ten eleven twelve"
    titled = "Title\nA subtitle\n" + "word " * 30
    texts = [f"{place} start\n{run}\n{place} end" for run in (menu, three, titled) for place in ("first", "second")]
    docs = spark.createDataFrame([(n, f"{n} {t} {n}") for n, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {n: f"{n} {t} {n}" if n % 2 == 0 else f"{n} second start\nsecond end {n}" for n, t in enumerate(texts)}


def test_line_dedup_keeps_nulls_and_repeated_rows(spark):
    long = "a line of text that has more than ten words in it today"
    rows = [(1, None), (None, long), (2, long), (2, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, drop_repeated_lines(docs).collect())) == Counter([(1, None), (None, long), (2, ""), (2, "")])
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_targets_stop_at_three_times_the_size(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), ("c", 890, 3), (None, 0, 1)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in fill_targets(sources).collect()}
    assert got == {"a": 30.0, "b": 300.0, "c": 670.0, None: 0.0}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice(["a", "a", "a", "b", None]), rng.randrange(60)) for n in range(3000)]
    docs = spark.createDataFrame(rows, "id long, source string, size long").repartition(6)
    plan = plan_copies(docs, source_targets(docs))
    got = plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most"))
    assert all(abs(r.taken - r.target) <= 120 and r.most <= 3 for r in got.collect())
    assert sorted(map(str, plan.collect())) == sorted(map(str, plan_copies(docs, source_targets(docs)).collect()))


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(n, f"w {n}", "s", None) for n in range(20)] + [(None, None, None, "x")], "doc_id long, text string, source string, size string")
    out = mix(docs)
    assert out.columns == docs.columns and out.where("size IS NOT NULL").count() == 0
    assert out.count() == 20 and mix(docs.limit(0)).count() == 0
    words = docs.select(count_words(F.lit("a\x1cb\tc d ")).alias("n"), count_words(F.lit(None).cast("string")).alias("none")).first()
    assert tuple(words) == (3, 0)


def test_shards_are_even_and_slots_gapless(spark):
    ids = spark.range(1003).withColumn("shard", F.lit("clash"))
    eight = assign_shards(ids, F.col("id"), 8)
    slots = {}
    for r in eight.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    nine = assign_shards(ids, F.col("id"), 9).select("id", F.col("shard").alias("next"))
    moved = eight.join(nine, "id").where("shard != next").count()
    assert moved < 1003 * 0.5  # placing anew by hash modulo 9 would move eight ninths
    assert assign_shards(ids.limit(0), F.col("id"), 8).count() == 0
