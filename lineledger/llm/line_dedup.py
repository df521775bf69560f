"""Deletes later copies of repeated line runs.

The corpus is a sequence of line ids.  Prefix doubling sorts its suffixes into
classes: in pass k two suffixes share a class when their first 2^k lines agree,
and the class of 2^(k+1) lines is the pair (class here, class 2^k lines further
on).  Such a class is an interval of the suffix array whose longest common prefix
is at least 2^k lines.  A class is named after its first suffix in corpus order, so
every other member is a later copy and no global sort is needed.

A run of any other length is the pair (class at its start, class that ends with its
last line), where the two overlap.

A run counts when it holds at least ``min_words`` words.  All lines of its later copies
go; overlapping runs join into the maximal repeated run.  Runs of ``min_words`` lines
always count (an empty line weighs one word), so longer ones are made of them and
need no test of their own.  The first copy of every line stays.

Only lines that repeat somewhere enter the passes, as (document, line number,
class); the text is shuffled once, to cut the lines out.  Everything is made of
DataFrame operations, and copies meet in aggregates that combine before the
shuffle, so a line that fills a third of the corpus is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.common import stored, text_key


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10) -> DataFrame:
    """One row per document that loses lines: ``id``, ``body`` (hash of its text), ``gone`` (line numbers from 0, sorted)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("body"), F.posexplode(F.split(text, "\n")).alias("n", "line")
    ).select(
        F.struct("id", "body", "n").alias("at"),
        F.struct(F.xxhash64("line"), F.xxhash64(F.lit("line"), F.col("line"))).alias("class"),
        F.lit(1).alias("width"),
        F.array(F.greatest(F.lit(1), F.size(F.split(F.trim("line"), r"\s+")))).alias("words"),
    )
    runs = stored(_named(lines, ["class"]))
    gone = _later_copies(runs, min_words)
    width = 1
    while width < min_words:
        lengths = range(width + 1, min(2 * width, min_words) + 1)
        document = Window.partitionBy("at.id", "at.body").orderBy("at.n")
        tails = [F.max(F.struct("class", "words")).over(document.rangeBetween(n - width, n - width)).alias(f"tail{n}") for n in lengths]
        suffixes = runs.where(F.col("width") == width).select("at", F.col("class").alias("head"), "words", *tails)
        longer = F.array_compact(F.array(*[_extended(width, n, min_words) for n in lengths]))
        made = suffixes.select("at", "head", F.explode(longer).alias("run"))
        runs = stored(_named(made.select("at", "head", "run.*"), ["width", "head", "tail"]))
        gone = gone.unionByName(_later_copies(runs, min_words))
        width *= 2
    return gone.groupBy("id", "body").agg(F.sort_array(F.collect_set("n")).alias("gone"))


def _extended(width: int, longer: int, min_words: int) -> Column:
    """The run of ``longer`` lines made of a suffix of ``width`` lines and its ``tail``, or null.

    ``words`` holds the words of its first line, its first two lines and so on.  Runs that
    only serve to delete are left out where they are too short, or where the runs without
    their first and without their last line both count and so cover them.
    """
    ahead = longer - width
    tail = F.col(f"tail{longer}")
    before = F.col("words")[ahead - 1]
    total = before + tail["words"][width - 1]
    words = F.concat(F.slice("words", 1, ahead), F.transform(tail["words"], lambda n: n + before))
    needed = tail.isNotNull()
    if longer < 2 * width:
        without_last = before + tail["words"][width - 2]
        without_first = total - F.col("words")[0]
        needed &= (total >= min_words) & (F.least(without_first, without_last) < min_words)
    return F.when(needed, F.struct(F.lit(longer).alias("width"), tail["class"].alias("tail"), words.alias("words")))


def _named(runs: DataFrame, key: list[str]) -> DataFrame:
    """Runs whose ``key`` occurs at two places or more, with ``class`` = the first of these places."""
    # Stored first: Spark can then split the rows of a frequent class, which it can't where the join follows the aggregate.
    classes = stored(
        runs.groupBy(*key)
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where(F.col("first") != F.col("last"))
        .drop("last")
    )
    return runs.join(classes, key).select("at", F.col("first").alias("class"), "width", "words")


def _later_copies(runs: DataFrame, min_words: int) -> DataFrame:
    copies = runs.where((F.col("at") != F.col("class")) & (F.element_at("words", -1) >= min_words))
    first = F.col("at.n")
    return copies.select("at.id", "at.body", F.explode(F.sequence(first, first + F.col("width") - 1)).alias("n")).distinct()


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 10) -> DataFrame:
    """``docs`` with the same rows and columns, later copies of repeated line runs cut out of the text.

    Copies are judged in order of id (null first), then text hash, then line.  A
    document whose lines are all later copies keeps its row with an empty text.  Null texts stay
    null.  Rows that agree in id and text count as one document and get the same result.
    """
    gone = repeated_lines(docs, id_col, text_col, min_words)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key"), text_key(F.col(text_col)).alias("body_key"))
    joined = rows.join(gone, F.col("key").eqNullSafe(F.col("id")) & (F.col("body_key") == F.col("body")), "left")
    lines = F.split(F.col("row")[text_col], "\n")
    # The lines between one deleted line and the next, so the work is linear in the text's length.
    cuts = F.concat(F.array(F.lit(-1)), F.col("gone"), F.array(F.size(lines)))
    pieces = F.transform(
        F.sequence(F.lit(1), F.size("gone") + 1),
        lambda i: F.slice(lines, F.element_at(cuts, i) + 2, F.element_at(cuts, i + 1) - F.element_at(cuts, i) - 1),
    )
    kept = F.when(F.col("gone").isNull(), F.col("row")[text_col]).otherwise(F.array_join(F.flatten(pieces), "\n"))
    return joined.select(*[kept.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
