"""Cuts out passages that an earlier document holds already, by seed and extend.

Seeds are winnowed anchors: of all stretches of ``GRAM`` words in a window of ``WINDOW`` words, the
one with the smallest hash.  Windows with the same words choose the same anchor, so documents that share a
window share a seed, while a document has only about one seed in 15 words.

1. Documents are joined on their seeds.  A seed that only one document has is done.
2. A seed is extended both ways as far as its windows reach.  Where the whole extension equals that of an
   earlier document, all of it is a repeat.
3. Of each group of equal extensions, the first document alone can still be new in part.  Its seed
   is extended to a window in every way, i words to the left and the rest to the right, and each way is looked up
   among the other extensions of the seed.

Overlapping matches join into maximal repeats, which are as long as the shared passage.  No pairs of documents are formed: extensions
meet in aggregates, so a passage that a third of all documents share costs one row for each of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lineledger.llm.common import stored, text_key
from lineledger.llm.windows import PIECE, Hashes, sliding_minimum

WINDOW = 50
GRAM = 20
#: Words of short documents that are searched for seeds together.
TOGETHER = 2**17


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word; words are runs of anything but ASCII white space."""
    words = text.encode().split()
    return np.fromiter(map(xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def seeds(pieces: list[np.ndarray], window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(piece, anchor, kind, start, count, offset) arrays of the runs of windows that share an anchor.

    ``kind`` is the hash of the run's words, ``start`` its first window within its piece, ``count`` the number of windows and
    ``offset`` the anchor's distance from the first.
    """
    lengths = np.array([len(p) for p in pieces])
    before = np.cumsum(lengths) - lengths
    piece = np.repeat(np.arange(len(pieces)), lengths - window + 1)
    windows = np.arange(len(piece)) + (np.arange(len(pieces)) * (window - 1))[piece]
    hashes = Hashes(np.concatenate(pieces))
    places = np.arange(lengths.sum() - gram + 1)
    grams = hashes.of(places, places + gram)
    # The place in the low bits lets the first of equal anchors win, and tells where it is.
    low = np.uint64(PIECE - 1)
    anchor = (sliding_minimum((grams & ~low) | places.astype(np.uint64), window - gram + 1)[windows] & low).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    count = np.diff(np.r_[first, len(anchor)])
    start, anchor, piece = windows[first], anchor[first], piece[first]
    offset = anchor - start
    kind = hashes.of(start, start + count - 1 + window) ^ (offset * window + count).astype(np.uint64)
    return piece, grams[anchor], kind, start - before[piece], count, offset


def _seed_rows(batches: Iterator[pd.DataFrame], window: int, gram: int) -> Iterator[pd.DataFrame]:
    held: list[tuple] = []

    def found() -> pd.DataFrame:
        ids, bodies, bases, pieces = zip(*held)
        piece, anchor, kind, start, count, offset = seeds(list(pieces), window, gram)
        ids = pd.Series(ids).take(piece).reset_index(drop=True)
        start = start + np.array(bases)[piece]
        return pd.DataFrame({"anchor": anchor.view(np.int64), "kind": kind.view(np.int64), "id": ids, "body": np.array(bodies)[piece], "start": start, "count": count})

    size, step = 0, PIECE // 2
    for batch in batches:
        for id_, body, text in zip(batch["id"], batch["body"], batch["text"]):
            words = word_hashes(text)
            for base in range(0, len(words) - window + 1, step):
                held.append((id_, body, base, words[base : base + step + window - 1]))
                size += len(held[-1][3])
                if size >= TOGETHER:
                    yield found()
                    held, size = [], 0
    if held:
        yield found()


def _extended(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Each wanted run of a text with the hashes of its windows."""
    held: list[tuple] = []

    def found() -> pd.DataFrame:
        anchor, kind, count, words = zip(*held)
        count = np.array(count)
        hashes = Hashes(np.concatenate(words))
        run = np.repeat(np.arange(len(count)), count)
        start = np.arange(len(run)) + (np.arange(len(count)) * (window - 1))[run]
        return pd.DataFrame({"anchor": anchor, "kind": kind, "ways": np.split(hashes.of(start, start + window).view(np.int64), np.cumsum(count)[:-1])})

    size = 0
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"]):
            words = word_hashes(text)
            for w in wanted:
                held.append((w["anchor"], w["kind"], w["count"], words[w["start"] : w["start"] + w["count"] - 1 + window]))
                size += len(held[-1][3])
                if size >= TOGETHER:
                    yield found()
                    held, size = [], 0
    if held:
        yield found()


def _later(a: str, b: str) -> Column:
    """Whether id ``a`` stands after ``b``; null stands first."""
    return F.struct(F.col(a).alias("id")) > F.struct(F.col(b).alias("id"))


def repeated_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(id, body, spans): ranges (start, end) of words that a document with a smaller id holds in a common window.

    ``docs`` has id, body (a hash of the text) and text (not null).  Texts without such a passage are absent.  Ranges are neither sorted nor
    merged.
    """
    id_type = docs.schema["id"].dataType.simpleString()
    runs = stored(docs.mapInPandas(lambda b: _seed_rows(b, window, gram), f"anchor long, kind long, id {id_type}, body long, start long, count int"))
    place = F.struct("id", "body", "start", "count")
    kinds = runs.groupBy("anchor", "kind").agg(F.min(place).alias("one"), F.max(F.struct("id")).alias("last"))
    # A seed within one document alone can't repeat an earlier one.
    joined = kinds.groupBy("anchor").agg(F.min(F.struct("one.id")).alias("lowest"), F.max("last").alias("highest"), F.count("*").alias("kinds"))
    kinds = stored(kinds.join(joined.where("lowest < highest").drop("highest"), "anchor"))

    wanted = F.collect_list(F.struct("anchor", "kind", "one.start", "one.count")).alias("wanted")
    asked = kinds.where("kinds > 1").groupBy("one.id", "one.body").agg(wanted).toDF("id_", "body_", "wanted")
    texts = docs.join(asked, F.col("id").eqNullSafe(F.col("id_")) & (F.col("body") == F.col("body_")))
    ways = texts.select("text", "wanted").mapInPandas(lambda b: _extended(b, window), "anchor long, kind long, ways array<long>")
    first_ids = kinds.select("anchor", "kind", F.col("one.id").alias("id"))
    each = stored(ways.join(first_ids, ["anchor", "kind"]).select("anchor", "kind", "id", F.posexplode("ways").alias("n", "way")))
    earliest = stored(
        each.groupBy("anchor", "way").agg(F.min(F.struct("id")).alias("low"), F.max(F.struct("id")).alias("high")).where("low < high").select("anchor", "way", F.col("low.id").alias("low_id"))
    )
    known = each.join(earliest, ["anchor", "way"]).where(_later("id", "low_id"))
    in_part = known.groupBy("anchor", "kind").agg(F.collect_list("n").alias("known"))

    # The first document of a kind repeats the windows that are known; all later ones repeat the whole run.
    found = stored(kinds.join(in_part, ["anchor", "kind"], "left").select("anchor", "kind", F.col("one.id").alias("first_id"), (F.struct("one.id") < F.col("last")).alias("again"), "known").where("again OR known IS NOT NULL"))
    span = lambda start, end: F.struct(start.alias("start"), end.alias("end"))
    whole = F.array(span(F.col("start"), F.col("start") + F.col("count") - 1 + window))
    part = F.transform("known", lambda n: span(F.col("start") + n, F.col("start") + n + window))
    spans = runs.join(found, ["anchor", "kind"]).select("id", "body", F.when(_later("id", "first_id"), whole).otherwise(part).alias("spans"))
    return spans.where("spans IS NOT NULL").groupBy("id", "body").agg(F.flatten(F.collect_set("spans")).alias("spans"))


def cut_words(text: str, spans: list) -> tuple[int, int, int, str]:
    """Words, words removed, runs of these, and the words that are left, joined by one space."""
    words = text.encode().split()
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.subtract.at(change, [s["end"] for s in spans], 1)
    gone = np.cumsum(change[:-1]) > 0
    gaps = int(np.count_nonzero(np.diff(np.r_[0, gone.astype(np.int8)]) == 1))
    kept = b" ".join(w for w, g in zip(words, gone) if not g)
    return len(words), int(gone.sum()), gaps, kept.decode()


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """(id, n_words, n_removed, n_repeats, kept_sha256, kept) of every row; ``kept`` is the remaining text.

    A word goes when a window of ``window`` words around it also starts in a document with a smaller id (null is
    the smallest).  So the first document keeps a passage, as often as it holds it.  ``n_repeats`` counts the maximal repeats cut
    out.  A null text counts as empty.  Rows that share an id are one document, whatever their texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("body"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_passages(rows, window, gram).toDF("id_", "body_", "spans")
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("id_")) & (F.col("body") == F.col("body_")), "left")

    @F.pandas_udf("n_words long, n_removed long, n_repeats long, kept_sha256 string, kept string")
    def result(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [cut_words(text, gone if gone is not None else []) for text, gone in zip(texts, spans)]
        return pd.DataFrame([(n, removed, gaps, hashlib.sha256(kept.encode()).hexdigest(), kept) for n, removed, gaps, kept in found], columns=["n_words", "n_removed", "n_repeats", "kept_sha256", "kept"])

    return joined.select("id", result("text", "spans").alias("r")).select("id", "r.*")
