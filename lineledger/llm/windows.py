"""Cuts out byte windows that occur more than once, by a depth-limited radix sort.

Suffixes are compared only through ``WINDOW`` bytes; those that agree so far are exactly
the repeated windows.  Sorting goes from the most significant digit down, and a suffix that
is alone in its group leaves the sort.

The first digit is the window's anchor: the ``GRAM`` bytes in it with the smallest
hash.  It depends on the window's content alone, so equal windows have equal anchors
in the same place, while neighbouring windows mostly share one.  A run of windows with a common anchor
is one row, which keeps the shuffled rows to about one in a hundred bytes:

1. Rows whose anchor stands nowhere else are done: their windows are unique.
2. The second digit is a hash of all the bytes of the row.  Rows that agree in it repeat as a whole.
3. Where rows with one anchor differ, one of each kind sends its bytes, and the remaining
   digits, a quarter of a window each, sort the single windows.  Anchors with very many kinds of
   rows are sorted by Spark, in parts of 16 windows and then one by one; these rows aggregate before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineledger.llm.common import stored, text_key

WINDOW = 400
GRAM = 32
#: Bytes hashed at once; also bounds the rows of one anchor that a task sorts by itself.
PIECE = 2**21
#: Windows that are compared at once where an anchor has very many kinds of runs.
PART = 16
_BASE = 0x9E3779B97F4A7C15
_LAST = 2**64 - 1


@cache
def _powers(inverse: bool = False) -> np.ndarray:
    base = pow(_BASE, -1, 2**64) if inverse else _BASE
    factors = np.full(PIECE + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hashes:
    """Hash of any stretch of ``data`` in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers()[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * _powers(inverse=True)[start]
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(x) // width) * width, _LAST, dtype=np.uint64)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[: len(x) - width + 1], upto[width - 1 : len(x)])


def anchored_runs(data: bytes, window: int = WINDOW, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, kind, start, count, offset) arrays of the runs of windows with a common anchor.

    ``kind`` is the hash of the run's bytes, ``start`` its first window, ``count`` the number of windows and
    ``offset`` the anchor's distance from the first.  Long texts are read in overlapping pieces.
    """
    step = PIECE - window
    for base in range(0, max(0, len(data) - window + 1), step):
        piece = np.frombuffer(data, dtype=np.uint8)[base : base + step + window - 1]
        hashes, places = Hashes(piece), np.arange(len(piece) - gram + 1)
        grams = hashes.of(places, places + gram)
        # The place in the low bits lets the first of equal grams win, and tells where it is.
        low = np.uint64(PIECE - 1)
        anchor = (sliding_minimum((grams & ~low) | places.astype(np.uint64), window - gram + 1) & low).astype(np.int64)
        start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        end = np.r_[start[1:], len(anchor)]
        offset = anchor[start] - start
        kind = hashes.of(start, end - 1 + window) ^ (offset * window + end - start).astype(np.uint64)
        yield grams[anchor[start]], kind, start + base, end - start, offset


def repeated_in_group(rows: pd.DataFrame, window: int = WINDOW) -> pd.DataFrame:
    """(anchor, kind, first, last) runs of windows that occur in several of ``rows`` with one anchor, or twice in one."""
    counts = rows["count"].to_numpy()
    owner = np.repeat(np.arange(len(rows)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    lengths = rows["bytes"].str.len().to_numpy()
    place = (np.cumsum(lengths) - lengths)[owner] + nth
    hashes = Hashes(np.frombuffer(b"".join(rows["bytes"]), dtype=np.uint8))
    group = rows["anchor"].to_numpy().view(np.uint64)[owner] ^ (rows["offset"].to_numpy()[owner] - nth).astype(np.uint64)
    for digit in range(4):
        a, b = window * digit // 4, window * (digit + 1) // 4
        group = (group * np.uint64(_BASE)) ^ hashes.of(place + a, place + b)
        _, which, size = np.unique(group, return_inverse=True, return_counts=True)
        again = size[which] > 1
        owner, nth, place, group = owner[again], nth[again], place[again], group[again]
    if not len(owner):
        return pd.DataFrame({"anchor": [], "kind": [], "first": [], "last": []}, dtype="int64")
    first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (nth[1:] != nth[:-1] + 1)])
    last = np.r_[first[1:], len(owner)] - 1
    of = owner[first]
    return pd.DataFrame({"anchor": rows["anchor"].to_numpy()[of], "kind": rows["kind"].to_numpy()[of], "first": nth[first], "last": nth[last]})


def _runs(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: list[pd.DataFrame] = []
        for id_, body, text in zip(batch["id"], batch["body"], batch["text"]):
            for anchor, kind, start, count, offset in anchored_runs(text.encode(), window):
                found.append(
                    pd.DataFrame({"anchor": anchor.view(np.int64), "kind": kind.view(np.int64), "id": id_, "body": body, "start": start, "count": count, "offset": offset})
                )
            if len(found) >= 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)


def _bytes(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text, wanted in zip(batch["text"], batch["wanted"]):
            data = text.encode()
            found += [(w["anchor"], w["kind"], w["count"], w["offset"], data[w["start"] : w["start"] + w["count"] - 1 + window]) for w in wanted]
            if len(found) >= 5000:
                yield pd.DataFrame(found, columns=["anchor", "kind", "count", "offset", "bytes"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["anchor", "kind", "count", "offset", "bytes"])


def _sorted_groups(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Sorts the windows of whole anchors, as many at once as fit a piece."""
    held: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        for _, rows in batch.groupby((batch["anchor"] != batch["anchor"].shift()).cumsum(), sort=False):
            more = int(rows["bytes"].str.len().sum())
            same = held and held[-1]["anchor"].iloc[-1] == rows["anchor"].iloc[0]
            if held and not same and size + more > PIECE // 4:
                yield repeated_in_group(pd.concat(held, ignore_index=True), window)
                held, size = [], 0
            held.append(rows)
            size += more
    if held:
        yield repeated_in_group(pd.concat(held, ignore_index=True), window)


def _parts(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Each run in parts of up to ``PART`` windows, cut at the same distances from the anchor in every run."""
    for batch in batches:
        for anchor, kind, count, offset, data in zip(*(batch[c] for c in ("anchor", "kind", "count", "offset", "bytes"))):
            nth = np.arange(count)
            hashes = Hashes(np.frombuffer(data, dtype=np.uint8))
            part = (offset - nth) // PART
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            end = np.r_[first[1:], count]
            clipped = ((offset - first) % PART * PART + end - first).astype(np.uint64)
            whole = (hashes.of(first, end - 1 + window) ^ clipped).view(np.int64)
            each = np.split(hashes.of(nth, nth + window).view(np.int64), first[1:])
            yield pd.DataFrame({"anchor": anchor, "kind": kind, "part": part[first], "hash": whole, "first": first, "each": each})


def _repeated_parts(parts: DataFrame) -> DataFrame:
    """(anchor, kind, first, last) of repeated windows, where one anchor has too many kinds of runs for a task.

    Equal parts repeat as a whole.  One of each kind of part is then split into its
    windows, to find those that only some kinds share.
    """
    kinds = stored(parts.groupBy("anchor", "part", "hash").agg(F.count("*").alias("places"), F.min(F.struct("kind", "first", "each")).alias("one")))
    again = kinds.where("places > 1").select("anchor", "part", "hash")
    whole = parts.join(again, ["anchor", "part", "hash"]).select("anchor", "kind", "first", (F.col("first") + F.size("each") - 1).alias("last"))
    single = kinds.select("anchor", "part", "places", "one.kind", "one.first", F.posexplode("one.each").alias("n", "window"))
    shared = single.groupBy("anchor", "part", "window").count().where("count > 1").drop("count")
    place = F.col("first") + F.col("n")
    rest = single.where("places = 1").join(shared, ["anchor", "part", "window"]).select("anchor", "kind", place.alias("first"), place.alias("last"))
    return whole.unionByName(rest)


def repeated_spans(docs: DataFrame, window: int = WINDOW, kinds_in_task: int | None = None) -> DataFrame:
    """(id, body, spans): sorted (start, end) byte ranges of each text that repeated windows cover.

    ``docs`` has id, body (a hash of the text) and text (not null).  Texts without such a window are absent.
    A task sorts anchors with up to ``kinds_in_task`` kinds of runs, by default as many as fit a piece.
    """
    most = PIECE // (4 * window) if kinds_in_task is None else kinds_in_task
    runs = stored(docs.mapInPandas(lambda b: _runs(b, window), f"anchor long, kind long, {docs.select('id').schema[0].simpleString().replace(':', ' ')}, body long, start long, count int, offset int"))
    place = F.struct("id", "body", "start", "count", "offset")
    kinds = runs.groupBy("anchor", "kind").agg(F.count("*").alias("places"), F.min(place).alias("one"))
    anchors = kinds.groupBy("anchor").agg(F.sum("places").alias("everywhere"), F.count("*").alias("kinds")).where("everywhere > 1").drop("everywhere")
    kinds = stored(kinds.join(anchors, "anchor"))
    whole = kinds.where("places > 1").select("anchor", "kind", F.lit(0).cast("long").alias("first"), (F.col("one.count") - 1).cast("long").alias("last"))

    # A run can also repeat inside itself only if its anchor stood twice in it, which makes two runs.
    wanted = F.collect_list(F.struct("anchor", "kind", "one.start", "one.count", "one.offset")).alias("wanted")
    unlike = "anchor long, kind long, count int, offset int, bytes binary"

    def bytes_of(which: str) -> DataFrame:
        asked = kinds.where(which).groupBy("one.id", "one.body").agg(wanted).toDF("id_", "body_", "wanted")
        texts = docs.join(asked, F.col("id").eqNullSafe(F.col("id_")) & (F.col("body") == F.col("body_")))
        return texts.select("text", "wanted").mapInPandas(lambda b: _bytes(b, window), unlike)

    span = "anchor long, kind long, first long, last long"
    few = bytes_of(f"kinds > 1 AND kinds <= {most}").repartition("anchor").sortWithinPartitions("anchor")
    found = whole.unionByName(few.mapInPandas(lambda b: _sorted_groups(b, window), span))
    if not kinds.where(F.col("kinds") > most).isEmpty():
        parts = "anchor long, kind long, part long, hash long, first long, each array<long>"
        found = found.unionByName(_repeated_parts(stored(bytes_of(f"kinds > {most}").mapInPandas(lambda b: _parts(b, window), parts))))
    spans = runs.join(found, ["anchor", "kind"]).select(
        "id", "body", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window).alias("end")).alias("span")
    )
    return spans.groupBy("id", "body").agg(F.sort_array(F.collect_set("span")).alias("spans"))


def cut(data: bytes, spans: list) -> tuple[bytes, int]:
    """What is left of ``data`` without ``spans`` (sorted by start), and the number of gaps."""
    kept, at, gaps = [], 0, 0
    for start, end in spans:
        if start > at or not gaps:
            kept.append(data[at:start])
            gaps += 1
        at = max(at, end)
    return b"".join([*kept, data[at:]]), gaps


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, kinds_in_task: int | None = None) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256, kept) of every row; ``kept`` are the remaining bytes.

    Every copy loses the window, the first one too.  A null text counts as empty.  Rows
    that agree in id and text are copies of each other like any others.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("body"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_spans(rows, window, kinds_in_task).toDF("id_", "body_", "spans")
    joined = rows.join(spans, F.col("id").eqNullSafe(F.col("id_")) & (F.col("body") == F.col("body_")), "left")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    def result(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for text, gone in zip(texts, spans):
            data = text.encode()
            kept, gaps = cut(data, [(s["start"], s["end"]) for s in gone] if gone is not None else [])
            found.append((len(data), len(data) - len(kept), gaps, hashlib.sha256(kept).hexdigest(), kept))
        return pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return joined.select("id", result("text", "spans").alias("r")).select("id", "r.*")
