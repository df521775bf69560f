"""Document fingerprints by consistent weighted sampling.

A document is a set of word shingles weighted by how often they occur.  Each of the
fingerprint's slots draws, for every shingle, a sample from gamma-distributed numbers
that depend only on the shingle and the slot, and keeps the shingle with the smallest one.
Two documents agree in a slot with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

The random numbers come from two tables of 4,096 rows; a shingle's hash picks a row from
each, which gives 16 million combinations without computing logarithms for every shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineledger.llm.common import stored, text_key

SHINGLE_WORDS = 5
SLOTS = 64
_ROWS = 4096


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash for each run of ``words`` words; a shorter text is one shingle, an empty one has none."""
    parts = text.encode().split()
    codes = np.fromiter(map(crc32, parts), dtype=np.uint64, count=len(parts))
    n = max(1, len(parts) - words + 1) if parts else 0
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(min(words, len(parts))):
        mixed = (mixed ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


class WeightedSampler:
    """Turns shingles into a signature of 16-bit slots, alike in every process."""

    def __init__(self, slots: int = SLOTS, seed: int = 1) -> None:
        random = np.random.RandomState(seed)
        self.slots = slots
        self.rate = random.gamma(2.0, size=(_ROWS, slots)).astype(np.float32)
        self.shift = random.uniform(size=(_ROWS, slots)).astype(np.float32)
        self.log_scale = np.log(random.gamma(2.0, size=(_ROWS, slots))).astype(np.float32)
        self.single = self.rate * (self.shift - 1)  # log sample of a weight of 1, without the scale

    def sign(self, hashes: np.ndarray, block: int = 4096) -> np.ndarray:
        """Slots of a document; one without shingles gets 0 in every slot."""
        terms, weights = np.unique(hashes, return_counts=True)
        best = np.full(self.slots, np.inf, dtype=np.float32)
        signature = np.zeros(self.slots, dtype=np.uint64)
        slots = np.arange(self.slots)
        for start in range(0, len(terms), block):
            part, weight = terms[start : start + block], weights[start : start + block]
            row, other = (part % _ROWS).astype(np.intp), ((part >> np.uint64(20)) % _ROWS).astype(np.intp)
            samples = self.single[row]
            steps = np.zeros((0, self.slots), dtype=np.float32)
            often = np.flatnonzero(weight > 1)
            if len(often):
                rate, shift = self.rate[row[often]], self.shift[row[often]]
                steps = np.floor(np.log(weight[often]).astype(np.float32)[:, None] / rate + shift)
                samples[often] = -rate * (steps - shift + 1)
            samples += self.log_scale[other]
            winner = samples.argmin(axis=0)
            value = samples[winner, slots]
            step = np.zeros(self.slots, dtype=np.uint64)
            if len(often):
                place = np.full(len(part), -1)
                place[often] = np.arange(len(often))
                at = place[winner]
                step[at >= 0] = steps[at[at >= 0], slots[at >= 0]].astype(np.uint64)
            drawn = (part[winner] + step) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)
            better = value < best
            best[better], signature[better] = value[better], np.maximum(drawn[better], np.uint64(1))
        return signature.astype(">u2")


def fingerprint(text: Column, slots: int = SLOTS) -> Column:
    """Fingerprint of each text as hex, four digits a slot; a null text counts as empty."""

    @F.pandas_udf("string")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = WeightedSampler(slots)
        for texts in batches:
            yield pd.Series([sampler.sign(shingle_hashes(t or "")).tobytes().hex() for t in texts], dtype=object)

    return sign(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal slots: an estimate of the generalised Jaccard similarity."""
    return float(np.mean(a == b))


def with_neighbour(docs: DataFrame, compare: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, id_col: str, text_col: str) -> DataFrame:
    """Runs ``compare`` over (id, text, next text), where next means descending id, and the first after the last.

    Spark sorts the documents into ranges, as many as their size asks for, and each range is read
    as a stream, so only two texts are held at once.  The last document of a range has its neighbour in the
    next range: such documents, one for each range, are stored with the results and compared afterwards.
    A null id ranks below all others; rows with equal ids stand in order of a hash of their text.
    ``schema`` begins with the id.
    """
    # Ids travel as text: pandas would turn a column of whole numbers with nulls into floats.
    rows = docs.select(
        F.col(id_col).cast("long").cast("string").alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("rank"),
        text_key(F.col(text_col)).alias("body"),
    )
    order = [F.desc("rank"), F.asc("body")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    ends = ["part", "first_text", "last_text"]

    def number(id_: str | None) -> int | None:
        return None if id_ is None else int(id_)

    def frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
        while found := list(islice(rows, 1000)):
            yield pd.DataFrame(found, columns=names, dtype=object)

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None

        def pairs() -> Iterator[tuple]:
            nonlocal first, last
            for batch in batches:
                for row in zip(batch["id"], batch["text"]):
                    if last is None:
                        first = row
                    else:
                        yield number(last[0]), last[1], row[1]
                    last = row

        for frame in frames(compare(pairs())):
            yield frame.reindex(columns=names + ends).astype(object)
        if last is not None:
            end = {names[0]: number(last[0]), "part": TaskContext.get().partitionId(), "first_text": first[1], "last_text": last[1]}
            yield pd.DataFrame([end], columns=names + ends, dtype=object)

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = ((number(i), text, after) for b in batches for i, text, after in zip(b["id"], b["last_text"], b["next_text"]))
        return frames(compare(pairs))

    found = stored(ranges.mapInPandas(within, f"{schema}, part int, first_text string, last_text string"))
    last = found.where("part IS NOT NULL").select(F.col(names[0]).cast("string").alias("id"), *ends)
    parts = Window.partitionBy(F.lit(1))
    following = F.coalesce(F.lead("part").over(parts.orderBy("part")), F.min("part").over(parts))
    heads = last.select(F.col("part").alias("following"), F.col("first_text").alias("next_text"))
    met = last.join(last.select("part", following.alias("following")), "part").join(heads, "following")
    rest = met.select("id", "last_text", "next_text").mapInPandas(between, schema)
    return found.where("part IS NULL").select(*names).unionByName(rest)


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Fingerprints of each text and of an edited version, with their likeness, to see how well edits are caught.

    The edit replaces the last half of a text (rounded down, in code points) by as much of the
    start of the next document, or all of it where that is shorter.  Returns one row per document:
    id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """

    def compare(pairs: Iterator[tuple]) -> Iterator[tuple]:
        sampler = WeightedSampler(slots)
        sign = lambda text: sampler.sign(shingle_hashes(text))
        last, last_signature = None, None
        for id_, text, following in pairs:
            half = len(text) // 2
            edited = text[: len(text) - half] + following[:half]
            own = last_signature if text == last else sign(text)
            other, changed = sign(following), sign(edited)
            last, last_signature = following, other
            yield (
                id_, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.tobytes().hex(), changed.tobytes().hex(),
                likeness(own, changed), likeness(own, other),
            )

    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_neighbour(docs, compare, schema, id_col, text_col)
