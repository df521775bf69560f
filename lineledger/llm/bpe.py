"""Byte-pair encoding and decoding by a prefix-sharing walk over a trie of words.

A byte-pair encoding has a useful property: the encoding of a prefix is the encoding of
a shorter prefix plus one last token, and that token is the only one which both ends
there and stands next to the token before it unmerged.  So each trie node only needs
its last token.  The words of a batch are walked depth first; words with a common
prefix share its nodes, and each node is computed once.

Every task keeps a cache, bounded in bytes, from white-space separated pieces to their ids, so
frequent pieces are encoded once.  The vocabulary is a file of the public ``tokenizers`` format
with word-end suffixes; normalisation and pre-splitting follow that file's rules.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

# Python's str.split also splits at these four, which are no white space in Unicode.
_CONTROL = re.compile("[\x1c-\x1f]")
#: Bytes that a cached word or piece takes besides its characters: two places in tables and three objects.
_ENTRY = 350
_SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    stand_in = {b: 256 + n for n, b in enumerate(others)}
    return [chr(stand_in.get(b, b)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes with the vocabulary in ``definition`` (the text of a tokenizer file)."""

    def __init__(self, definition: str, cache_bytes: int = 300_000_000, cache_pairs: int = 300_000) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(a, b): n for n, (a, b) in enumerate(pairs)}
        self.makers: dict[str, list[tuple[int, str, str]]] = {}
        for (a, b), n in self.rank.items():
            self.makers.setdefault(a + b, []).append((n, a, b))
        self.lengths = {"": self.lengths_by_tail(""), self.end: self.lengths_by_tail(self.end)}
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.cache_bytes, self.cache_pairs = cache_bytes, cache_pairs
        self.adjacent: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.edges: tuple[dict[str, list | None], dict[str, list | None]] = ({}, {})
        self.forget()

    def merge(self, symbols: list[str]) -> list[str]:
        """Applies merges in order of rank until none is left."""
        while len(symbols) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(symbols, symbols[1:])]
            lowest = min(ranks)
            if lowest == len(self.rank):
                break
            merged, i = [], 0
            while i < len(symbols):
                joins = i < len(ranks) and ranks[i] == lowest
                merged.append(symbols[i] + symbols[i + 1] if joins else symbols[i])
                i += 2 if joins else 1
            symbols = merged
        return symbols

    def symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            stem = token.removesuffix(self.end)
            return [*stem[:-1], stem[-1] + self.end]
        return [*token]

    def lengths_by_tail(self, suffix: str) -> dict[str, list[int]]:
        """Lengths of the tokens of three letters or more, suffix not counted, by their last three letters."""
        found: dict[str, set[int]] = {}
        for token in self.ids:
            stem = token.removesuffix(self.end)
            if len(stem) > 2 and token == stem + suffix:
                found.setdefault(stem[-3:], set()).add(len(stem))
        return {tail: sorted(lengths, reverse=True) for tail, lengths in found.items()}

    def is_whole(self, token: str) -> bool:
        """Whether the letters of ``token`` alone merge into it."""
        known = self.whole.get(token)
        if known is None:
            known = self.whole[token] = self.merge(self.symbols(token)) == [token]
        return known

    def edge(self, token: str, right: bool) -> list[tuple[str, int]] | None:
        """What stands at one edge of ``token`` while it is merged: each part with the rank at which it is merged on.

        None if several merges make one of the parts, so that the ranks alone don't tell.
        """
        known = self.edges[right]
        if token not in known:
            makers = self.makers.get(token, [])
            if not makers:
                known[token] = [(token, len(self.rank))]
            elif len(makers) > 1:
                known[token] = None
            else:
                rank, *halves = makers[0]
                inner = self.edge(halves[right], right)
                known[token] = inner and [*inner[:-1], (inner[-1][0], rank), (token, len(self.rank))]
        return known[token]

    def stay_apart(self, before: str, token: str) -> bool:
        """Whether no merge crosses the border of two neighbouring tokens.

        Parts grow at both sides of the border in order of rank.  They merge across it if that comes before
        either is merged on within its token; of equal merges, the one further left is first.
        """
        left, right = self.edge(before, True), self.edge(token, False)
        if left is None or right is None:
            return self.merge([*self.symbols(before), *self.symbols(token)]) == [before, token]
        i = j = 0
        while True:
            (a, a_on), (b, b_on) = left[i], right[j]
            across = self.rank.get((a, b))
            if across is not None and across < a_on and across <= b_on:
                return False
            if i + 1 == len(left) and j + 1 == len(right):
                return True
            if a_on <= b_on:
                i += 1
            else:
                j += 1

    def can_follow(self, before: str | None, token: str) -> bool:
        """Whether ``token`` stays a token of its own after ``before`` (None: at the start)."""
        if before is None:
            return self.is_whole(token)
        known = self.adjacent.get((before, token))
        if known is None:
            if len(self.adjacent) > self.cache_pairs:
                self.adjacent.clear()
            known = self.adjacent[before, token] = self.is_whole(token) and self.stay_apart(before, token)
        return known

    def last_token(self, word: str, end: int, last: list[str | None], suffix: str = "") -> str:
        for length in (*self.lengths[suffix].get(word[max(0, end - 3) : end], ()), 2, 1):
            if length <= end:
                token = word[end - length : end] + suffix
                if token in self.ids and self.can_follow(last[end - length], token):
                    return token
        raise ValueError(f"the vocabulary cannot encode {word[:end]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """Tokens of distinct words in byte letters, by a depth-first walk over their trie.

        Sorted words visit the trie's nodes in depth-first order, so the path to the
        current node, with the last token at each depth, is all that is held of it.
        """
        found: dict[str, list[str]] = {}
        path, last = "", [None]
        for word in sorted(words):
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            del last[min(shared, len(word) - 1) + 1 :]
            for end in range(len(last), len(word)):
                last.append(self.last_token(word, end, last))
            path = word[:-1]
            token = self.last_token(word, len(word), last, self.end)
            tokens, at = [token], len(word) - len(token) + len(self.end)
            while at:
                tokens.append(last[at])
                at -= len(last[at])
            found[word] = tokens[::-1]
        return found

    def split(self, piece: str) -> list[str]:
        """Words in byte letters, and special tokens as they are, of a text without white space."""
        if self.specials and "<" in piece:
            return [w for part in self.specials.split(piece) for w in ([part] if part in self.special else self.split_plain(part))]
        return self.split_plain(piece)

    def split_plain(self, piece: str) -> list[str]:
        if piece.isascii() and piece.isprintable():
            return self.words.findall(piece.lower())
        # Lower case letter by letter: a final sigma is no exception here.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return ["".join([self.letters[b] for b in w.encode()]) for w in self.words.findall(plain)]

    def learn(self, pieces: Iterable[str]) -> None:
        """Adds the ids and the decoded text of distinct pieces to the cache."""
        words = {p: self.split(p) for p in pieces}
        for word, tokens in self.encode_words({*chain.from_iterable(words.values())} - self.word_ids.keys()).items():
            ids = array("I", [self.ids[t] for t in tokens])
            self.word_ids[word], self.word_text[word] = ids.tobytes(), self.decode(ids)
            self.held += _ENTRY + 2 * len(word) + 4 * len(ids) + 2 * len(self.word_text[word])
        for piece, parts in words.items():
            if len(parts) == 1:
                self.piece_ids[piece], self.piece_text[piece] = self.word_ids[parts[0]], self.word_text[parts[0]]
            else:
                self.piece_ids[piece] = b"".join([self.word_ids[w] for w in parts])
                self.piece_text[piece] = " ".join([self.word_text[w] for w in parts])
                self.held += len(self.piece_ids[piece]) + 2 * len(self.piece_text[piece])
            self.held += _ENTRY + 2 * len(piece)

    def forget(self) -> None:
        """Empties the caches; special tokens are words of their own."""
        self.word_ids = {t: array("I", [i]).tobytes() for t, i in self.special.items()}
        self.word_text = {t: t for t in self.special}
        self.piece_ids: dict[str, bytes] = {}
        self.piece_text: dict[str, str] = {}
        self.held = 0

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` with blanks between, as a vocabulary without a decoder asks for."""
        return " ".join([self.names[i] for i in ids])

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """(ids as unsigned 32-bit integers of this machine, decoded text) of each text."""
        split = [[p for p in _SPACE.split(t) if p] if _CONTROL.search(t) else t.split() for t in texts]
        if self.held > self.cache_bytes:
            self.forget()
        self.learn({*chain.from_iterable(split)} - self.piece_ids.keys())
        for pieces in split:
            yield b"".join(map(self.piece_ids.__getitem__, pieces)), " ".join(map(self.piece_text.__getitem__, pieces))


def round_trip(docs: DataFrame, keep: list[str], text_col: str, definition: str, rows_at_once: int = 1024) -> DataFrame:
    """The columns ``keep`` of every row, with ``ids`` (array of int) and ``decoded`` (their text).

    A null text counts as empty.  Results leave in small batches, since ids take more room than the text.
    """
    fields = [StructField(c, docs.schema[c].dataType) for c in keep]
    schema = StructType([*fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                *kept, texts = part.columns
                ids, decoded = zip(*encoder.encode_batch([t or "" for t in texts.to_pylist()]))
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays([*kept, lists, pa.array(decoded, pa.string())], names=[f.name for f in schema])

    return docs.select(*keep, F.col(text_col).alias("__text")).mapInArrow(run, schema)


def digests(text: Column, definition: str, rows_at_once: int = 2048) -> Column:
    """Struct of ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: what ``round_trip`` gives, without moving it."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition)
        for texts in batches:
            yield pd.DataFrame(
                [(len(ids) // 4, _sha(ids), _sha(decoded.encode())) for ids, decoded in _encoded(encoder, texts, rows_at_once)],
                columns=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run(text)


def _encoded(encoder: WordEncoder, texts: pd.Series, rows_at_once: int) -> Iterator[tuple[bytes, str]]:
    for start in range(0, len(texts), rows_at_once):
        yield from encoder.encode_batch([t or "" for t in texts[start : start + rows_at_once]])


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
