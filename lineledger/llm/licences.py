"""Finds licence notices with a positional index of rare words.

Templates are short notices with a label, taken from licence texts, file headers and
identifiers.  Each has a mandatory key phrase.  Words are ranked by how rare they are in
the corpus (inverse document frequency, counted over all documents), and the rarest words of each key phrase are
indexed with their positions.  A file's licence words are looked up, rarest first.  Each tells where a notice would have to start, and
only starts on which all rare words of a template agree are left.  There the key phrase must stand word for word.  So
every place where a notice can be is found, however its other words are put.  The share of all template words in their places is the
score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII letters and digits, and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def file_words(text: str) -> list[bytes]:
    """Words in UTF-8, A-Z in lower case."""
    return _WORD.findall(text.encode().lower())


@dataclass(frozen=True)
class Template:
    label: str
    notice: str
    key: str  # mandatory part of the notice
    base: bool = False  # counted at every place, and reported with positions


#: Phrases that count wherever they stand.
PHRASES = (
    Template("cc-by", "cc by", "cc by", base=True),
    Template("gpl", "general public license", "general public license", base=True),
    Template("reserved", "all rights reserved", "all rights reserved", base=True),
)
#: Usual notices: sentences of licence texts, headers of source files, and identifiers.  A key phrase tells its licence from all others.
NOTICES = (
    Template("0bsd", "with or without fee is hereby granted the software is provided as is", "fee is hereby granted the software is provided"),
    Template("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Template("agpl", "spdx license identifier agpl", "license identifier agpl"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("apache-2.0", "licensed under the apache license 2 0", "apache license 2 0"),
    Template("apache-2.0", "licensed under the apache 2 0 license", "apache 2 0 license"),
    Template("apache-2.0", "spdx license identifier apache 2 0", "license identifier apache 2 0"),
    Template("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
    Template("bsd", "licensed under the bsd license", "bsd license"),
    Template("bsd", "licensed under the bsd 2 clause license", "bsd 2 clause"),
    Template("bsd", "licensed under the bsd 3 clause license", "bsd 3 clause"),
    Template("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    Template("cc-by-4.0", "licensed under cc by 4 0", "cc by 4"),
    Template("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    Template("cc-by-nc-4.0", "licensed under a creative commons attribution noncommercial 4 0 international license", "commons attribution noncommercial 4 0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    Template("cc-by-sa-4.0", "licensed under a creative commons attribution sharealike 4 0 international license", "commons attribution sharealike 4 0"),
    Template("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    Template("epl", "spdx license identifier epl", "license identifier epl"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template(
        "gpl-2.0",
        "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        "gnu general public license as published by the free software foundation either version 2",
    ),
    Template("gpl-2.0", "spdx license identifier gpl 2 0", "license identifier gpl 2 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template(
        "gpl-3.0",
        "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        "gnu general public license as published by the free software foundation either version 3",
    ),
    Template("gpl-3.0", "spdx license identifier gpl 3 0", "license identifier gpl 3 0"),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    Template("isc", "licensed under the isc license", "isc license"),
    Template("isc", "spdx license identifier isc", "license identifier isc"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Template("lgpl", "under the terms of the gnu library general public license", "gnu library general public license"),
    Template("lgpl", "spdx license identifier lgpl", "license identifier lgpl"),
    Template("mit", "released under the mit license", "mit license"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    Template("mit", "spdx license identifier mit", "license identifier mit"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license", "subject to the terms of the mozilla public license"),
    Template("mpl-2.0", "licensed under the mozilla public license version 2 0", "mozilla public license version 2 0"),
    Template("mpl-2.0", "spdx license identifier mpl 2 0", "license identifier mpl 2 0"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def document_frequency(docs: DataFrame, text_col: str, templates: Sequence[Template] = PHRASES + NOTICES) -> tuple[int, dict[str, int]]:
    """Number of documents, and of those that hold each word of the templates."""
    vocabulary = {w for t in templates for w in file_words(t.notice)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            seen[b""] += len(batch)
            for text in batch["text"]:
                seen.update(vocabulary.intersection(file_words(text or "")))
        yield pd.DataFrame([(w.decode(), n) for w, n in seen.items()], columns=["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = {r["word"]: r["n"] for r in counted.collect()}
    return counts.pop("", 0), counts


class LicenceIndex:
    """Postings of the rarest words of each key phrase: word -> (template, position in its notice)."""

    def __init__(self, templates: Sequence[Template], documents: int, frequency: dict[str, int], rare_words: int = 3) -> None:
        self.templates: list[tuple[Template, list[bytes], list[bytes], int]] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        #: How many words of each template are in the postings; all of them have to agree on a place.
        self.needed: list[int] = []
        self.idf: dict[bytes, float] = {}
        for n, template in enumerate(templates):
            notice, key = file_words(template.notice), file_words(template.key)
            key_at = next(i for i in range(len(notice)) if notice[i : i + len(key)] == key)
            self.idf |= {w: math.log((1 + documents) / (1 + frequency.get(w.decode(), 0))) for w in key}
            rarest = sorted(range(len(key)), key=lambda i: -self.idf[key[i]])[:rare_words]
            self.templates.append((template, notice, key, key_at))
            self.needed.append(len(rarest))
            for i in rarest:
                self.postings.setdefault(key[i], []).append((n, key_at + i))
        self.lookup = frozenset(self.postings)

    def candidates(self, words: list[bytes]) -> dict[int, tuple[int, set[int]]]:
        """By template: how many of its rare words were looked up, and the starts on which these agree."""
        agreed: dict[int, tuple[int, set[int]]] = {}
        for rare in sorted(self.lookup.intersection(words), key=lambda w: -self.idf[w]):
            places, at = [], -1
            for _ in range(words.count(rare)):
                at = words.index(rare, at + 1)
                places.append(at)
            for n, offset in self.postings[rare]:
                count, starts = agreed.get(n, (0, None))
                if starts is None or starts:
                    here = {at - offset for at in places}
                    agreed[n] = count + 1, here if starts is None else starts & here
        return agreed

    def scan(self, words: list[bytes]) -> list[tuple[Template, int, float]]:
        """(template, first word's position, score) of every notice."""
        found = []
        for n, (count, starts) in self.candidates(words).items():
            template, notice, key, key_at = self.templates[n]
            for start in starts if count == self.needed[n] else ():
                if start + key_at < 0 or words[start + key_at : start + key_at + len(key)] != key:
                    continue
                same = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(notice))
                found.append((template, max(0, start), same / len(notice)))
        return found


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan_licences(text: Column, index: LicenceIndex) -> Column:
    """Struct of the fields in ``RESULT`` for each text; a null text counts as empty.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about base phrases, ``labels``
    and ``score`` (of the best match, 0 without any) about all templates.
    """

    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = file_words(text or "")
            found = index.scan(words)
            starts = [at for t, at, _ in found if t.base]
            base = ",".join(sorted({t.label for t, _, _ in found if t.base}))
            labels = ",".join(sorted({t.label for t, _, _ in found}))
            rows.append((len(words), len(starts), min(starts, default=None), max(starts, default=None), base, labels, max((s for *_, s in found), default=0.0)))
        made = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in RESULT.split(", ")])
        return made.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
