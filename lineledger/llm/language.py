"""Language identification by compression.

For each language a raw-content zstandard dictionary is made of labelled texts.  A text is
compressed with every dictionary and takes the language of the smallest result.  Where
the two smallest results are nearly equal, the text is rejected.

A dictionary saves a limited number of bytes each time it is used.  Long texts are
therefore compressed in pieces, each with the dictionary afresh, so that the margin
between languages does not shrink with the text's length.

Texts are reduced to lower-case letters and single spaces first, so that markup,
numbers and upper case do not hide the language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
PIECE = 16384  # bytes compressed at a time
_NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class Training:
    """Bounds of the labelled sample; its size does not depend on the corpus."""

    texts: int = 200  # about so many labelled texts for each language
    excerpt: int = 400  # characters taken from each of them
    dictionary_bytes: int = 16384
    languages: int = 200  # the most frequent labels


def letters(text: str) -> str:
    return _NO_LETTERS.sub(" ", text).strip().lower()


def learn(labelled: DataFrame, text_col: str, lang_col: str, key: Column, training: Training = Training()) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled``; rows with a null text or label are ignored.

    ``key`` decides, by its hash, which rows are sampled.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = usable.groupBy(F.col(lang_col).alias("lang")).count().orderBy(F.desc("count"), "lang").limit(training.languages).collect()
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], int(min(1.0, training.texts / r["count"]) * 2**31))])
    pick = F.pmod(F.xxhash64(key), F.lit(2**31))
    ranked = usable.where(pick < share[F.col(lang_col)]).select(
        F.col(lang_col).alias("lang"), F.substring(text_col, 1, training.excerpt).alias("text"), pick.alias("pick")
    )
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text"))
    sample = ranked.withColumn("nth", nth).where(F.col("nth") <= 2 * training.texts).orderBy("lang", "nth").collect()
    texts: dict[str, list[str]] = {}
    for row in sample:
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    made = {lang: " ".join(x).encode()[: training.dictionary_bytes] for lang, x in texts.items()}
    return {lang: content for lang, content in made.items() if len(content) >= 8}


def identify(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.002, min_letters: int = 100, level: int = 6) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted``.

    ``score`` is the share by which the best language's result is smaller than the
    second best's; ties go to the first language in order of name.  Texts below ``min_letters``
    characters are too short for a clear margin and are not rejected for it.  A text that is null or has no letter is ``und``
    with score 0 and rejected.  With fewer than two languages there is no margin: score 1.
    Without any language every text is ``und``, and none with letters is rejected.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import zstandard

        compressors = {}
        for lang in sorted(dictionaries):
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            compressors[lang] = zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False)

        def one(text: str | None) -> tuple[str, float, bool]:
            plain = letters(text) if text else ""
            if not any(map(str.isalpha, plain)):
                return UNKNOWN, 0.0, False
            data = plain.encode()
            pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
            sizes = sorted((sum(len(c.compress(x)) for x in pieces), lang) for lang, c in compressors.items())
            if len(sizes) < 2:
                return sizes[0][1] if sizes else UNKNOWN, float(len(sizes)), True
            score = 1 - sizes[0][0] / sizes[1][0]
            return sizes[0][1], score, score >= min_margin or len(plain) < min_letters

        for texts in batches:
            yield pd.DataFrame([one(x) for x in texts], columns=["lang", "score", "accepted"])

    return predict(text)
