"""Language ID, BPE, fingerprints and licence notices on small made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lineledger.llm import bpe, language, licences
from lineledger.llm.fingerprints import WeightedSampler, compare_edits, likeness, shingle_hashes

WORDS = {"en": "the of and house with that water this", "de": "der und nicht haus mit ein wasser das", "fr": "le et pas maison avec une eau ce"}


def sentences(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_languages_are_told_apart_and_rejected_without_margin(spark):
    rng = random.Random(2)
    rows = [(n, sentences(rng, lang, 60), lang) for n, lang in enumerate(sorted(WORDS) * 30)]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !!", "en"), (902, "", None)], "doc_id long, text string, lang string")
    learned = language.learn(docs.where("doc_id % 3 != 0 OR doc_id < 30"), "text", "lang", F.col("doc_id"))
    out = docs.select("*", language.identify(F.col("text"), learned).alias("p")).collect()
    assert all(r.p.lang == r.lang and r.p.accepted and 0 < r.p.score <= 1 for r in out if r.doc_id < 900)
    assert [(r.p.lang, r.p.score, r.p.accepted) for r in out if r.doc_id >= 900] == [("und", 0.0, False)] * 3
    alike = {"aa": learned["en"], "bb": learned["en"]}
    same = docs.where("doc_id = 0").select(language.identify(F.col("text"), alike).alias("p")).first().p
    assert (same.lang, same.accepted) == ("aa", False)
    assert language.learn(docs.limit(0), "text", "lang", F.col("doc_id")) == {}


def test_very_long_texts_keep_their_margin(spark):
    rng = random.Random(3)
    rows = [(n, sentences(rng, lang, 60), lang) for n, lang in enumerate(sorted(WORDS) * 30)]
    learned = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "text", "lang", F.col("doc_id"))
    long = spark.createDataFrame([(lang, sentences(rng, lang, 400_000)) for lang in sorted(WORDS)], "lang string, text string")
    found = long.select("lang", language.identify(F.col("text"), learned).alias("p")).collect()
    assert [(r.p.lang, r.p.accepted) for r in found] == [(r.lang, True) for r in found]


def test_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = Tokenizer.from_file(path)
    texts = ["", None, "Hello's World 12345 ½", "ΑΣ İstanbul ǅ", "a<|endoftext|>b <|END", "é 한글 👩‍👩‍👧", "a" * 999, "x\x1cy\x85z", "\x00 '' 'RE"]
    with open(path, encoding="utf-8") as file:
        docs = spark.createDataFrame([(t, None) for t in texts], "text string, ids long")
        found = bpe.round_trip(docs, ["text"], "text", file.read(), rows_at_once=2).collect()
    for row in found:
        ids = theirs.encode(row.text or "", add_special_tokens=False).ids
        assert (row.ids, row.decoded) == (ids, theirs.decode(ids, skip_special_tokens=False))


def test_fingerprints_estimate_generalised_jaccard():
    rng = random.Random(4)
    sampler = WeightedSampler(slots=2048)
    weights = [{w: rng.choice([0, 1, 1, 2, 5]) for w in range(120)} for _ in range(2)]
    hashes = {w: shingle_hashes(f"word{w}")[0] for w in range(120)}
    signed = [sampler.sign(np.array([hashes[w] for w, n in x.items() for _ in range(n)], dtype="uint64")) for x in weights]
    a, b = weights
    truth = sum(min(a[w], b[w]) for w in a) / sum(max(a[w], b[w]) for w in a)
    assert abs(likeness(*signed) - truth) < 0.05


def test_edited_documents(spark):
    same = "one two three four five six seven eight"
    texts = {5: same, 3: "éé", 9: None, 1: same, 2**60 + 1: "x y", None: "last"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = {r.id: r for r in compare_edits(docs).collect()}
    assert {k: r.n_chars for k, r in found.items()} == {k: len(t or "") for k, t in texts.items()}
    assert found[5].fingerprint == found[1].fingerprint and found[9].near_edited == 1.0 and found[9].near_next == 0.0
    assert compare_edits(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 500])
def test_every_document_meets_the_next_one(spark, rows):
    texts = [f"{n} " * (n % 7 + 1) for n in range(rows)]
    found = {r.id: r.edited_sha256 for r in compare_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    edited = [t[: len(t) - len(t) // 2] + texts[n - 1][: len(t) // 2] for n, t in enumerate(texts)]
    assert found == {n: hashlib.sha256(t.encode()).hexdigest() for n, t in enumerate(edited)}


def test_licence_places(spark):
    rows = [("CC-BY is cc by; All rights reserved.",), (None,), ("Licensed under the Apache License, Version 2.0",), ("cc all rights by",)]
    docs = spark.createDataFrame(rows, "text string")
    index = licences.LicenceIndex(licences.PHRASES + licences.NOTICES, *licences.document_frequency(docs, "text"))
    found = [tuple(r.r) for r in docs.select(licences.scan_licences(F.col("text"), index).alias("r")).collect()]
    assert found == [
        (8, 3, 0, 5, "cc-by,reserved", "cc-by,reserved", 1.0),
        (0, 0, None, None, "", "", 0.0),
        (8, 0, None, None, "", "apache-2.0", 1.0),
        (4, 0, None, None, "", "", 0.0),
    ]


def test_every_place_of_a_phrase_is_found():
    rng = random.Random(4)
    index = licences.LicenceIndex(licences.PHRASES + licences.NOTICES, 100, {"license": 40, "cc": 3, "by": 90, "rights": 5})
    for _ in range(300):
        words = licences.file_words(" ".join(rng.choice("cc by all rights reserved general public license gnu the mit".split()) for _ in range(rng.randrange(60))))
        phrases = [(t.label, t.key.encode().split()) for t in licences.PHRASES]
        expected = sorted((label, i) for label, key in phrases for i in range(len(words)) if words[i : i + len(key)] == key)
        assert sorted((t.label, at) for t, at, _ in index.scan(words) if t.base) == expected
        labels = {t.label for t in licences.NOTICES if t.key.encode().split() in [words[i : i + len(t.key.split())] for i in range(len(words))]}
        assert {t.label for t, *_ in index.scan(words) if not t.base} == labels


def test_cached_words_stay_within_their_bytes():
    # Made-up words without spaces, none of which occurs twice.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    bounded, library = bpe.WordEncoder(definition, cache_bytes=200_000), Tokenizer.from_str(definition)
    rng = random.Random(6)
    for _ in range(20):
        texts = ["".join(chr(rng.randrange(0x4E00, 0x4F00)) for _ in range(60)) for _ in range(20)]
        for text, (ids, decoded) in zip(texts, bounded.encode_batch(texts)):
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, dtype=np.uint32).tolist() == expected and decoded == library.decode(expected, skip_special_tokens=False)
        assert bounded.held < 200_000 + 20 * 6000


def test_licence_texts_and_headers():
    notices = {
        "Licensed under the MIT License": "mit",
        'Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the "Software")': "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "",
        "// SPDX-License-Identifier: MIT": "mit",
        "the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "gpl,lgpl",
        "it under the terms of the GNU Affero General Public License as published by": "agpl,gpl",
        "the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License": "gpl,gpl-3.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "are made available under the terms of the Eclipse Public License v2.0": "epl",
        "Shared under CC BY-NC-SA 4.0": "cc-by",
        "Available under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "subject to the Mozilla Public License Version 1.1": "",
    }
    # Word counts of a corpus in which only two notices are common.
    index = licences.LicenceIndex(licences.PHRASES + licences.NOTICES, 10000, {"mit": 1202, "license": 199, "released": 63, "the": 5875})
    found = {text: ",".join(sorted({t.label for t, _, _ in index.scan(licences.file_words(text))})) for text in notices}
    assert found == notices


def test_token_borders_equal_plain_merging():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = bpe.WordEncoder(file.read())
    rng = random.Random(4)
    tokens = [t for t in encoder.ids if t not in encoder.special]
    short = [t for t in tokens if len(t.removesuffix(encoder.end)) < 4]
    for known in [tokens] * 5000 + [short] * 5000:
        before, token = rng.choice(known).removesuffix(encoder.end), rng.choice(known)
        # Repeated letters leave several equal merges to choose from.
        for after in {token, before, before + encoder.end} & encoder.ids.keys():
            if before in encoder.ids:
                merged = encoder.merge([*encoder.symbols(before), *encoder.symbols(after)])
                assert encoder.can_follow(before, after) == (merged == [before, after])
