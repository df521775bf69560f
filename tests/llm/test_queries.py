"""Every corpus job on small tables with odd rows, and the pipeline from documents to token ids.  All texts are made up."""

import hashlib
import random
import zlib

import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from lineledger.llm import queries as Q

WORDS = {"en": "the of and house with that water this", "de": "der und nicht haus mit ein wasser das"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    say = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) + rng.choice(["", "s", "er"]) for _ in range(n))
    rows = [(n, say(lang, 90), lang, rng.choice(["web", "web", "book", None])) for n, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, rows[0][1], "en", "web"), (101, None, None, "book"), (102, "", "en", "web"), (103, "12 345", None, None), (104, rows[2][1] + " end", "en", "book")]
    path = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    vectors = [(n, [rng.gauss(0, 1) for _ in range(8)]) for n in range(250)] + [(300, None), (301, [0.0] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return path


def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_every_document_has_one_row(spark, folder):
    ids = sorted(texts(spark, folder))
    for job in (Q.line_dedup_documents, Q.document_languages, Q.mixed_documents, Q.encoded_documents, Q.document_fingerprints, Q.sharded_documents,
                Q.licensed_documents, Q.near_duplicate_documents, Q.documents_without_repeats, Q.documents_without_passages):
        assert sorted(r.doc_id for r in job(spark, folder).collect()) == ids, job.__name__


def test_languages_are_learned_from_other_documents(spark, folder):
    found = {r.doc_id: r for r in Q.document_languages(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(r.lang_pred == ("en" if i % 2 == 0 else "de") for i, r in found.items() if i < 80)
    assert {found[i].lang_pred for i in (101, 102, 103)} == {"und"}


def test_sources_reach_their_targets(spark, folder):
    rows = Q.mixed_documents(spark, folder).collect()
    sizes = {i: len(t.encode().split()) for i, t in texts(spark, folder).items()}
    assert {r.doc_id: r.size for r in rows} == sizes
    # In order of source: book, web, null.
    weight = {"book": 1, "web": 2, None: 3}
    held = {s: sum(r.size for r in rows if r.source == s) for s in weight}
    target, open_, left = {}, set(weight), sum(held.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 3 * held[s]}
        target |= {s: 3 * held[s] for s in full} if full else share
        left -= sum(3 * held[s] for s in full)
        open_ = open_ - full if full else set()
    for source in weight:
        mine = [r for r in rows if r.source == source]
        assert all(abs(r.target - target[source]) < 0.01 and r.source_size == held[source] and r.taken <= 3 * r.size for r in mine)
        assert abs(sum(r.taken for r in mine) - target[source]) <= 100


def test_shards_hold_equally_many_documents(spark, folder):
    rows = Q.sharded_documents(spark, folder).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(found == list(range(len(found))) for found in slots.values())
    assert all(r.size == len(t.encode()) + 1 and r.text_crc32 == zlib.crc32(t.encode()) for r in rows for t in [texts(spark, folder)[r.doc_id]] if r.doc_id % 9 == 0)


def test_fingerprints_count_bits_of_all_shingles(spark, folder):
    found = {r.doc_id: r for r in Q.near_duplicate_documents(spark, folder).collect()}
    for i, text in texts(spark, folder).items():
        words = text.encode().lower().split()
        shingles = [b" ".join(words[n : n + 3]) for n in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        code = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[i].fingerprint == f"{code:016x}"
    assert found[100].component_id == found[0].component_id == 0
    assert found[101].component_id == found[102].component_id == 101


def test_what_is_left_of_texts(spark, folder):
    for job in (Q.documents_without_repeats, Q.documents_without_passages):
        left = {r.doc_id: r for r in job(spark, folder).collect()}
        assert all(r.kept_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in left.values())
        assert left[100].text == "" and left[4].n_removed == 0
    assert left[0].n_removed == 0 and left[104].text == "end"


def test_nearest_vectors(spark, folder):
    rows = Q.nearest_embeddings(spark, folder).collect()
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").where("vec_id < 300").collect()}
    hits = 0
    for query in (0, 100, 200):
        order = sorted((sum((x - y) ** 2 for x, y in zip(vectors[query], v)) ** 0.5, i) for i, v in vectors.items() if i != query)
        found = sorted((r.rank, r.vec_id) for r in rows if r.query_id == query)
        assert [rank for rank, _ in found] == list(range(1, 11))
        hits += len({i for _, i in order[:10]} & {i for _, i in found})
    assert hits >= 27


def test_the_pipeline_keeps_clean_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_repeated_lines(spark, corpus_pipeline.keep_known_languages(spark, docs, folder), folder), folder)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(80)) - {0} <= ids and not ids & {101, 102, 103}
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert encoded and all(len(r.ids) for r in encoded)
