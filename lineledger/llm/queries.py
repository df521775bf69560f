"""The corpus operators with production settings, applied to the tables of a folder.

Each function takes a SparkSession and a folder with ``documents.parquet`` (doc_id, text,
lang, source, n_chars) or ``embeddings.parquet`` (vec_id, embedding), and returns one
result for the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import bpe, fingerprints, hamming_search, language, licences, line_dedup, mixing, passages, sharding, simhash, windows


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The word-level vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, which language profiles are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def line_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return line_dedup.drop_repeated_lines(_documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return hamming_search.nearest(vectors, F.col("vec_id") % 100 == 0).withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with a fifth held out from learning."""
    docs = _documents(spark, folder)
    out = held_out(F.col("doc_id"))
    dictionaries = language.learn(docs.where(~out), "text", "lang", F.col("doc_id"))
    found = docs.select("doc_id", out.alias("held_out"), language.identify(F.col("text"), dictionaries).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    sized = _documents(spark, folder).select(F.col("doc_id").alias("id"), "source", mixing.count_words(F.col("text")).alias("size"))
    planned = mixing.plan_copies(sized, mixing.source_targets(sized))
    return planned.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    found = _documents(spark, folder).select("doc_id", bpe.digests(F.col("text"), vocabulary()).alias("r"))
    return found.select("doc_id", "r.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.compare_edits(_documents(spark, folder)).withColumnRenamed("id", "doc_id")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards whose document counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = _documents(spark, folder).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(sized, F.col("doc_id"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = _documents(spark, folder)
    index = licences.LicenceIndex(licences.PHRASES + licences.NOTICES, *licences.document_frequency(docs, "text"))
    return docs.select("doc_id", licences.scan_licences(F.col("text"), index).alias("r")).select("doc_id", "r.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), "fingerprint", F.col("component").alias("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without windows of 400 bytes that occur twice."""
    found = windows.drop_repeated_windows(_documents(spark, folder))
    # A cut can fall between the bytes of one character; what is left of it shows as a replacement character.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", text.alias("text"))


def documents_without_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one holds."""
    return passages.drop_repeated_passages(_documents(spark, folder)).withColumnsRenamed({"id": "doc_id", "kept": "text"})
