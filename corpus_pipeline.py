"""From raw documents to token ids, in stages that are stored one after the other.

Each stage takes (spark, docs, folder of source tables) and returns a DataFrame.  All but the last return
the columns of ``documents``.  ``run`` writes every stage's result as Parquet to the cluster's shared folder
and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineledger.llm import bpe, language, line_dedup, mixing, simhash
from lineledger.llm.common import stored
from lineledger.llm.queries import vocabulary


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; texts without letters and those that fit no language go."""
    dictionaries = language.learn(docs, "text", "lang", F.col("doc_id"))
    judged = docs.select(F.struct("*").alias("row"), language.identify(F.col("text"), dictionaries).alias("p"))
    return judged.where("p.accepted").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Later copies of repeated line runs are cut out of the texts."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target shares."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.round_trip(docs, ["doc_id", "source"], "text", vocabulary())


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
