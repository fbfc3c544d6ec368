"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go
on, with the columns of ``documents``; the last returns packed pieces.  Every
stage's result is written before the next one reads it, so a lost executor or
a stopped job repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import exact_dedup, language, mixing, queries, simhash
from strata.llm.common import read_table, stored
from strata.session import ensure_session


def prepare(spark: SparkSession) -> None:
    """Send whole texts to Python in batches of some megabytes, as each stage's
    workers keep the memory that their largest batch took."""
    ensure_session(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language can be told."""
    prepare(spark)
    return language.keep_identified(docs, language.learn_languages(docs))


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    prepare(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def not_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare(spark)
    return simhash.drop_near_duplicates(docs, **queries.SIMHASH)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled."""
    prepare(spark)
    return mixing.mix_sources(docs, **queries.MIX)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the packed sequences."""
    prepare(spark)
    return queries.pack(docs)


STAGES = [
    ("language identification", identified),
    ("exact duplicates", distinct),
    ("near-duplicates", not_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
