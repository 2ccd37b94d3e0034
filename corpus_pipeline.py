"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Every stage takes the documents that the one before kept. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rttflow.llm import contamination, mixing, near_duplicates, quality, sharding
from rttflow.llm.tables import staged


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the text of a benchmark item."""
    return contamination.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    return mixing.take(docs)


def pack_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of each document of the mix."""
    return sharding.pack(docs)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
