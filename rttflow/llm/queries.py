"""One entry point per corpus job: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rttflow.llm import contamination, languages, mixing, near_duplicates, quality, sharding, token_counts, urls
from rttflow.warehouse.store import new_work_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with shards even in bytes, tokens and rows."""
    return sharding.pack(table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the labelled ones."""
    return languages.identify(table(spark, folder, "documents"))


def find_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold the text of a benchmark item."""
    return contamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix by source weights takes each document."""
    return mixing.mix(table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return quality.judge(table(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the url rules allow or block each page."""
    return urls.judge(table(spark, folder, "pages"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.groups(table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, with a new cache; give ``token_counts.count`` a lasting folder to keep it for later runs."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count(table(spark, folder, "documents"), tokenizer, new_work_folder(spark, "token-cache"))
