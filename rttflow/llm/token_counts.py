"""Token counts of texts, kept in a cache so that each different text is encoded once for each tokenizer."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.llm.tables import looked_up, staged
from rttflow.llm.words import chunks
from rttflow.warehouse.store import Warehouse

#: Tokens that a context window takes.
LIMIT = 1024


def encoder(kind: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts with a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file's content.

    No begin, end or other special tokens are added, and nothing is cut or padded.
    """
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def version(kind: str, model: bytes) -> str:
    """A name for the tokenizer: it changes with the file and with the library's version."""
    import sentencepiece
    import tokenizers

    library = sentencepiece if kind == ".model" else tokenizers
    return f"{library.__name__}-{hashlib.sha256(library.__version__.encode() + model).hexdigest()}"


def count(docs: DataFrame, tokenizer: str, cache: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer`` is a tokenizer's file, which only the driver reads, and
    ``cache`` a folder that all executors share. A text's digest is looked up
    in the cache under the tokenizer's version; texts that it lacks are encoded
    once, however many rows have them, and appended. The digest is taken after
    the one normalisation that can't change a count: a null text is an empty
    one. Runs may share a cache and stop at any time; a digest stored twice
    counts once. An empty table gives an empty result.
    """
    spark, kind, model = docs.sparkSession, Path(tokenizer).suffix, Path(tokenizer).read_bytes()
    name, store = version(kind, model), Warehouse(docs.sparkSession, cache)

    def known() -> DataFrame:
        stored = store.read("token-counts")
        if stored is None:
            return spark.createDataFrame([], "digest binary, n_tokens long")
        return stored.where(F.col("tokenizer") == name).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = encoder(kind, model)
        for rows, _, _ in chunks(batches):
            counts = pa.array(counted(rows.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("digest"), counts], ["digest", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = staged(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest), "digests")
    missing = staged(rows.select("digest").distinct().join(known(), "digest", "left_anti"), "missing-digests")
    if not missing.isEmpty():
        texts = docs.select(digest, text.alias("text")).groupBy("digest").agg(F.min("text").alias("text"))
        new = texts.join(missing, "digest", "left_semi").mapInArrow(encode, "digest binary, n_tokens long")
        new.withColumn("tokenizer", F.lit(name)).write.mode("append").partitionBy("tokenizer").parquet(store.path("token-counts"))
    over = (F.col("n_tokens") > limit).alias("over_limit")
    return looked_up(rows, known(), "digest").select("doc_id", "n_bytes", "n_tokens", over)
