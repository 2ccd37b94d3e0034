"""The whole chain from documents to shards, on documents made up for the test."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from tests.llm.samples import sentence
from tests.llm.test_corpus import CLASHING

def prose(seed: int) -> str:
    """Made-up words between common ones, without repeats."""
    stop = ["the", "and", "of", "to", "in"]
    return " ".join(f"{w} {stop[i % 5]}" if i % 2 else w for i, w in enumerate(sentence(seed, 80).split())) + "."


def run(spark, rows, items):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_documents_pass_all_stages_whatever_their_columns(spark):
    leak = sentence(900, 40)
    texts = [prose(i) for i in range(20)] + [prose(0), f"{prose(50)} {leak}", None, "", "too short"]
    rows = [(i, t, "en", "web", *"abcde") for i, t in enumerate(texts)]
    found = run(spark, rows + rows[3:4], [(1, leak)]).collect()
    # The copy, the leak and the junk are gone; one source keeps its size, so every other document is taken once.
    assert sorted(r["doc_id"] for r in found) == list(range(20))
    assert len({(r["shard"], r["slot"]) for r in found}) == 20


def test_no_documents_give_no_shards(spark):
    assert run(spark, [], [(1, "an item")]).count() == 0
