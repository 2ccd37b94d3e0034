"""Hard negatives, token counts and periodic runs against plain versions of the same definitions."""

from __future__ import annotations

import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from rttflow.llm import negatives, runs, token_counts
from tests.llm.samples import sentence

VECTORS = "vec_id long, embedding array<float>, label int, vector string"


def plain_negatives(rows, anchors):
    """Every anchor against all rows, by the definition."""
    found = set()
    steps = {i: [int(np.floor(256 * float(np.float32(x)))) for x in e] for i, e, _, _ in rows}
    labels = {i: label for i, _, label, _ in rows}
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(steps[a], steps[i], strict=True)), i) for i in steps if i != a)
        for p, positive in [(-s, i) for s, i in scored if labels[i] == labels[a]][:5]:
            hard = [(i, -s) for s, i in scored if labels[i] != labels[a] and 50 * p <= -100 * s <= 95 * p][:3]
            found |= {(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(hard, 1)}
    return found


@pytest.mark.parametrize(("segment", "members"), [(1 << 14, 1 << 12), (32, 2)])
def test_negatives_equal_a_full_search(spark, monkeypatch, segment, members):
    """Vectors in a few directions, many of them equal, so that ties and long lists occur."""
    monkeypatch.setattr(negatives, "SEGMENT", segment)
    monkeypatch.setattr(negatives, "MEMBERS", members)
    monkeypatch.setattr(negatives, "STRIDE", 16)
    rng = np.random.default_rng(5)
    sides = rng.normal(size=(6, 8))
    rows = [(i, (sides[i % 6] * rng.choice([0.5, 1, 2]) + (i % 3) * rng.normal(size=8) / 4).tolist(), int(rng.integers(4)), "x") for i in range(240)]
    rows += [(240 + i, [0.5] * 8, i % 2, "x") for i in range(60)]
    odd = [(900, None, 1, "x"), (910, [1.0] * 8, None, "x"), (920, [float("nan")] * 8, 1, "x"), (930, [None] + [1.0] * 7, 1, "x"), (940, [float("inf")] * 8, 1, "x")]
    given = spark.createDataFrame(rows + odd + rows[:3], VECTORS)
    got = [tuple(r) for r in negatives.mine(given, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows, range(0, 300, 10))


def test_negatives_of_no_rows(spark):
    assert negatives.mine(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_large_components_are_scored_exactly():
    a = np.array([[2**26 + 1, 3], [-(2**26), 5]])
    assert negatives.products(a, a).tolist() == [[(2**26 + 1) ** 2 + 9, -(2**26 + 1) * 2**26 + 15], [-(2**26 + 1) * 2**26 + 15, 2**52 + 25]]
    with pytest.raises(ValueError, match="smaller scale"):
        negatives.products(a * 2**20, a)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer_and_are_reused(spark, tokenizer, monkeypatch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    texts = ["", None, "one", "one", " one", "<|endoftext|> naïve 漢字\n\n  x", sentence(1, 2000), "a" * 300_000, *["copy of a text"] * 50]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string, n_tokens string")
    cache = tempfile.mkdtemp(prefix="tokens-")
    want = [(i, len((t or "").encode()), n := len(plain.encode(t or "", add_special_tokens=False)), n > 1024) for i, t in enumerate(texts)]
    assert sorted(map(tuple, token_counts.count(docs, tokenizer, cache).collect())) == want
    stored = spark.read.parquet(f"{cache}/token-counts")
    assert stored.count() == len({t or "" for t in texts})

    def no_encoder(*_):
        raise AssertionError("every text is in the cache")

    more = docs.union(spark.createDataFrame([(99, "new text", "x", "x")], docs.schema))
    assert token_counts.count(more, tokenizer, cache).count() == len(texts) + 1
    assert spark.read.parquet(f"{cache}/token-counts").count() == len({t or "" for t in texts}) + 1
    monkeypatch.setattr(token_counts, "encoder", no_encoder)
    again = spark.createDataFrame(stored.collect(), stored.schema)  # as two runs at once would store them
    again.write.mode("append").partitionBy("tokenizer").parquet(f"{cache}/token-counts")
    assert sorted(map(tuple, token_counts.count(docs, tokenizer, cache).collect())) == want
    assert token_counts.count(docs.limit(0), tokenizer, cache).count() == 0


def test_another_tokenizer_has_its_own_counts(spark, tokenizer):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.path.dirname(tokenizer), "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "several words in a row"), (2, None)], "doc_id long, text string")
    cache = tempfile.mkdtemp(prefix="tokens-")
    token_counts.count(docs, tokenizer, cache).collect()
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count(docs, model, cache).collect()}
    assert got == {1: len(SentencePieceProcessor(model_file=model).encode("several words in a row")), 2: 0}


def plain_runs(words):
    """Every stretch with every period, by the definition."""
    found = []
    for q in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + q
                part = words[start : start + length]
                if length >= max(24, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_text(rng: random.Random) -> str:
    words: list[str] = []
    for _ in range(rng.randint(1, 4)):
        period = [f"w{rng.randrange(rng.choice([2, 3, 40]))}" for _ in range(rng.randint(1, 30))]
        words += (period * 9)[: rng.randint(1, 150)]
    return rng.choice([" ", "\t\n"]).join(words)


def test_runs_equal_a_full_search(spark):
    rng = random.Random(3)
    texts = [repeating_text(rng) for _ in range(300)] + ["", None, "\n \t", "a b", "é x " * 40, "long " * 30_000, sentence(2, 30_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(2)
    got = {r["doc_id"]: r for r in runs.find(docs).collect()}
    short = {r["doc_id"]: r for r in runs.digests(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        want = [(0, 30_000, 1)] if i == 305 else [] if i == 306 else plain_runs(words)
        assert [tuple(r) for r in got[i]["runs"]] == want
        dropped = {x for start, length, q in want for x in range(start + q, start + length)}
        collapsed = b" ".join(w for x, w in enumerate(words) if x not in dropped).decode()
        assert got[i]["collapsed"] == collapsed and got[i]["n_words"] == len(words)
        best = min(want, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None, None, None))
        told = "".join(f"{a},{b},{c}\n" for a, b, c in want)
        hashes = tuple(hashlib.sha256(x.encode()).hexdigest() for x in (told, collapsed))
        exponent = None if best[1] is None else 1000 * best[1] // best[2]
        assert tuple(short[i]) == (i, len(want), *best, exponent, *hashes)


def test_runs_of_no_rows(spark):
    assert runs.digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
