"""Language identification: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.llm.words import chunks

#: A language is learned from this many labelled documents at most, different ones with the smallest hashes.
SAMPLE_PER_LANGUAGE = 500
#: Parts of the hash range in which a language's documents are ranked before the best of all parts are.
HASH_PARTS = 64
#: Subwords are hashed to this many rows of the embedding table.
BUCKETS = 1 << 12
#: Lengths of subwords in bytes.
LENGTHS = (3, 4)
UNKNOWN = "und"

_FOLD = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint64)
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def subword_shares(data: np.ndarray, edges: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the share of its subwords that falls into each bucket."""
    folded = _FOLD[data]
    codes = []
    for n in LENGTHS:
        code = np.full(max(0, len(folded) - n + 1), n, np.uint64)
        for j in range(n):
            code = (code << np.uint64(8)) | folded[j : j + len(code)]
        codes.append((code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - 12)).astype(np.int64))
    for start, stop in zip(edges[:-1], edges[1:], strict=True):
        parts = [c[start : max(start, stop - n + 1)] for n, c in zip(LENGTHS, codes, strict=True)]
        counts = np.bincount(np.concatenate(parts), minlength=BUCKETS).astype(np.float32)
        yield counts / max(1, counts.sum())


@dataclass
class Model:
    """Scores of a text are ``shares @ weights + bias`` over ``temperature``; lower scores than ``accept`` are doubtful."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax((shares @ self.weights + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 5, epochs: int = 60, width: int = 16) -> Model:
    """Learn embeddings and softmax by stochastic gradient descent, then calibrate on a fifth of the rows.

    The temperature is the one under which the fifth is most likely. ``accept``
    is the lowest score from which on 99 % of its predictions are right.
    """
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, rest = order[: len(order) // 5], order[len(order) // 5 :]
    truth = np.eye(len(languages), dtype=np.float32)[labels]
    embed = rng.normal(0, 1, (BUCKETS, width)).astype(np.float32)
    top, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    params, seen = [embed, top, bias], [np.full_like(p, 1e-8) for p in (embed, top, bias)]
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(rest), max(1, len(rest) // 64)):
            x = shares[batch]
            hidden = x @ embed
            error = (softmax(hidden @ top + bias) - truth[batch]) / max(1, len(batch))
            for p, s, g in zip(params, seen, (x.T @ (error @ top.T), hidden.T @ error, error.sum(axis=0)), strict=True):
                s += g * g
                p -= 0.1 * g / np.sqrt(s)
    model = Model(languages, embed @ top, bias)
    if len(held):
        right = labels[held]

        def loss(t: float) -> float:
            p = softmax((shares[held] @ model.weights + bias) / t)[np.arange(len(held)), right]
            return float(-np.log(p + 1e-12).mean())

        model.temperature = min(np.geomspace(0.1, 10, 41), key=loss)
        p = model.probabilities(shares[held])
        best = np.argsort(-p.max(axis=1))
        good = np.cumsum((p.argmax(axis=1) == right)[best]) / np.arange(1, len(best) + 1) >= 0.99
        if not good[-1]:
            model.accept = float(p.max(axis=1)[best[np.flatnonzero(good).max()]]) if good.any() else 1.0
    return model


def sample(labelled: DataFrame) -> DataFrame:
    """``lang, text`` of the rows to learn from: ``SAMPLE_PER_LANGUAGE`` different texts of each language at most.

    Those with the smallest hashes are taken, first in each part of the hash
    range and then of all parts, so that no task ranks a whole language. One
    document stands for all copies of a text; if its row is repeated, ``train``
    drops the repeats.
    """
    named = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("lot"), F.xxhash64("doc_id", "text").alias("row"))
    chosen = named.groupBy("lang", "lot").agg(F.min("row").alias("row")).withColumn("part", F.pmod("lot", F.lit(HASH_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy("lot"))
        chosen = chosen.withColumn("n", rank).where(F.col("n") <= SAMPLE_PER_LANGUAGE)
    return named.join(F.broadcast(chosen.select("lang", "row")), ["lang", "row"], "left_semi").select("lang", "text")


def train(labelled: DataFrame) -> Model | None:
    """A model from ``text`` and ``lang`` of a bounded sample of ``labelled``; none if no row has both."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches):
            found = [x.tobytes() for x in subword_shares(data, edges)]
            yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array(found, pa.binary())], ["lang", "shares"])

    rows = sample(labelled).mapInArrow(shares, "lang string, shares binary").distinct().collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["shares"])))
    languages = sorted({r["lang"] for r in rows})
    x = np.frombuffer(b"".join(r["shares"] for r in rows), np.float32).reshape(len(rows), BUCKETS)
    return fit(x, np.array([languages.index(r["lang"]) for r in rows]), languages)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``, from its whole text.

    A null text and one without a letter are ``und`` with score 0, and so is
    every text if there is no model. ``accepted`` is false for them and for
    scores below the model's calibrated limit.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches):
            known = rows.column("letters").to_numpy(zero_copy_only=False)
            names, best = [UNKNOWN] * len(known), np.zeros(len(known))
            if model:
                p = np.array([model.probabilities(x) for x in subword_shares(data, edges)])
                best = np.where(known, p.max(axis=1), 0.0)
                names = [model.languages[i] if k else UNKNOWN for i, k in zip(p.argmax(axis=1), known, strict=True)]
            accepted = known & (best >= (model.accept if model else 2.0))
            columns = [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(best, pa.float64()), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select("doc_id", "text", letters)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def identify(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, accepted``: learn from two thirds of ``docs``, predict all of it.

    A third of the ids, chosen by checksum, is held out from the learning.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 3 == 1
    found = predict(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
