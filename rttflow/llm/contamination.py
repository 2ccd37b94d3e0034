"""Benchmark decontamination: rare word sequences find passages, local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.llm.bitmaps import bitmap, within
from rttflow.llm.tables import staged
from rttflow.llm.words import Words, chunks, hash_words

#: Which words of a window make a seed: four in a row, or two on either side of a word that may be an edit.
SHAPES = (0, 1, 2, 3), (0, 1, 3, 4)
#: Words in the shortest seed, and in the longest window.
SEED, SPAN = 4, 5
#: Words of an item among whose seeds the rarer ones are chosen.
STRETCH = 16
#: Part of a stretch's seeds that can be left out. Half of an item has more of them, so a half is always found.
COMMON = 0.3
#: Alignment scores, for a word that agrees and for one that differs or is left out or put in.
MATCH, MISS = 2, -1
#: Least score of a leak, as a share of that of the item's exact text.
LEAK = 0.5
#: Cells that one step of an alignment works on at a time.
CELLS = 1 << 18


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of each item with its passage, both word hashes, as a share of the item's full score.

    Pairs are aligned side by side, one item word at a time. Gaps along the
    passage follow from a running maximum, since each of their words costs the same.
    """
    scores = np.zeros(len(items))
    order = sorted(range(len(items)), key=lambda i: (len(passages[i]), len(items[i])))
    start = 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and (stop - start + 1) * (len(passages[order[stop]]) + 1) <= CELLS:
            stop += 1
        part, start = order[start:stop], stop
        width, height = len(passages[part[-1]]), max(len(items[i]) for i in part)
        text, item = np.zeros((len(part), width), np.uint64), np.ones((len(part), height), np.uint64)
        for k, i in enumerate(part):
            text[k, : len(passages[i])], item[k, : len(items[i])] = passages[i], items[i]
        slope = -MISS * np.arange(1, width + 1, dtype=np.int32)
        row, best = np.zeros((len(part), width + 1), np.int32), np.zeros(len(part), np.int32)
        for j in range(height):
            cell = np.maximum(row[:, :-1] + np.where(text == item[:, [j]], MATCH, MISS), row[:, 1:] + MISS)
            row[:, 1:] = np.maximum.accumulate(np.maximum(cell, 0) + slope, axis=1) - slope
            best = np.maximum(best, row.max(axis=1))
        scores[part] = best / [MATCH * max(1, len(items[i])) for i in part]
    return scores


def seeds_in(words: Words, bits: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word position and hash of every seed, in that order; with ``bits``, of those that can be in that bitmap."""
    found = []
    for shape in SHAPES:
        grams, first = words.picked(shape)
        hits = np.arange(len(grams)) if bits is None else np.flatnonzero(within(bits, grams))
        text = np.searchsorted(first, hits, "right") - 1
        found.append((text, hits - first[text] + words.first[text], grams[hits]))
    text, at, grams = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((at, text))
    return text[order], at[order], grams[order]


def lists(column: pa.Array) -> list[np.ndarray]:
    """The hashes of each row of a list column, as views of one buffer."""
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    return np.split(column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), ends[:-1])


def item_words(items: DataFrame) -> DataFrame:
    """``item_id, words, seeds``: each item's word hashes, and the hash and ``stretch`` of its seeds."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches):
            words = hash_words(data, edges, punctuation=False)
            text, at, grams = seeds_in(words)
            size = np.diff(words.first)[text]
            # The last stretch of an item takes what is left over.
            stretch = np.minimum((at - words.first[text]) // STRETCH, np.maximum(size // STRETCH - 1, 0))
            pairs = pa.StructArray.from_arrays([pa.array(grams.view(np.int64)), pa.array(stretch.astype(np.int32))], ["gram", "stretch"])
            first = np.searchsorted(text, np.arange(len(words.first)))
            columns = [pa.ListArray.from_arrays(pa.array(f.astype(np.int32)), v) for f, v in ((words.first, pa.array(words.hashes.view(np.int64))), (first, pairs))]
            yield pa.RecordBatch.from_arrays([rows.column("item_id"), *columns], ["item_id", "words", "seeds"])

    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, words array<long>, seeds array<struct<gram: long, stretch: int>>"
    return items.select("item_id", "text").mapInArrow(read, schema)


def rare_seeds(items: DataFrame) -> DataFrame:
    """``item_id, gram``: each stretch's seeds without those that most other items share, ``COMMON`` of them at most.

    So a phrase that many items have, such as the wording of a question, is no
    seed where its item has rarer words nearby, and the documents that have the
    phrase aren't paired with all those items. How often documents have a seed
    plays no part: copies of an item can't hide it.
    """
    every = staged(items.select("item_id", F.inline("seeds")).distinct(), "item-seeds")
    counts = every.groupBy(F.col("gram").alias("of")).agg(F.count_distinct("item_id").alias("n"))
    counted = every.join(counts, F.col("gram") == F.col("of"))
    limits = counted.groupBy("item_id", "stretch").agg(F.percentile("n", 1 - COMMON).alias("most"))
    return counted.join(limits, ["item_id", "stretch"]).where("n <= most").select("item_id", "gram").distinct()


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, score``: the documents that hold an item's text, exactly or edited.

    ``docs`` has ``doc_id`` and ``text``, ``items`` (the benchmark) ``item_id``
    and ``text``. Case and punctuation don't count. Passages around an item's
    rarer seeds, long enough for the longest item on either side, are aligned
    with the items whose seeds they have, unless they lack too many of the
    item's words to reach ``LEAK``; ``score`` is 1 for the full text, and the
    best if a document has several passages. Items of fewer than ``SEED`` words
    can't be told from common phrases and match nothing, nor do null and empty
    texts or null item ids. Equal passages are aligned once. Repeated rows give
    the same as one, and an empty table on either side gives an empty result.
    """
    items = staged(item_words(items.where("item_id is not null")).distinct(), "items")
    seeds = staged(rare_seeds(items), "seeds")
    bits = bitmap(seeds, F.col("gram"))
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches):
            words = hash_words(data, edges, punctuation=False)
            doc, at, grams = seeds_in(words, bits)
            new = np.flatnonzero(np.append(True, (np.diff(doc) > 0) | (np.diff(at) > reach))) if len(doc) else doc
            found = [
                (doc[a], words.hashes[max(words.first[doc[a]], at[a] - reach) : min(words.first[doc[a] + 1], at[b - 1] + SPAN + reach)], np.unique(grams[a:b]))
                for a, b in zip(new, np.append(new[1:], len(doc))[: len(new)], strict=True)
            ]
            ids = rows.column("doc_id").take(pa.array([i for i, _, _ in found], pa.int64()))
            columns = [pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "words", "grams"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [lists(batch.column(c)) for c in ("item", "words")]
            near = [i for i, (item, words) in enumerate(zip(*sides, strict=True)) if np.isin(item, words).sum() >= LEAK * len(item)]
            ids = [batch.column(c).take(pa.array(near, pa.int64())) for c in ("passage", "item_id")]
            scores = pa.array(align(*([side[i] for i in near] for side in sides)))
            yield pa.RecordBatch.from_arrays([*ids, scores], ["passage", "item_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    passages = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, words array<long>, grams array<long>")
    passages = staged(passages.withColumn("passage", F.xxhash64("words")), "passages")
    once = passages.dropDuplicates(["passage"])
    pairs = once.select("passage", F.explode("grams").alias("gram")).join(seeds, "gram").select("passage", "item_id").distinct()
    sides = pairs.join(once.select("passage", "words"), "passage").join(items.select("item_id", F.col("words").alias("item")), "item_id")
    kind = items.schema["item_id"].dataType.simpleString()
    scored = sides.select("passage", "item_id", "item", "words").mapInArrow(score, f"passage long, item_id {kind}, score double")
    held = passages.select("doc_id", "passage").join(scored.where(F.col("score") >= LEAK), "passage")
    return held.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item's text."""
    found = leaks(docs, items).select(F.col("doc_id").alias("leaked")).distinct()
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti").select("row.*")
