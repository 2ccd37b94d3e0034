"""Stretches of a text that repeat with a period, found by internal pattern matching over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rttflow.llm.words import bind, chunks, hash_words

#: A run has this many words at least, and this many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of the shortest block. The first part of a run, without its last period, has room for one.
SHORTEST = 8


class Positions:
    """A wavelet tree over an array of distinct positions, for range successors of many queries at once."""

    def __init__(self, values: np.ndarray):
        self.bits = range(max(1, int(len(values)).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (values >> bit & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(one, dtype=np.int32))))
            self.zeros.append(len(one) - int(self.ones[-1][-1]))
            values = np.concatenate((values[~one], values[one]))

    def below(self, left: np.ndarray, right: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the values at ``left`` to ``right`` (exclusive) are less than ``value``."""
        count = np.zeros(len(left), np.int64)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            one, low, high = (value >> bit & 1).astype(bool), ones[left], ones[right]
            count += np.where(one, (right - high) - (left - low), 0)
            left, right = np.where(one, zeros + low, left - low), np.where(one, zeros + high, right - high)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value with ``place`` smaller ones among those at ``left`` to ``right``."""
        value = np.zeros(len(left), np.int64)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros, strict=True):
            low, high = ones[left], ones[right]
            less = (right - high) - (left - low)
            one = place >= less
            place, value = np.where(one, place - less, place), value | one.astype(np.int64) << bit
            left, right = np.where(one, zeros + low, left - low), np.where(one, zeros + high, right - high)
        return value

    def successor(self, left: np.ndarray, right: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest value of at least ``least`` among those at ``left`` to ``right``; -1 if there is none."""
        count = self.below(left, right, least)
        found = np.full(len(left), -1)
        some = count < right - left
        found[some] = self.smallest(left[some], right[some], count[some])
        return found


def block_classes(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """``length, step, classes`` for block lengths 8, 12, 16, 24, 32 and so on, until one reaches ``longest``.

    Two positions have the same class if the next ``length`` words are equal,
    and classes are in the order of those words. ``step`` is how far apart
    blocks may start for each run with a period between this length and the one
    before to hold a whole block that is a period or more away from its end.
    """

    def pairs(by: int, classes: np.ndarray) -> np.ndarray:
        later = np.zeros(len(classes), np.int64)
        later[:-by] = classes[by:] + 1
        return np.unique(classes * (len(classes) + 1) + later, return_inverse=True)[1]

    classes, length = words, 1
    while True:
        if length >= SHORTEST:
            yield length, length // 2, classes
            if length >= longest:
                return
            yield length * 3 // 2, length // 2, pairs(length // 2, classes)
            if length * 3 // 2 >= longest:
                return
        if length >= len(words):
            return
        classes, length = pairs(length, classes), length * 2


def periodic_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words``, by start and period.

    ``words`` numbers different words differently; texts are told apart by a
    number between them that occurs once. ``longest`` is the greatest period.

    Blocks on a dyadic grid ask for their next occurrence, by a range successor
    over the suffix array. If it starts before the block ends, the occurrences
    go on as a progression, and its difference is a candidate period. It is the
    smallest one, since a block is as long as its period or longer.
    """
    levels = list(block_classes(words, longest))
    order = np.lexsort((np.arange(len(words)), levels[-1][2])) if levels else np.zeros(0, int)
    places = Positions(order)
    found = set()
    for length, step, classes in levels:
        sorted_classes = classes[order]
        starts = np.arange(0, len(words), step)
        left, right = (np.searchsorted(sorted_classes, classes[starts], side) for side in ("left", "right"))
        repeated = right - left > 1
        starts, left, right = starts[repeated], left[repeated], right[repeated]
        period = places.successor(left, right, starts + 1) - starts
        near = (period > 0) & (period <= length)
        end = {}
        for start, q in zip(starts[near].tolist(), period[near].tolist(), strict=True):
            if start + q <= end.get(q, 0):
                continue  # in the run that the block before it gave
            low, high = start, start + length
            while low and words[low - 1] == words[low - 1 + q]:
                low -= 1
            while high + q < len(words):
                other = np.flatnonzero(words[high : high + length][: len(words) - high - q] != words[high + q : high + q + length])
                high += int(other[0]) if len(other) else min(length, len(words) - high - q)
                if len(other):
                    break
            end[q] = high + q
            if high + q - low >= max(LEAST_WORDS, LEAST_PERIODS * q):
                found.add((low, high + q - low, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def find(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    ``runs`` lists each run's ``start, length, period`` in words, by start and
    period: a stretch that repeats with that smallest period, has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, and can't be extended.
    ``collapsed`` has the words joined by one space, without what follows the
    first period of a run. Null and empty texts have no words. Repeated rows are
    searched alike, and an empty table gives an empty result.

    Only texts with a sequence of ``SHORTEST`` words that occurs twice can have a
    run, and only they are searched, many short ones at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches):
            raw = data.tobytes()
            texts = [raw[a:b].split() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
            grams, first = hash_words(data, edges).grams(SHORTEST)
            owner = np.repeat(np.arange(len(texts)), np.diff(first))
            by = np.lexsort((grams, owner))
            twice = (grams[by][1:] == grams[by][:-1]) & (owner[by][1:] == owner[by][:-1])
            number: dict[bytes, int] = {}
            words, at = [], {}
            for i in np.unique(owner[by][1:][twice]).tolist():
                at[i] = len(words)
                words += [number.setdefault(w, len(number)) for w in texts[i]]
                words.append(-1 - i)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            if words:
                owners, offsets = np.array(list(at)), np.array(list(at.values()))
                _, ids = np.unique(np.array(words), return_inverse=True)
                longest = max(len(texts[i]) for i in at) // LEAST_PERIODS
                for start, length, period in periodic_runs(ids, longest):
                    k = int(np.searchsorted(offsets, start, "right")) - 1
                    runs[owners[k]].append((start - int(offsets[k]), length, period))
            collapsed = []
            for text, found in zip(texts, runs, strict=True):
                if found:
                    kept = np.ones(len(text), bool)
                    for start, length, period in found:
                        kept[start + period : start + length] = False
                    text = [text[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(text).decode())
            listed = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs]
            columns = [pa.array([len(t) for t in texts], pa.int64()), pa.array(listed, run_type), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_words", "runs", "collapsed"])

    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def _most_repeated(runs: Column) -> Column:
    """The run with the greatest length in periods, compared exactly; the first of equal ones, null if there is none."""
    return F.reduce(
        F.slice(runs, 2, F.greatest(F.size(runs) - 1, F.lit(0))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def digests(docs: DataFrame) -> DataFrame:
    """What ``find`` gives for every row of ``docs``, in short.

    ``doc_id, n_runs``, the ``start, length, period`` of the run with most
    periods and ``exponent_milli``, their number in thousandths (null without a
    run), and SHA-256 digests of the list of runs and of the collapsed text.
    """
    line = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    best = bind(F.col("runs"), _most_repeated)
    hashes = F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    found = find(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), *hashes)
    exponent = F.expr("1000 * best.length div best.period").alias("exponent_milli")
    return found.select("doc_id", "n_runs", "best.start", "best.length", "best.period", exponent, "runs_sha256", "collapsed_sha256")
