"""Mixing sources to target weights by systematic sampling over whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rttflow.llm.tables import numbered
from rttflow.llm.words import word_array

#: Weights given to the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: No source and no document is taken more often than this.
MOST_COPIES = 3
#: Random offsets drawn for a source; the one whose documents come nearest to the target is used.
OFFSETS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target``: how many words the mix takes of each source.

    The sources share the total size by weight. A source stops at
    ``MOST_COPIES`` times its own size and the others share what is left, by
    weight again. All shares are then ``min(cap, level * weight)`` for one
    common level, found from running sums over the sources' saturation levels.
    """
    names = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights))
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("weight", weight).withColumn("cap", MOST_COPIES * F.col("source_size"))
    per = per.withColumn("full_at", F.col("cap") / F.col("weight"))
    every, upto = Window.partitionBy(), Window.partitionBy().orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    others = F.sum("weight").over(every) - F.sum("weight").over(upto)
    needed = F.sum("cap").over(upto) + F.col("full_at") * others
    per = per.withColumn("full", needed <= F.sum("source_size").over(every))
    left = F.sum("source_size").over(every) - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(every)
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least(F.col("cap"), level * F.col("weight")))
    return per.select("source", "source_size", target.cast("double").alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies, source`` for every row of ``docs``.

    ``size`` counts words (null text: 0). Each document of a source has the same
    expected number of copies, target over source size. The expected copies are
    summed up in order of size, shifted by one random offset per source, and a
    document is emitted once for each whole number its part of the sum crosses;
    the order by size spreads short and long documents evenly over the copies.
    Of ``OFFSETS`` offsets drawn, the one that comes nearest to the target is used.
    The offset and the order of equal sizes follow from ``seed``, so a rerun
    takes the same documents. A null source is a source of its own. Repeated
    rows are documents of their own. An empty table gives an empty mix.
    """
    taken = (F.col("copies") * F.col("size")).alias("taken")
    mixed = _copies(docs.select("doc_id", "source", _size()), weights, seed)
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies", "source")


def take(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix`` takes it, with its columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    mixed = _copies(docs.select("doc_id", "source", _size(), row), weights, seed)
    return mixed.where("copies > 0").select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def _size() -> Column:
    return F.size(word_array(F.col("text"))).cast("long").alias("size")


def _copies(sized: DataFrame, weights: tuple[int, ...], seed: int) -> DataFrame:
    """``sized`` with its source's size and target and the number of ``copies``."""
    sized = sized.withColumn("lot", F.xxhash64(F.lit(seed), F.col("doc_id")))
    ranked = numbered(sized, ["source"], ["size", "lot", "doc_id"], "place")
    targets = source_targets(ranked, weights).select(F.col("source").alias("of"), "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = ranked.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("rate", rate)

    def copies(offset: Column) -> Column:
        start, end = (F.floor(F.col("rate") * place + offset) for place in (F.col("place"), F.col("place") + 1))
        return end - start

    offsets = [F.pmod(F.xxhash64(F.lit(seed + k), F.col("source")), F.lit(1 << 20)) / (1 << 20) for k in range(OFFSETS)]
    misses = [F.struct(F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")), F.first(o)) for o in offsets]
    best = placed.groupBy("source").agg(F.array_min(F.array(*misses))["col2"].alias("offset"))
    best = best.withColumnRenamed("source", "by")
    return placed.join(best, F.col("source").eqNullSafe(F.col("by"))).withColumn("copies", copies(F.col("offset")))
