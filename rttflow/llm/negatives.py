"""Hard negatives for contrastive training: anchors of a cluster share one candidate list and walk it until no better one can follow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rttflow.llm.tables import numbered, staged

#: Clusters of anchors, each with a list of all candidates, and the anchors whose vectors they are fitted to at most.
CLUSTERS = 8
SAMPLE_ANCHORS = 4096
#: Candidates in a segment of a list, and anchors that one task walks along it.
SEGMENT = 1 << 14
MEMBERS = 1 << 12
#: Candidates scored between two looks at the bound.
STRIDE = 1 << 10
#: Room for rounding in a bound, as a share of it.
SLACK = 1e-7


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector, norm``: rows with a label and finite components, in whole steps of 1 / ``scale``."""
    steps = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd)
    once = rows.select("vec_id", F.struct("label", steps.alias("vector")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return once.select("vec_id", "row.*").withColumn("norm", F.sqrt(squares))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix; short ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(column), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two integer matrices' rows, exactly, by floats where these can't round."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    if largest < 2**56:
        return a @ b.T
    raise ValueError("inner products don't fit 56 bits; use a smaller scale")


def fit_centers(anchors: DataFrame, width: int) -> np.ndarray:
    """Unit centers of at most ``CLUSTERS`` groups of anchors with similar directions, by spherical k-means on a bounded sample."""
    sample = anchors.where("norm > 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ANCHORS).select("vector").toArrow()
    points = matrix(sample["vector"].combine_chunks(), width).astype(float)
    if not len(points):
        return np.eye(1, max(1, width))
    points = np.unique(points / np.linalg.norm(points, axis=1, keepdims=True), axis=0)
    centers = points[np.linspace(0, len(points) - 1, min(CLUSTERS, len(points))).astype(int)]
    for _ in range(20):
        nearest = np.argmax(points @ centers.T, axis=1)
        sums = np.array([points[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centers)])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(sizes > 1e-12, sums / np.maximum(sizes, 1e-12), centers)
    return centers


def angles(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The angle of each vector with each center; 0 for a vector of zeros."""
    sizes = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(sizes > 0, np.arccos(np.clip(vectors @ centers.T / np.maximum(sizes, 1e-12), -1, 1)), 0)


def clustered(anchors: DataFrame, centers: np.ndarray, width: int) -> DataFrame:
    """``anchors`` with the ``cluster`` of the nearest center and the ``angle`` to it."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = angles(matrix(batch.column("vector"), width).astype(float), centers)
            nearest = found.argmin(axis=1)
            yield batch.append_column("cluster", pa.array(nearest, pa.int32())).append_column("angle", pa.array(found[np.arange(len(found)), nearest], pa.float64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
    return anchors.mapInArrow(assign, f"{schema}, cluster int, angle double")


def shared_lists(rows: DataFrame, centers: np.ndarray, radius: dict[int, float], width: int) -> DataFrame:
    """Each cluster's list of all ``rows``: ``cluster, bound, vec_id, label, vector, segment``, best bound first.

    ``bound`` is the highest score that a candidate can have with an anchor of
    length 1 in the cluster: its length times the cosine of the least angle
    between them. A list is cut into segments of equal size, whatever the ties.
    """

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column("vector"), width).astype(float)
            apart, norm = angles(vectors, centers), np.linalg.norm(vectors, axis=1)
            for k, most in radius.items():
                bound = norm * np.cos(np.maximum(apart[:, k] - most, 0)) + norm * SLACK
                yield batch.append_column("cluster", pa.array(np.full(len(batch), k), pa.int32())).append_column("bound", pa.array(bound))

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector {kinds['vector']}, cluster int, bound double"
    listed = rows.select("vec_id", "label", "vector").mapInArrow(bounds, schema)
    placed = numbered(listed, ["cluster"], [F.col("bound").desc(), "vec_id"], "place")
    return placed.select("*", F.floor(F.col("place") / SEGMENT).cast("int").alias("segment")).drop("place")


#: Stands for no candidate, and for a score that no candidate has; both fit 64 bits as floats too.
NONE, NEVER = -(2**62), 2**62


def merge(scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` highest scores of each row, ties by smaller id, with their ids."""
    order = np.lexsort((ids, -scores), axis=-1)[..., :keep]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def walk(members: pa.Table, listed: pa.Table, keep: int, same: bool, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Walk a segment of a list: the best scores and their ids (member x window x ``keep``), and what a score must reach to matter.

    Candidates are of the anchor's label if ``same``, else of another, and score
    from ``low`` to ``high``, in hundredths, for each of a member's windows. A
    member leaves the list where its bound falls below the ``keep``-th best
    score so far, or below the window, in all windows.
    """
    listed = listed.sort_by([("bound", "descending"), ("vec_id", "ascending")])
    bounds, ids = listed["bound"].to_numpy(), listed["vec_id"].to_numpy()
    labels, vectors = listed["label"].to_numpy(), matrix(listed["vector"].combine_chunks(), width)
    anchor, own, norm = (members[c].to_numpy() for c in ("vec_id", "label", "norm"))
    own_vectors = matrix(members["vector"].combine_chunks(), width)
    lows, highs = members["low"].to_pylist(), members["high"].to_pylist()
    windows = max(map(len, lows))
    low = np.array([x + [NEVER] * (windows - len(x)) for x in lows], np.int64)
    high = np.array([x + [NONE] * (windows - len(x)) for x in highs], np.int64)
    least = np.where(low > high, NEVER, -(-low // 100))
    best, found = np.full((len(anchor), windows, keep), NONE), np.full((len(anchor), windows, keep), -1)
    for start in range(0, len(ids), STRIDE):
        need = np.maximum(best[:, :, -1], least).min(axis=1)
        active = np.flatnonzero(bounds[start] * norm + 1e-3 >= need)
        if not len(active):
            break
        by_id = start + np.argsort(ids[start : start + STRIDE], kind="stable")
        scores = products(own_vectors[active], vectors[by_id])
        allowed = ((labels[by_id] == own[active, None]) == same) & (ids[by_id] != anchor[active, None])
        every = np.arange(len(active))
        for w in range(windows):
            inside = allowed & (scores * 100 >= low[active, w, None]) & (scores * 100 <= high[active, w, None])
            left = np.where(inside, scores, NONE)
            top, who = [best[active, w]], [found[active, w]]
            for _ in range(keep):
                at = left.argmax(axis=1)  # the smallest id among equal scores
                top.append(left[every, at, None])
                who.append(ids[by_id][at, None])
                left[every, at] = NONE
            best[active, w], found[active, w] = merge(np.concatenate(top, axis=1), np.concatenate(who, axis=1), keep)
    return best, found, np.maximum(best[:, :, -1], least).min(axis=1)


def search(members: DataFrame, lists: DataFrame, keep: int, same: bool, width: int) -> DataFrame:
    """``anchor_id, window, place, found_id, score``: the first ``keep`` candidates in each window of every member, ``place`` from 1.

    All members walk the first segment of their cluster's list. Its scores tell
    how far along the list a better candidate can be, and each member walks only
    the segments up to there, all at once.
    """
    key = ["cluster", "segment", "block"]
    id_kind = members.schema["vec_id"].dataType.simpleString()
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
    names = ["anchor_id", "window", "found_id", "score"]

    def walked(pairs: pa.Table, listed: pa.Table) -> pa.Table:
        if not pairs.num_rows or not listed.num_rows:
            return pa.table([pa.array([], t) for t in types], names)
        best, found, need = walk(pairs, listed, keep, same, width)
        i, w, k = np.nonzero(best > NONE)
        anchor = pairs["vec_id"].to_numpy()
        # Window -1 tells what the rest of the list must reach.
        columns = [np.append(anchor[i], anchor), np.append(w, np.full(len(anchor), -1)), np.append(found[i, w, k], anchor), np.append(best[i, w, k], need)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def along(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(*key, "vec_id", "label", "vector", "norm", "low", "high")
        walkers = pairs.select(*[F.col(k).alias(f"for_{k}") for k in key]).distinct()
        wanted = (F.col("cluster") == F.col("for_cluster")) & (F.col("segment") == F.col("for_segment"))
        listed = lists.join(walkers, wanted).select(*walkers.columns, *lists.columns).groupBy(*walkers.columns)
        schema = f"anchor_id {id_kind}, window int, found_id {id_kind}, score long"
        return pairs.groupBy(*key).cogroup(listed).applyInArrow(walked, schema)

    head = staged(along(members.withColumn("segment", F.lit(0))), "list-heads")
    tops = lists.where("segment > 0").groupBy("cluster", F.col("segment").alias("further")).agg(F.max("bound").alias("top"))
    open_members = members.join(head.where("window = -1").select(F.col("anchor_id").alias("vec_id"), "score"), "vec_id")
    ahead = open_members.join(tops, "cluster").where(F.col("top") * F.col("norm") + 1e-3 >= F.col("score"))
    rest = along(ahead.withColumnRenamed("further", "segment"))
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "found_id")
    return head.unionByName(rest).where("window >= 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows of ``vectors`` that ``is_anchor`` picks by ``vec_id``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; components are
    rounded down to whole steps of 1 / ``scale``, and a score is an inner product
    of such vectors. An anchor's positives are its best ``positives`` rows of the
    same label, and the negatives for each are the best ``negatives`` rows of
    other labels that score from ``least`` to ``most`` percent of the positive.
    Ties go to the smaller id.

    Rows without a label or with a null or non-finite component take no part.
    Rows with the same id count once, as the one with the smallest label and
    vector. Short vectors end in zeros. An empty table gives an empty result.
    """
    rows = staged(usable(vectors, scale), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    centers = fit_centers(rows.where(is_anchor), width)
    members = staged(clustered(rows.where(is_anchor), centers, width), "anchors")
    sizes = {r["cluster"]: r for r in members.groupBy("cluster").agg(F.max("angle").alias("angle"), F.count("*").alias("n")).collect()}
    blocks = F.array(*[F.lit(-(-sizes[k]["n"] // MEMBERS) if k in sizes else 1) for k in range(len(centers))])
    members = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.get(blocks, F.col("cluster"))))
    lists = staged(shared_lists(rows, centers, {k: r["angle"] for k, r in sizes.items()}, width), "candidate-lists")

    anywhere = members.withColumn("low", F.array(F.lit(NONE))).withColumn("high", F.array(F.lit(NEVER)))
    near = staged(search(anywhere, lists, positives, True, width), "positives")
    scores = F.transform(F.array_sort(F.collect_list(F.struct("place", "score"))), lambda p: p["score"])
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(scores.alias("scores"))
    low, high = F.transform("scores", lambda s: s * least), F.transform("scores", lambda s: s * most)
    bounded = members.join(windows, "vec_id").select(*members.columns, low.alias("low"), high.alias("high"))
    hard = search(bounded, lists, negatives, False, width)
    pairs = near.select("anchor_id", (F.col("place") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(hard, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
