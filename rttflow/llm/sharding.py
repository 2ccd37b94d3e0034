"""Sharding by vector bin packing: bytes, tokens and rows are balanced together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.llm.tables import numbered, staged
from rttflow.llm.words import word_array

#: Bytes that a document takes in a shard besides its text.
ROW_BYTES = 8
#: A group that holds more than this part of a shard is placed before all others.
LARGE = 1 / 64
#: A group that holds more than this part of a shard is cut into pieces.
WHOLE = 1 / 4
#: What bytes, tokens and rows count for in the dot product; bytes are to be the most even.
WEIGHTS = np.array([8, 1, 0.1])
#: Groups packed by one task at a time.
BUCKET_GROUPS = 1 << 14


def place(loads: np.ndarray, room: np.ndarray) -> list[int]:
    """Put each load vector where its weighted dot product with the residual capacity is highest.

    Loads go largest first. ``room`` (shards x dimensions) is reduced in place.
    """
    shards = np.zeros(len(loads), dtype=int)
    for i in np.argsort(-(loads @ WEIGHTS), kind="stable"):
        shards[i] = best = int(np.argmax(room @ (WEIGHTS * loads[i])))
        room[best] -= loads[i]
    return shards.tolist()


def pack(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard, tokens`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus ``ROW_BYTES`` (null text: no bytes).
    Equal texts are one group and share a shard, unless the group holds more
    than ``WHOLE`` of a shard: then its rows are cut into equal pieces. Large groups,
    of which there can be only ``3 * shards / LARGE``, are placed first, on the
    driver. All others are dealt into buckets, one row for each group, and each
    bucket is packed by itself into its part of the room that the large groups
    leave, so the shards stay even in bytes, tokens and rows at any number of rows. ``slot``
    numbers a shard's rows from 0. The law kept is ``bytes``: shards have nearly
    equal sizes. Repeated rows are placed like any others; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.size(word_array(text)).cast("long").alias("tokens"),
            F.xxhash64(text).alias("group"),
        ),
        "shard-rows",
    )
    loads = ["size", "tokens", "rows"]
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    groups = staged(rows.groupBy("group").agg(*sums), "shard-groups")
    total = np.maximum(np.array([x or 0 for x in groups.agg(*[F.sum(c) for c in loads]).first()], dtype=float), 1)
    is_large = F.greatest(*[F.col(c) / F.lit(t * LARGE / shards) for c, t in zip(loads, total, strict=True)]) > 1
    large = groups.where(is_large).orderBy("group").collect()

    shares = [np.array(g[1:], dtype=float) / total for g in large]
    counts = [min(g["rows"], max(1, int(np.ceil(x.max() * shards / WHOLE)))) for g, x in zip(large, shares, strict=True)]
    room = np.full((shards, 3), 1 / shards)
    placed = iter(place(np.repeat(shares, counts, axis=0) / np.repeat(counts, counts)[:, None], room) if large else [])
    known = rows.sparkSession.createDataFrame(
        [(g["group"], g["rows"], [next(placed) for _ in range(n)]) for g, n in zip(large, counts, strict=True)],
        "large long, of long, places array<int>",
    )
    ranked = numbered(rows.join(F.broadcast(known), F.col("group") == F.col("large")), ["group"], ["doc_id"], "at")
    piece = F.floor(F.col("at") * F.size("places") / F.col("of")).cast("int")
    first = ranked.select(*rows.columns, F.get("places", piece).alias("shard"))

    others = groups.where(~is_large)
    buckets = max(1, round(others.count() / BUCKET_GROUPS))
    room = np.maximum(room, 0) / np.maximum(np.maximum(room, 0).sum(axis=0), 1e-12)

    def pack_bucket(bucket: pd.DataFrame) -> pd.DataFrame:
        held = bucket[loads].to_numpy(float)
        return pd.DataFrame({"group": bucket["group"], "shard": place(held / np.maximum(held.sum(axis=0), 1), room.copy())})

    placed = others.groupBy(F.pmod("group", F.lit(buckets))).applyInPandas(pack_bucket, "group long, shard int")
    rest = rows.join(F.broadcast(known), F.col("group") == F.col("large"), "left_anti")
    packed = rest.join(placed, "group").select(*rows.columns, "shard")
    return numbered(first.unionByName(packed), ["shard"], ["doc_id", "group"], "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )
