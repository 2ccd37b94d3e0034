"""Chat formatting: reply trees become conversations with marked turns and a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rttflow.llm.tables import numbered, staged

#: What marks turns, here and in other common templates, after its first character.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>>)"
ESCAPE = re.compile(rf"([<\[])(\\*){CONTROL}")
UNESCAPE = re.compile(rf"([<\[])\\(\\*){CONTROL}")
TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string, and one more where there are backslashes already."""
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of it that the assistant wrote."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"<|{quote(role, safe='')}|>\n", escape(text)
        if role == "assistant":
            spans.append((length + len(head), length + len(head) + len(body)))
        parts.append(f"{head}{body}<|end|>\n")
        length += len(parts[-1])
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation: the inverse of ``render``."""
    return [(unquote(role), unescape(text)) for role, text in TURN.findall(formatted)]


def from_turns(conversations: DataFrame) -> DataFrame:
    """Conversations without branches (``conv_id, turn, role, text``) as reply trees; each turn replies to the one before."""
    rows = conversations.select("conv_id", "turn", "role", "text")
    placed = numbered(rows, ["conv_id"], ["turn", "role", "text"], "node")
    return placed.select(
        F.col("conv_id").alias("tree"),
        "node",
        F.when(F.col("node") > 0, F.col("node") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def branches(replies: DataFrame, most: int = 1) -> DataFrame:
    """``tree, branch, depth, role, text``: the ``most`` best root-to-leaf paths of each tree, message by message.

    A path's score is the mean ``score`` of its messages (null: 0); ties go to
    the leaf that sorts first. Every message knows its parent. Joining that
    table with itself gives the ancestors two, four, eight ... steps up and the
    score on the way; only paths that have not reached a root join again. The leaves are
    ranked, and the same tables then enumerate the chosen leaves' ancestors.
    A message whose parent is missing is a root; messages that reply to each
    other in a circle have no root and are left out. Of rows with equal
    ``tree`` and ``node``, one is used. Null trees are one tree.
    """
    replies = staged(replies.dropDuplicates(["tree", "node"]), "replies")
    key = ["tree", "node"]

    def other(df: DataFrame) -> DataFrame:
        return df.toDF(*[f"{c}_" for c in df.columns])

    def meets(left: str, right: str):
        return F.col("tree").eqNullSafe(F.col("tree_")) & (F.col(left) == F.col(right))

    score = F.coalesce(F.col("score"), F.lit(0.0)).cast("double").alias("total")
    hops = [staged(replies.select(*key, F.col("parent").alias("up"), score, F.lit(1).cast("long").alias("steps")), "hops")]
    longest = replies.count()
    while 1 << (len(hops) - 1) <= longest and not hops[-1].where("up is not null").isEmpty():
        open_paths, done = hops[-1].where("up is not null"), hops[-1].where("up is null")
        further = open_paths.join(other(hops[-1]), meets("up", "node_"), "left").select(
            *key,
            F.col("up_").alias("up"),
            (F.col("total") + F.coalesce("total_", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("steps_", F.lit(0))).alias("steps"),
        )
        hops.append(staged(further.unionByName(done), "hops"))
    rooted = hops.pop().where("up is null")

    parents = other(replies.where("parent is not null").select("tree", F.col("parent").alias("node")).distinct())
    leaves = rooted.join(parents, meets("node", "node_"), "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("steps")), "node")
    ranked = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= most)
    members = ranked.select("tree", "branch", "node")
    for hop in hops:
        up = members.join(other(hop.where("up is not null")), meets("node", "node_")).select("tree", "branch", F.col("up_").alias("node"))
        members = staged(members.unionByName(up), "members")
    depth = other(rooted.select(*key, "steps"))
    placed = members.join(depth, meets("node", "node_")).select("tree", "branch", "node", F.col("steps_").alias("depth"))
    return placed.join(other(replies.select(*key, "role", "text")), meets("node", "node_")).select(
        "tree", "branch", "depth", F.col("role_").alias("role"), F.col("text_").alias("text")
    )


def format_branches(messages: DataFrame) -> DataFrame:
    """``tree, branch, formatted, loss``: one conversation per path from ``branches``.

    ``loss`` has the spans, in code points, of what the assistant wrote. Null
    roles and texts are empty.
    """

    def render_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [render([(m["role"] or "", m["text"] or "") for m in turns]) for turns in batch.pop("turns")]
            loss = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
            yield batch.assign(formatted=[text for text, _ in done], loss=loss)

    turns = F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")
    kind = messages.schema["tree"].dataType.simpleString()
    schema = f"tree {kind}, branch int, formatted string, loss array<struct<start: bigint, end: bigint>>"
    return messages.groupBy("tree", "branch").agg(turns).mapInPandas(render_all, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from their text and mask alone.

    ``conv_id, n_turns, turns_sha256`` (role, line feed, text, line feed per
    turn), ``loss_chars, loss_sha256`` (all text under the mask, unescaped) and
    ``formatted_chars``.
    """

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digest_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch["formatted"], batch["loss"], strict=True):
                turns, learned = parse(text), "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), digest(told), len(learned), digest(learned), len(text)))
            columns = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield batch[["conv_id"]].join(pd.DataFrame(rows, columns=columns, index=batch.index))

    rows = formatted.select(F.col("tree").alias("conv_id"), "formatted", "loss")
    kind = rows.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInPandas(digest_all, schema)


def digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted and read back: ``conv_id`` and the columns of ``read_back``."""
    return read_back(format_branches(branches(from_turns(conversations))))
