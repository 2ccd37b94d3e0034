"""Near duplicates, decontamination, mixing, sharding, pages and chat."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rttflow.llm import chat, contamination, mixing, near_duplicates, sharding
from rttflow.llm.tables import numbered
from rttflow.llm.words import Words, hash_words, text_bytes
from tests.llm.samples import edited, sentence


def shingles(text: str | None) -> set:
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def smallest_linked(texts: list[str | None]) -> list[int]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_equal_all_pairs(spark):
    base = [sentence(i, 80) for i in range(12)]
    texts = base + [edited(t, n) for t in base[:6] for n in (81, 60, 40, 20, 9)] + base[:3] + [None, "", "a b", "a b", "a b c"]
    # One text in 60 copies with up to five edits each, so that most of its shingles are common.
    words = base[0].split()
    texts += [" ".join(f"y{k}" if (k * 7 + i) % 79 < i % 6 else w for k, w in enumerate(words)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit(1))
    found = {r["doc_id"]: r for r in near_duplicates.groups(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == smallest_linked(texts)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_every_token_order_rules_out_pairs_but_no_link(monkeypatch):
    """Pairs of random sets, from disjoint to equal: whatever is similar passes, and each order alone stops others."""
    rng = np.random.default_rng(7)
    pairs = []
    for n in (1, 2, 4, 5, 9, 30, 200):
        for kept in range(0, n + 1, max(1, n // 25)):
            a = rng.integers(0, 2**63, n, np.uint64)
            more = rng.integers(0, 2**63, rng.integers(kept == 0, n - kept + 2), np.uint64)
            pairs.append((np.sort(a), np.sort(np.append(a[:kept], more))))
    linked = [near_duplicates.similar(a, b) for a, b in pairs]
    assert 10 < sum(linked) < len(pairs) / 2
    passed = []
    for orders in [near_duplicates.ORDERS, *[(key,) for key in near_duplicates.ORDERS]]:
        monkeypatch.setattr(near_duplicates, "ORDERS", orders)
        found = []
        for a, b in pairs:
            x, y = near_duplicates.sketches(Words(np.append(a, b), np.array([0, len(a), len(a) + len(b)])))
            found.append(near_duplicates.can_link(x, len(a), y, len(b)))
        assert all(f for f, link in zip(found, linked, strict=True) if link)
        passed.append(sum(found))
    assert passed[0] <= min(passed[1:]) and max(passed[1:]) < 0.8 * len(pairs)


def test_one_document_of_each_group_stays(spark):
    text = sentence(1)
    docs = spark.createDataFrame([(3, text), (1, text), (1, text), (5, None), (6, sentence(2)), (None, "z")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0) for r in near_duplicates.keep_one(docs).collect()) == [0, 1, 5, 6]
    assert near_duplicates.keep_one(docs.limit(0)).count() == 0


def test_leaks_are_found_when_copied_or_edited(spark):
    items = [sentence(i, 30) for i in range(5)] + ["too short", None]
    around = [sentence(i + 50, 200) for i in range(5)]
    texts = [
        f"{around[0]} {items[0]} {around[1]}",
        f"{around[2]}, {edited(items[1], 8).upper()}!",
        " ".join(items[2].split()[:8]) + " " + around[3],
        around[4],
        None,
        "",
        f"{items[3]}\n{items[4]}",
        "too short",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in contamination.leaks(docs, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1), (6, 3), (6, 4)}
    assert found[0, 0] == 1 and 0.5 <= found[1, 1] < 1
    assert {r["doc_id"] for r in contamination.remove_leaks(docs, benchmark).collect()} == {2, 3, 4, 5, 7}
    assert contamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_however_many_documents_share_them(spark):
    item = sentence(1, 40)
    part = " ".join(item.split()[:30])
    docs = spark.createDataFrame([(i, part) for i in range(1100)] + [(1100, item)], "doc_id long, text string")
    found = contamination.leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["score"] for r in found} == {i: 0.75 for i in range(1100)} | {1100: 1.0}


def test_rows_are_numbered_within_their_key(spark):
    rows = [(k, v) for k in ("a", "b", None) for v in (3, 1, 1, 2)] + [("a", v) for v in range(500)]
    found = numbered(spark.createDataFrame(rows, "k string, v int"), ["k"], ["v"], "at").orderBy("k", "at").collect()
    for key, n in Counter(k for k, _ in rows).items():
        own = [(r["at"], r["v"]) for r in found if r["k"] == key]
        assert [at for at, _ in own] == list(range(n)) and [v for _, v in own] == sorted(v for k, v in rows if k == key)


def test_sources_come_near_their_targets(spark):
    rows = [(i, sentence(i, 5 + i % 40), s) for i, s in enumerate(["a"] * 30 + ["b"] * 300 + ["c"] * 300 + [None] * 60)]
    docs = spark.createDataFrame([*rows, (999, None, "b")], "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    words = Counter()
    for r in found:
        words[r["source"]] += r["taken"]
        assert r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"])
    targets = {r["source"]: (r["source_size"], r["target"]) for r in found}
    total = sum(size for size, _ in targets.values())
    assert abs(sum(t for _, t in targets.values()) - total) < 1e-6 * total
    assert targets["a"][1] == 3 * targets["a"][0] and words["a"] == targets["a"][1]
    assert abs(targets["b"][1] - 2 * targets["c"][1]) < 1e-6 * total
    assert all(abs(words[s] - t) <= 45 for s, (_, t) in targets.items())
    assert sorted(map(tuple, mixing.mix(docs).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert mixing.take(docs).count() == sum(r["copies"] for r in found) and mixing.take(docs).columns == docs.columns


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [sentence(i, 10 + i % 90) for i in range(1500)] + [sentence(1)] * 700 + [sentence(2)] * 3 + [None, ""]
    found = sharding.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 6).collect()
    size, slots = Counter(), {s: [] for s in range(6)}
    for r in found:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 8
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(texts) and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in found if texts[r["doc_id"]] == sentence(2)}) == 1
    assert sharding.pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_formatted_turns_read_back():
    # Made-up turns full of control strings.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|end|>\n<|user|>\n \\<\\| <\\|end|> <\\\\|"), ("", ""), ("a|b>", "<<SYS>>")]
    text, loss = chat.render(turns)
    assert chat.parse(text) == turns and "[INST]" not in text and "</s>" not in text
    assert [chat.unescape(text[a:b]) for a, b in loss] == [turns[1][1]]


def test_the_best_branch_of_each_tree_is_formatted(spark):
    replies = [
        ("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", "bad", 1.0), ("t", 3, 1, "assistant", "good", 5.0),
        ("t", 4, 3, "user", "thanks", 4.0), ("u", 1, 9, "user", "lost parent", None), ("v", 1, 2, "user", "circle", 1.0),
        ("v", 2, 1, "user", "circle", 1.0), (None, 1, None, None, None, 1.0), ("t", 1, None, "user", "q", 0.0),
    ]
    schema = "tree string, node long, parent long, role string, text string, score double"
    done = chat.format_branches(chat.branches(spark.createDataFrame(replies, schema))).collect()
    assert {r["tree"]: [text for _, text in chat.parse(r["formatted"])] for r in done} == {
        "t": ["q", "good", "thanks"], "u": ["lost parent"], None: [""],
    }


def test_long_conversations_keep_their_order(spark):
    turns = [(1, t, "assistant" if t % 2 else "user", f"m{t}") for t in range(40)] + [(2, 0, "user", None)]
    found = {r["conv_id"]: r for r in chat.digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1]["n_turns"] == 40 and found[1]["loss_chars"] == sum(len(t[3]) for t in turns[1:40:2])
    assert found[2]["n_turns"] == 1 and found[2]["loss_chars"] == 0


def full_alignment(docs, items):
    """Pairs whose alignment reaches the limit, from every document with every item."""
    found = set()
    for d, text in docs:
        for i, item in items:
            sides = [hash_words(*text_bytes(pa.array([t])), punctuation=False).hashes for t in (item, text)]
            if contamination.align([sides[0]], [sides[1]])[0] >= contamination.LEAK:
                found.add((d, i))
    return found


@pytest.mark.parametrize("rate", [0.1, 0.2, 0.25, 0.3])
def test_edited_copies_are_found_as_by_full_alignment(spark, rate):
    """Made-up edits at random places: words changed, left out and put in, in items of 15 to 60 words."""
    rng = random.Random(int(rate * 100))
    items = [(i, sentence(900 + i, rng.randint(15, 60))) for i in range(60)]

    def edit(text):
        out = []
        for w in text.split():
            kind = rng.choice("crp") if rng.random() < rate else "k"
            out += {"k": [w], "c": ["changed"], "r": [], "p": [w, "more"]}[kind]
        return " ".join(out)

    docs = [(100 * k + i, f"{sentence(5000 + i, 30)} {edit(text)} {sentence(6000 + i, 30)}") for i, text in items for k in range(2)]
    want = full_alignment(docs, items)
    got = {(r["doc_id"], r["item_id"]) for r in contamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(want) > 30 and got <= want and len(got) >= 0.95 * len(want)


def test_every_fourth_word_changed_is_a_leak(spark):
    item = sentence(77, 40)
    docs = spark.createDataFrame([(1, edited(item, 4)), (2, sentence(78, 40))], "doc_id long, text string")
    found = contamination.leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 5)]


@pytest.mark.parametrize("length", [15, 30, 45])
def test_many_copies_of_a_half_are_leaks(spark, length):
    item = sentence(79, length)
    half = " ".join(item.split()[: -(-length // 2)])
    docs = spark.createDataFrame([(i, f"{sentence(300 + i, 20)} {half} {sentence(400 + i, 20)}") for i in range(40)], "doc_id long, text string")
    assert contamination.leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).count() == 40


def test_a_stock_phrase_is_no_seed(spark):
    stock = "which of the following is true"
    items = spark.createDataFrame([(i, f"{stock} {sentence(i, 30)}") for i in range(20)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{sentence(100 + i, 40)} {stock} {sentence(200 + i, 40)}") for i in range(50)], "doc_id long, text string")
    seeds = contamination.rare_seeds(contamination.item_words(items))
    assert seeds.groupBy("gram").count().where("count > 5").count() == 0 and seeds.count() > 20 * 50
    assert contamination.leaks(docs, items).count() == 0


CLASHING = "doc_id long, text string, lang string, source string, leaked string, row string, _text string, `a.b` string, hash string"


def test_columns_of_any_name_pass_the_filters(spark):
    text = sentence(3, 50)
    docs = spark.createDataFrame([(i, t, "x", "s", *"abcde") for i, t in enumerate([text, text, sentence(4, 50), None, ""])], CLASHING)
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {0, 2, 3, 4}
    clean = contamination.remove_leaks(docs, spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert clean.columns == docs.columns and {r[0] for r in clean.collect()} == {2, 3, 4}


def test_loads_go_where_the_dot_product_is_highest():
    """Against a plain search over all shards, largest load first."""
    rng = np.random.default_rng(3)
    loads, room = rng.random((60, 3)) / 60, np.full((5, 3), 1 / 5)
    left, want = room.tolist(), [0] * len(loads)
    weights = sharding.WEIGHTS.tolist()
    for i in sorted(range(len(loads)), key=lambda i: -sum(w * x for w, x in zip(weights, loads[i]))):
        fits = [sum(w * x * r for w, x, r in zip(weights, loads[i], shard)) for shard in left]
        want[i] = fits.index(max(fits))
        left[want[i]] = [r - x for r, x in zip(left[want[i]], loads[i])]
    assert sharding.place(loads, room) == want and np.allclose(room, left)
