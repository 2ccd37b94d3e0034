"""Near-duplicate texts: an exact Jaccard join of shingle sets by prefix filters under several token orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.llm.bitmaps import bitmap, within
from rttflow.llm.components import components
from rttflow.llm.tables import staged
from rttflow.llm.words import Words, chunks, hash_words, mix, sequence_hash, text_bytes

#: Words in a shingle.
SHINGLE = 5
#: A shingle in this many documents is common: it comes last in the first order.
COMMON = 20
#: At most so many common shingles, the most frequent ones, are shipped to the tasks (16 MB).
MOST_COMMON = 1 << 21
#: Further token orders: each is the order of the shingles' hashes under another key.
ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)
#: Shingles counted by one task at a time.
BLOCK = 1 << 22


def shingle_sets(data: np.ndarray, edges: np.ndarray) -> Words:
    """Each text's distinct shingle hashes in ascending order; a text of fewer words is one shingle."""
    words = hash_words(data, edges)
    grams, first = words.grams(SHINGLE)
    for a, b in zip(first[:-1], first[1:], strict=True):
        grams[a:b].sort()
    new = np.append(True, grams[1:] != grams[:-1])[: len(grams)]
    new[first[:-1][first[:-1] < len(grams)]] = True
    sizes = np.diff(np.append(0, np.cumsum(new))[first])
    grams, first = grams[new], np.append(0, np.cumsum(sizes))
    short = np.flatnonzero((sizes == 0) & (np.diff(words.first) > 0))
    if len(short):
        whole = [sequence_hash(words.hashes[words.first[i] : words.first[i + 1]])[0] for i in short]
        grams = np.insert(grams, first[short], whole)
        sizes[short] = 1
    return Words(grams, np.append(0, np.cumsum(sizes)))


def set_names(sets: Words) -> np.ndarray:
    """A 64-bit name of each set; those of empty sets mean nothing."""
    sums = np.append(np.uint64(0), np.cumsum(mix(sets.hashes ^ np.uint64(0xA0761D6478BD642F))))
    return mix((sums[sets.first[1:]] - sums[sets.first[:-1]]) ^ np.diff(sets.first).astype(np.uint64)).view(np.int64)


def each(sets: Words) -> Iterator[np.ndarray]:
    return (sets.hashes[a:b] for a, b in zip(sets.first[:-1], sets.first[1:], strict=True))


def prefix_length(n):
    """Two sets of a similarity of 0.8 or more share one of each one's first so many elements, in any common order."""
    return n - (4 * n + 4) // 5 + 1


def sketches(sets: Words) -> list[bytes]:
    """Each set's prefix under every further order, as the last 16 bits of its hashes there."""
    parts = []
    for key in ORDERS:
        ordered = each(Words(mix(sets.hashes ^ np.uint64(key)), sets.first))
        parts.append([_first(x, prefix_length(len(x))) if len(x) else b"" for x in ordered])
    return [b"".join(p) for p in zip(*parts, strict=True)]


def _first(hashes: np.ndarray, count: int) -> bytes:
    return np.partition(hashes, count - 1)[:count].astype(np.uint16).tobytes()


def can_link(a: bytes, n: int, b: bytes, m: int) -> bool:
    """Whether sets of ``n`` and ``m`` elements with these sketches share enough prefix tokens under every further order.

    What two sets share lies in both prefixes, or behind the one that ends
    first. Equal last bits of two hashes only let more pairs through.
    """
    need = max(1, -(-4 * (n + m) // 9) - max(n - prefix_length(n), m - prefix_length(m)))
    orders = [np.frombuffer(x, np.uint16).reshape(len(ORDERS), -1) for x in (a, b)]
    return all(_overlap(x, y) >= need for x, y in zip(*orders, strict=True))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two ascending sets have a Jaccard similarity of at least 0.8."""
    both = _overlap(a, b)
    return 5 * both >= 4 * (len(a) + len(b) - both)


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    joined = np.concatenate((a, b))
    joined.sort()
    return int((joined[1:] == joined[:-1]).sum())


def sets_of(docs: DataFrame) -> DataFrame:
    """``doc_id, set_id, n_shingles, sketch`` for every row; no set for texts without words."""

    def name_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches):
            sets = shingle_sets(data, edges)
            sizes = np.diff(sets.first)
            names = pa.array(set_names(sets), mask=sizes == 0)
            columns = [rows.column("doc_id"), names, pa.array(sizes), pa.array(sketches(sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n_shingles", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(name_all, f"doc_id {kind}, set_id long, n_shingles long, sketch binary")


def block_bits(total: int) -> int:
    """How many leading bits of a hash name its block, for ``total`` shingles in all documents."""
    return max(6, int(total // BLOCK).bit_length())


def common_shingles(docs: DataFrame, bits: int) -> np.ndarray:
    """The shingles that at least ``COMMON`` documents have, ascending, by their first ``bits + 32`` bits.

    Tasks send each shingle of a chunk of texts once, with its count, as packed
    arrays by block of the hash range. Equal first bits of two shingles only
    make both look common, which changes their place in the order.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, edges in chunks(batches):
            found, counts = np.unique(shingle_sets(data, edges).hashes >> np.uint64(32 - bits), return_counts=True)
            cuts = np.searchsorted(found, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
            low, counts = found.astype(np.uint32), np.minimum(counts, 65535).astype(np.uint16)
            parts = [(k, low[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
            columns = [pa.array([p[k] for p in parts], t) for k, t in enumerate((pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "low", "counts"])

    def count(block: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(block["low"]), np.uint32)
        counts = np.frombuffer(b"".join(block["counts"]), np.uint16)
        order = np.argsort(low)
        first = np.flatnonzero(np.append(True, np.diff(low[order]) != 0))
        n = np.add.reduceat(counts[order], first, dtype=np.int64)
        names = low[order][first].astype(np.int64) | (int(block["block"].iloc[0]) << 32)
        return pd.DataFrame({"name": names, "n": n})[n >= COMMON]

    packed = docs.select("text").mapInArrow(pack, "block int, low binary, counts binary")
    frequent = packed.groupBy("block").applyInPandas(count, "name long, n long")
    top = frequent.orderBy(F.desc("n"), "name").limit(MOST_COMMON).select("name").toPandas()
    return np.sort(top["name"].to_numpy(np.uint64))


def postings(docs: DataFrame, common: np.ndarray, bits: int) -> DataFrame:
    """``token, set_id, n, shared, place``: each set's prefix in the first order, with common shingles last.

    ``n`` counts the set's shingles, ``shared`` the common ones among them;
    ``place`` is the token's place in the order of the set, from 0.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, edges in chunks(batches):
            sets = shingle_sets(data, edges)
            n, start = np.diff(sets.first), sets.first[:-1]
            often = np.zeros(len(sets.hashes), bool)
            if len(common):
                name = sets.hashes >> np.uint64(32 - bits)
                often = common[np.minimum(np.searchsorted(common, name), len(common) - 1)] == name
            upto = np.append(0, np.cumsum(often))
            shared = upto[sets.first[1:]] - upto[start]
            doc = np.repeat(np.arange(len(n)), n)
            common_rank = upto[:-1] - upto[start][doc]
            place = np.where(often, (n - shared)[doc] + common_rank, np.arange(len(doc)) - start[doc] - common_rank)
            at = np.flatnonzero(place < prefix_length(n)[doc])
            doc = doc[at]
            columns = [sets.hashes[at].view(np.int64), set_names(sets)[doc], n[doc].astype(np.int32), shared[doc].astype(np.int32), place[at].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "set_id", "n", "shared", "place"])

    return docs.select("text").mapInArrow(prefixes, "token long, set_id long, n int, shared int, place int")


def rare_pairs(tokens: DataFrame) -> DataFrame:
    """``a, b``: the pairs of sets that have enough rare prefix tokens in common to be similar.

    Few documents have such a token, so all pairs of its sets are formed. What
    two sets share lies in both prefixes, or behind the one that ends first.
    The rest behind a prefix is too short for similar sets, so they must share
    several tokens of their prefixes; the tokens of each pair are counted.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((4, 0), np.int64)
        for batch in batches:
            rows = np.concatenate((rest, [batch.column(k).to_numpy().astype(np.int64) for k in range(4)]), axis=1)
            if rows.shape[1]:
                cut = int(np.searchsorted(rows[0], rows[0, -1]))
                yield pairs(rows[:, :cut])
                rest = rows[:, cut:]
        yield pairs(rest)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        token, name, n, shared = rows[:, np.append(True, (np.diff(rows[:2], axis=1) != 0).any(axis=0))[: rows.shape[1]]]
        prefix = prefix_length(n)
        behind, common = n - prefix, np.maximum(prefix - (n - shared), 0)
        found, k = [np.empty((3, 0), np.int64)], 1
        while k < len(token) and len(x := np.flatnonzero(token[k:] == token[:-k])):
            y = x + k
            need = -(-4 * (n[x] + n[y]) // 9) - np.maximum(behind[x], behind[y]) - np.minimum(common[x], common[y])
            fits = 5 * np.minimum(n[x], n[y]) >= 4 * np.maximum(n[x], n[y])
            found.append(np.stack((name[x], name[y], need))[:, fits])
            k += 1
        both, hits = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([*map(pa.array, both), pa.array(hits)], ["a", "b", "need", "hits"])

    ordered = tokens.repartition("token").sortWithinPartitions("token", "set_id")
    met = ordered.mapInArrow(meet, "a long, b long, need long, hits long")
    return met.groupBy("a", "b", "need").agg(F.sum("hits").alias("hits")).where("hits >= need").select("a", "b")


def ends(pairs: DataFrame) -> DataFrame:
    """The sets that ``pairs`` name, each once."""
    return pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()


def crossing(names: DataFrame, standing: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` that also share enough prefix tokens under the further orders, by the sketches of their sets.

    A bitmap of the documents that stand for these sets keeps most other sketches out of the shuffle.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in ("sketch_a", "n_a", "sketch_b", "n_b")]
            keep = [can_link(*pair) for pair in zip(*columns, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    bits = bitmap(standing, F.col("key"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(within(bits, batch.column("key").to_numpy().view(np.uint64))))

    known = names.select(F.xxhash64("doc_id").alias("key"), "set_id", "n_shingles", "sketch")
    known = known.mapInArrow(pick, known.schema).join(standing, ["key", "set_id"], "left_semi").dropDuplicates(["set_id"])
    sides = [known.select(*[F.col(c).alias(d + k) for c, d in (("set_id", ""), ("n_shingles", "n_"), ("sketch", "sketch_"))]) for k in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(meet, "a long, b long")


def verified(docs: DataFrame, names: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` of sets (``a``, ``b``) whose similarity is at least 0.8, compared by their texts.

    Texts are only fetched for pairs that pass the filters of all token orders.
    One document stands for each set. A bitmap of these documents keeps most
    other texts out of the shuffle.
    """
    pairs = staged(pairs, "pairs")
    one = names.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(ends(pairs), "set_id", "left_semi")
    one = staged(one.select("set_id", F.xxhash64("doc_id").alias("key")), "standing")
    pairs = staged(crossing(names, one, pairs), "crossing-pairs")
    one = staged(one.join(ends(pairs), "set_id", "left_semi"), "compared")
    bits = bitmap(one, F.col("key"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = within(bits, batch.column("key").to_numpy().view(np.uint64))
            for rows, data, edges in chunks([batch.filter(pa.array(near))]):
                found = pa.array(set_names(shingle_sets(data, edges)))
                yield pa.RecordBatch.from_arrays([rows.column("key"), found, rows.column("text")], ["key", "set_id", "text"])

    texts = docs.select(F.xxhash64("doc_id").alias("key"), "text").mapInArrow(pick, "key long, set_id long, text string")
    texts = staged(texts.join(one, ["key", "set_id"], "left_semi").dropDuplicates(["set_id"]).drop("key"), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, edges in chunks(batches, "text_a"):
            other = each(shingle_sets(*text_bytes(rows.column("text_b"))))
            keep = [similar(x, y) for x, y in zip(each(shingle_sets(data, edges)), other, strict=True)]
            yield rows.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = [texts.select(F.col("set_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    return staged(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "linked")


def large_groups(tokens: DataFrame) -> DataFrame:
    """Prefix tokens that any number of sets can share, each under two size bands.

    Sets of similar size meet in one band at least; others can't link.
    """
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.25)))
    bands = F.explode(F.array(band, band + 1)).alias("band")
    return staged(tokens.select("token", "set_id", "n", "shared", "place", bands).distinct(), "large-groups")


def groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two texts link when their sets of distinct 5-word shingles have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest ``doc_id`` that
    links lead to. Texts of fewer words are one shingle; those without words,
    null texts included, link with nothing. Equal sets are one node from the
    start. Sets are named and compared by 64-bit hashes. An empty table gives an empty result.

    Sets that share a rare prefix token are all compared. A common token can
    belong to any number of sets, most of them near copies of each other. These
    are first compared with one set only, the one with the fewest rare shingles.
    What that leaves apart is then compared pair by pair, so no link between two
    components is missed. Sets that meet in common tokens alone can agree in no
    more shingles than each has common ones, or has left from the first token
    they share, which rules out most pairs.
    """
    names = staged(sets_of(docs), "set-names")
    bits = block_bits(names.agg(F.sum("n_shingles")).first()[0] or 0)
    tokens = staged(postings(docs, common_shingles(docs, bits), bits), "postings")
    groups = large_groups(tokens.where("place >= n - shared"))
    bucket = ["token", "band"]
    enough = "9 * least(shared, hub.shared, n - place, hub.n - hub.place) >= 4 * (n + hub.n)"

    typical = F.min(F.struct(F.col("n") - F.col("shared"), "set_id", "n", "shared", "place")).alias("hub")
    hubs = groups.groupBy(bucket).agg(typical, F.count("*").alias("sets")).where("sets > 1")
    stars = groups.join(hubs, bucket).where(f"set_id != hub.set_id and {enough}")
    stars = stars.select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b"))
    rare = rare_pairs(tokens.where("place < n - shared").select("token", "set_id", "n", "shared"))
    links = verified(docs, names, rare.union(stars).distinct())
    roots = components(links)

    root = F.coalesce("root", "set_id").alias("root")
    placed = groups.join(roots, F.col("set_id") == F.col("node"), "left").select(*bucket, "set_id", "n", "shared", "place", root)
    split = placed.groupBy(bucket).agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = staged(placed.join(split.select(bucket), bucket, "left_semi"), "apart")
    others = placed.select(*bucket, F.struct("set_id", "n", "shared", "place", "root").alias("hub"))
    apart = placed.join(others, bucket).where(f"set_id < hub.set_id and root != hub.root and {enough}")
    more = verified(docs, names, apart.select(F.col("set_id").alias("a"), F.col("hub.set_id").alias("b")).distinct())
    if not more.isEmpty():
        roots = components(links.union(more))

    members = names.join(roots, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", root)
    smallest = members.where("root is not null").groupBy(F.col("root").alias("of")).agg(F.min("doc_id").alias("least"))
    return members.join(smallest, F.col("root") == F.col("of"), "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one of the smallest ``doc_id``.

    Of rows that share this ``doc_id`` and their text, one stays. Rows without a
    ``doc_id`` can't stand for a group and stay as they are.
    """
    first = groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    kept = docs.select("doc_id", F.xxhash64("text").alias("hash"), row).join(first, "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id", "hash"]).select("row.*").union(docs.where("doc_id is null"))
