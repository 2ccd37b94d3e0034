"""Quality rules: one table of thresholds, compiled into a single projection over whole texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rttflow.llm.words import NOT_SPACE, bind, word_array

#: Words in a window; a window that occurs twice in a text marks its words as repeated.
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it was on with as be at by this from are or an not have but his her they which you "
    "der die das und ist nicht ein eine zu den mit von sich auf für des im dem es auch "
    "le la les et est une un que dans pour qui pas sur au du avec il elle ne ce "
    "el los las y que en un una por con para del se no su al lo como más o de"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= part / whole <= high``; both are features, and a whole of 0 gives the ratio 0."""

    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")


RULES = (
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.02),
    Rule("n_dup_lines", "n_lines", high=0.5),
)


def repeated_words(words: Column) -> Column:
    """How many words lie in ``WINDOW``-word windows that occur at least twice in the array ``words``."""

    def window_hash(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + j) for j in range(WINDOW)])

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twins(rows: Column) -> Column:
            def same(x: Column, k: Column) -> Column:
                return F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))

            return F.transform(F.filter(rows, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

        def union_length(at: Column) -> Column:
            gaps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
            return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            bind(F.sort_array(bind(placed, twins)), union_length)
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bind(F.transform(starts, window_hash), covered))


def features(text: Column, stop_words: list[str] = STOP_WORDS) -> Column:
    """A struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda w: w.isin(*stop_words))).cast("long").alias("n_stop_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    return F.struct(
        bind(word_array(text), of_words).alias("words"),
        bind(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rules as one condition over the feature columns."""

    def one(rule: Rule) -> Column:
        whole = F.col(rule.whole)
        ratio = F.when(whole > 0, F.col(rule.part) / whole).otherwise(0.0)
        return (ratio >= rule.low) & (ratio <= rule.high)

    return reduce(lambda a, b: a & b, map(one, rules), F.lit(True))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """``doc_id``, the counts of every text, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words repeated.
    ``kept``: the text is not ``base_failed`` and passes all ``rules``. Null and
    empty texts have only zero counts and fail. Every input row gives one row,
    repeated rows included; other columns are ignored.
    """
    found = docs.select("doc_id", features(F.col("text"), stop_words).alias("f"))
    counts = found.select("doc_id", "f.words.*", "f.lines.*", "f.n_symbols")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return counts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & passes(rules)).alias("kept"),
        "n_stop_words",
        "n_lines",
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` keeps, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id")
    judged = judge(docs.select(row, F.col("text")), rules, stop_words)
    return judged.where("kept").select("doc_id.*")
