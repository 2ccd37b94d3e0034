"""Quality rules, url rules, personal data and languages."""

from __future__ import annotations

import random
import re

import pytest

from rttflow.llm import languages, quality, urls
from tests.llm.samples import sentence

GOOD = "The old mill by the river was closed for years and nobody in town knew who had the key to its doors."


def repeated(words: list[str]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return len(marked)


def test_quality_counts_equal_a_plain_count(spark):
    texts = [
        None, "", " \n\t ", GOOD, f"{GOOD}\n{GOOD}\nend", f"{GOOD} " * 3, "a b c d e f g h " * 4, "x " * 40,
        "# * $ % & | < > é\n\n \n#\n#", " ".join(["one two three four five six seven eight"] * 2 + ["nine"] * 9), f"\n{GOOD}\r\n",
    ]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for row in quality.judge(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated(words)
        assert row["base_failed"] == (len(words) < 20 or 100 * repeated(words) > 30 * len(words))
        assert row["kept"] == (row["doc_id"] in (3, 10))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 10}
    assert quality.judge(docs.limit(0)).count() == 0


def test_the_longest_site_rule_decides_and_patterns_judge_the_rest(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "https://m.example.net/en/1?q=/de/": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://example.com/de/a#b": ("example.com", "/de/a", "example.com/de/", "block"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://cheap-red-pills.example.com/": ("cheap-red-pills.example.com", "/", None, "block"),
        "http://m.casino-win.example.com/en/1": ("m.casino-win.example.com", "/en/1", None, "block"),
        "http://blog.adult-x.example.com/": ("blog.adult-x.example.com", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert urls.judge(pages.limit(0)).count() == 0


@pytest.mark.parametrize("common", ["casino", "bonus"])
def test_a_pattern_needs_whole_words_whatever_other_urls_hold(spark, common):
    asked = ["http://casinos-bonus.example.com/", "http://casino-red-bonus.example.com/"]
    rows = list(enumerate(asked + [f"http://{common}.example.com/"] * 3))
    rules = (urls.PatternRule("casino*bonus", "block"),)
    found = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), pattern_rules=rules).collect()
    assert {r["page_id"]: r["verdict"] for r in found if r["page_id"] < 2} == {0: "allow", 1: "block"}


PERSONAL = [
    # Made-up addresses and numbers; the card numbers are invented and only pass the checksum.
    "write to ann.b@mail.example.org, or a@b, @x.org and c@d.example@e.example",
    "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8 and 001.002.003.004",
    "pay 4539 1488 0343 6467 or 4539148803436468 or 4539-1488-0343-6467",
    "call +1 (724) 555-7058 or +12 or ++49 30 1234567.",
    "",
    None,
]


def digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def test_languages_are_told_apart_on_held_out_texts(spark):
    sounds = {"aa": "ka lo mi ren tu", "bb": "schl eng urz pfa ock", "cc": "éau oix ieu ñao çai"}
    rows = [(i, sentence(i, 30, sounds[lang]), lang) for i, lang in enumerate(sorted(sounds) * 60)]
    odd = [(1000, None, "aa"), (1001, "12 34 !", "bb"), (1002, "", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in languages.identify(docs).collect()}
    held = [i for i, _, _ in rows if found[i]["held_out"]]
    assert len(found) == len(rows) + 3 and 30 < len(held) < 90
    assert sum(found[i]["lang_pred"] == rows[i][2] for i in held) >= 0.95 * len(held)
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert {r["lang_pred"] for r in languages.identify(unlabelled).collect()} == {"und"}


def test_a_language_is_learned_from_a_bounded_number_of_texts(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_PER_LANGUAGE", 5)
    rows = [(i, f"text {i}", "en") for i in range(40)] + [(100 + i, f"texte {i}", "fr") for i in range(3)] + [(7, None, "en"), (8, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [tuple(r) for r in languages.sample(docs).collect()]
    assert sorted(lang for lang, _ in found) == ["en"] * 5 + ["fr"] * 3
    assert sorted(found) == sorted(tuple(r) for r in languages.sample(docs.repartition(7)).collect())


def test_copies_of_a_text_take_one_place_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_PER_LANGUAGE", 5)
    rows = [(i, "copied" if i >= 10 else f"text {i}", "en") for i in range(200)]
    found = [r["text"] for r in languages.sample(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()]
    assert len(found) == len(set(found)) == 5
