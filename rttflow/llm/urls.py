"""URL filters: pattern rules found through their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"
HOST = r"(?s)^.*?://([^/?#]*)"
PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """``host/path``: holds for the host and its subdomains where the url's path starts with ``/path``."""

    rule: str
    verdict: str

    @property
    def tokens(self) -> list[str]:
        return re.findall(TOKEN, self.rule.partition("/")[0])

    @property
    def pattern(self) -> str:
        host, _, path = self.rule.partition("/")
        return rf"(?s)(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"


@dataclass(frozen=True)
class PatternRule:
    """Whole words that follow each other in a host or path, with ``*`` for any text between two of them."""

    rule: str
    verdict: str

    @property
    def tokens(self) -> list[str]:
        return re.findall(TOKEN, self.rule)

    @property
    def pattern(self) -> str:
        text = ".*".join(map(re.escape, self.rule.split("*")))
        return "(?s).*" + re.sub(TOKEN, r"(?<![a-z0-9])\g<0>(?![a-z0-9])", text)


SITE_RULES = (
    SiteRule("net/", "block"),
    SiteRule("example.net/en/", "allow"),
    SiteRule("example.com/de/", "block"),
    SiteRule("org/fr/", "allow"),
)
#: Wordings of hosts and paths that sell pills, bets or clicks; a site rule can allow a host that one of them blocks wrongly.
PATTERN_RULES = tuple(
    PatternRule(rule, "block")
    for rule in (
        "cheap*pills", "online*pharmacy", "free-bets", "casino", "ads-track", "ad-server",
        "click*track", "spam-farm", "link-farm", "adult", "porn", "xxx", "payday*loan", "replica*watches",
    )
)


def index(rules: list[SiteRule | PatternRule], counts: dict[str, int]) -> dict[str, list]:
    """Each rule, compiled, under the one of its tokens that the fewest urls have; ties go to the longest token."""
    found: dict[str, list] = {}
    for rule in rules:
        key = min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))
        found.setdefault(key, []).append((re.compile(rule.pattern), rule))
    return found


def judge(
    pages: DataFrame,
    site_rules: tuple[SiteRule, ...] = SITE_RULES,
    pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, pattern`` for every row of ``pages``.

    The longest site rule that holds decides and is named in ``rule``. Without
    one, a url is blocked if a pattern rule holds (named in ``pattern``; the
    first by name), and allowed otherwise. ``host`` is what follows the first
    ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case,
    ``path`` the rest up to ``?``, ``#`` or the end. Both are empty for a null
    url and for one without ``://``, which no rule holds for.

    How many urls have a token is counted over all pages, for the rules' tokens
    only. A url's tokens then fetch the rules indexed under them, and only those
    run their regular expression. The rule lists are shipped to every task.
    """
    rules = [*site_rules, *pattern_rules]
    literals = sorted({t for rule in rules for t in rule.tokens})
    capital, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, HOST, 1), capital, small).alias("host"),
        F.regexp_extract(url, PATH, 1).alias("path"),
    )
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    seen = parts.select(F.explode(tokens).alias("token")).where(F.col("token").isin(literals))
    by_token = index(rules, {r["token"]: r["count"] for r in seen.groupBy("token").count().collect()})

    def decide(host: str, path: str) -> tuple[str | None, str, str | None]:
        exact, folded = host + path, (host + path).lower()
        held = [
            rule
            for token in set(re.findall(TOKEN, folded)) & by_token.keys()
            for pattern, rule in by_token[token]
            if pattern.match(exact if isinstance(rule, SiteRule) else folded)
        ]
        site = max((r for r in held if isinstance(r, SiteRule)), key=lambda r: (len(r.rule), r.rule), default=None)
        if site:
            return site.rule, site.verdict, None
        pattern = min((r for r in held if isinstance(r, PatternRule)), key=lambda r: r.rule, default=None)
        return None, pattern.verdict if pattern else "allow", pattern.rule if pattern else None

    def decide_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [decide(*x) for x in zip(batch["host"], batch["path"], strict=True)]
            yield batch.join(pd.DataFrame(found, columns=["rule", "verdict", "pattern"], index=batch.index, dtype=object))

    schema = f"page_id {parts.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string, pattern string"
    return parts.mapInPandas(decide_all, schema)
