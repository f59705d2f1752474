r"""URL filtering with many pattern rules, each indexed by its rarest literal token.

Running every rule's regular expression on every URL is what makes URL filters slow. From a
rule's expression follows which words any URL it fits must contain. Each rule is filed under
the one of these words that is rarest among the URLs at hand; a URL's own words fetch the
rules filed under them, and only those rules run. Rules for a host (with its subdomains) and
a path prefix are written as expressions too and found the same way.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from re import _constants as kinds
from re import _parser as parser
from string import ascii_letters, digits
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.sources.tables import read_table

#: Words of a URL and of a rule: runs of ASCII letters and digits, compared in lower case.
TOKEN = "[A-Za-z0-9]+"
LETTERS = frozenset(ascii_letters + digits)
#: Every worker holds all rules, so there may be this many at most.
MAX_RULES = 1_000_000


class Rule(NamedTuple):
    """``pattern`` is searched in ``host + path``; ``site`` is a (host, path) rule's text, null for a free pattern."""

    pattern: str
    verdict: str = "block"
    site: str | None = None


def _letters(op, value) -> frozenset[str] | None:
    """Letters and digits that a one-character part of an expression can match; None if unknown."""
    if op is kinds.LITERAL:
        return LETTERS & {chr(value)}
    if op is kinds.NOT_LITERAL:
        return LETTERS - {chr(value)}
    if op is not kinds.IN or any(kind is kinds.CATEGORY for kind, _ in value):
        return None
    spans = [v if kind is kinds.RANGE else (v, v) for kind, v in value if kind is not kinds.NEGATE]
    named = frozenset(c for c in LETTERS if any(low <= ord(c) <= high for low, high in spans))
    return LETTERS - named if value[0][0] is kinds.NEGATE else named


def _parts_words(op, value) -> bool:
    """Whether a part of an expression surely stands where a word of the URL ends or may begin."""
    if op is kinds.AT:
        return value is not kinds.AT_NON_BOUNDARY
    if op is kinds.ASSERT_NOT:
        return len(value[1]) == 1 and _letters(*value[1][0]) == LETTERS
    if op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
        return value[0] > 0 and len(value[2]) == 1 and _letters(*value[2][0]) == frozenset()
    return _letters(op, value) == frozenset()


def certain_words(pattern: str) -> set[str]:
    """Words that every URL has in which ``pattern`` is found, in lower case.

    These are literal letters and digits between two places that part words. Alternatives and
    optional parts give none.
    """
    words: set[str] = set()
    word: str | None = None  # None where the URL's word may have begun before

    def read(items) -> None:
        nonlocal word
        for op, value in items:
            if op is kinds.SUBPATTERN:
                read(value[3])
            elif op is kinds.LITERAL and chr(value) in LETTERS:
                word = None if word is None else word + chr(value).lower()
            elif _parts_words(op, value):
                words.update([word] if word else [])
                word = ""
            else:
                word = None

    read(parser.parse(pattern))
    return words


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host, all its subdomains and every path that starts with ``path``."""
    return Rule(rf"\A[^/]*(?<![^.]){re.escape(host)}(?![^/]){re.escape(path)}", verdict, host + path)


def word_rules(phrase: str, verdict: str = "block") -> list[Rule]:
    """Rules for hosts that have these words next to each other in one label, parted by a hyphen or not at all."""
    forms = dict.fromkeys(joint.join(map(re.escape, phrase.split())) for joint in ("[-_]", ""))
    return [Rule(rf"\A[^/]*(?<![A-Za-z0-9]){form}(?![A-Za-z0-9])", verdict) for form in forms]


def read_rules(table: DataFrame) -> tuple[Rule, ...]:
    """Rules from a table with ``pattern, verdict``, or ``host, path, verdict`` for rules on sites.

    Rows with a null among these are left out, repeated ones count once and other columns
    are ignored.
    """
    names = ["host", "path", "verdict"] if "host" in table.columns else ["pattern", "verdict"]
    rows = table.select(*names).dropna().distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} URL rules")
    return tuple(sorted(site_rule(*row) if len(row) == 3 else Rule(*row) for row in rows))


SITE_RULES = (
    site_rule("org", "/", "allow"),
    site_rule("example.org", "/es/", "block"),
    site_rule("example.org", "/en/1", "block"),
    site_rule("com", "/fr/", "allow"),
    site_rule("com", "/de/", "block"),
)

#: Host words of spam, gambling, advertising and adult sites.
BLOCKED_WORDS = (
    "cheap pills", "online pharmacy", "spam farm", "link farm", "casino", "free bets", "poker", "betting",
    "ads track", "ad server", "click track", "adult", "porn", "xxx", "payday loans", "free download",
)
WORD_RULES = tuple(rule for phrase in BLOCKED_WORDS for rule in word_rules(phrase))


def split_url(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def token_counts(urls: DataFrame, named: Iterable[str]) -> dict[str, int]:
    """How many of ``urls`` (``host, path``) hold each of the words named."""
    named = sorted(named)
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.concat("host", "path"), F.lit(TOKEN), F.lit(0)), F.lower))
    found = urls.select(F.explode(words).alias("token")).where(F.col("token").isin(named)).groupBy("token").count()
    return dict.fromkeys(named, 0) | {row["token"]: row["count"] for row in found.collect()}


def index_rules(words: dict[Rule, set[str]], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """File each rule under its rarest word; rules without words go under the empty one."""
    index = defaultdict(list)
    for rule, own in words.items():
        index[min(own, key=lambda token: (counts.get(token, 0), token), default="")].append(rule)
    return dict(index)


def fits(rule: Rule, url: str) -> bool:
    return _compiled(rule.pattern).search(url) is not None


@lru_cache(maxsize=10_000)
def _compiled(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.ASCII)


def verdict(fitting: list[Rule]) -> tuple[str | None, str]:
    """Deciding site rule, if any, and verdict, from all rules that fit a URL."""
    site = max((r for r in fitting if r.site), key=lambda r: (len(r.site), r), default=None)
    blocked = site.verdict == "block" if site else any(r.verdict == "block" for r in fitting)
    return site and site.site, "block" if blocked else "allow"


def judge(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``rule`` and ``verdict`` to rows that have ``host`` and ``path``.

    Of the site rules that fit, the longest decides and is named in ``rule``. Otherwise
    ``rule`` is null and the free patterns decide: block if any of them blocks, else allow.
    """
    words = {rule: certain_words(rule.pattern) for rule in rules}
    index = index_rules(words, token_counts(urls, set().union(*words.values())))

    def decide(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            decided = []
            for url in hosts + paths:
                found = {"", *(word.lower() for word in re.findall(TOKEN, url))}
                decided.append(verdict([rule for word in found & index.keys() for rule in index[word] if fits(rule, url)]))
            yield pd.DataFrame(decided, columns=["rule", "verdict"])

    decided = F.pandas_udf(decide, "rule string, verdict string")
    return urls.withColumn("decided", decided("host", "path")).select(
        *urls.columns, F.col("decided.rule").alias("rule"), F.col("decided.verdict").alias("verdict")
    )


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``, repeated rows too.

    A null URL or one without ``://`` has an empty host and path and is allowed unless a
    rule without words blocks it. Columns other than ``page_id`` and ``url`` are ignored.
    """
    host, path = split_url(F.col("url"))
    return judge(pages.select("page_id", host.alias("host"), path.alias("path")), tuple(rules))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of ``pages`` under the standard rules."""
    return filter_urls(read_table(spark, data_dir, "pages"))
