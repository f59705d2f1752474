"""Text column functions: case folding, lexicon patterns and tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters; anything else (digits, marks, punctuation, space) separates tokens.
LETTER_RUN = r"\p{L}+"


def fold_case(text: Column, turkish: bool = False) -> Column:
    """Lower-case text.

    By default this is Spark's locale-neutral ``lower``: "I" becomes "i" and
    dotted capital "İ" becomes "i" plus a combining dot (U+0307). With
    ``turkish=True`` the Turkish pairs are folded first ("İ" to "i", "I" to "ı").
    """
    if turkish:
        text = F.translate(text, "İI", "iı")
    return F.lower(text)


def _quote(term: str) -> str:
    """Quote a term so the regex engine reads it literally."""
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def lexicon_pattern(terms: Sequence[str]) -> str:
    """One regex alternation matching any term as a plain substring.

    Alternation order is the lexicon order, so at any position the first listed
    term that matches wins, and matches never overlap. The terms are not sorted
    or deduplicated: order is part of the meaning.
    """
    terms = list(terms)
    if not terms:
        raise ValueError("the lexicon is empty; it would match nothing")
    for term in terms:
        if term is None or term == "":
            raise ValueError("a lexicon term is empty; it would match every position")
    return "(?:" + "|".join(_quote(t) for t in terms) + ")"


def contains_any(folded: Column, pattern: str) -> Column:
    """True when the folded text holds any lexicon term (null for null text)."""
    return folded.rlike(pattern)


def all_matches(folded: Column, pattern: str) -> Column:
    """Every lexicon match in text order, repeats kept."""
    return F.regexp_extract_all(folded, F.lit(pattern), 0)


def letter_tokens(folded: Column) -> Column:
    """The maximal runs of Unicode letters in already folded text."""
    return F.regexp_extract_all(folded, F.lit(LETTER_RUN), 0)
