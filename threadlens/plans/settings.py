"""Standard job parameters.

A deployment passes its own values; these defaults describe a one-year
backfill of the main forum ending on 2025-11-01 00:00 UTC, matching the sample
data the test suite uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from threadlens.functions.time import lookback_cutoff


@dataclass(frozen=True)
class BackfillSettings:
    """Which forums to load, the history point and the look-back."""

    forums: tuple[str, ...] = ("meridian",)
    as_of: int = 1_761_955_200
    days: int = 365
    max_posts: int = 10_000

    @property
    def cutoff(self) -> int:
        return lookback_cutoff(self.as_of, self.days)


BACKFILL = BackfillSettings()

# Forums shown by the forum filter report.
REPORT_FORUMS = ("meridian", "saltmarsh")

# How many posts the newest-posts listing returns.
NEWEST_POSTS = 10_000

# Rounds of the iterative graph algorithms.
GRAPH_ROUNDS = 10

# Topic names of the three message logs.
POSTS_TOPIC = "forum_posts"
COMMENTS_TOPIC = "forum_comments"
INTERACTIONS_TOPIC = "forum_interactions"
