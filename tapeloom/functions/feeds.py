"""Constants and column expressions for snapshot feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit

# Years covered by the archive, and its feeds in ascending order of precedence.
YEARS = (2019, 2020, 2021, 2022, 2023)
FEEDS = ("compA", "compB", "peapme", "amsterdam")

# Listings quoted in this feed are eligible for the share savings plan.
SAVINGS_PLAN_FEED = "peapme"


def feed_rank(feed: Column, feeds: Sequence[str] = FEEDS) -> Column:
    """Return the 1-based position of the feed in ``feeds``, or 0 if it is not found."""
    return array_position(lit(list(feeds)), feed)


def is_savings_plan(feed: Column) -> Column:
    """Check whether the feed is the savings-plan feed."""
    return feed == SAVINGS_PLAN_FEED
