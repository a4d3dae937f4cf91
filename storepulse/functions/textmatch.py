"""Keyword search over item names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_tokens(keyword: str | None) -> list[str]:
    """White-space-separated tokens of a search keyword, lower-cased."""
    return [t.lower() for t in (keyword or "").split()]


def matches_all(text: Column, keyword: str | None) -> Column:
    """True when ``text`` contains every keyword token, ignoring case.

    An empty or blank keyword matches every row, including a null text.
    """
    tokens = keyword_tokens(keyword)
    if not tokens:
        return F.lit(True)
    lowered = F.lower(text)
    return reduce(lambda a, b: a & b, [F.coalesce(lowered.contains(F.lit(t)), F.lit(False)) for t in tokens])
