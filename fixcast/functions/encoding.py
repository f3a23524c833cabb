"""Encode categorical strings as integers using static mappings.

Mappings learned from data are tables; see ``fixcast.jobs.dictionaries``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_substr,
    try_element_at,
)

from fixcast.functions.outcomes import FIXED

# Keyword-to-code mapping for the major operating system families.
OS_FAMILIES = {"Windows": 1, "Mac": 2, "Linux": 3, "Unix": 4, "Solaris": 5, "All": 6}


def encode(
    text: Column, codes: Mapping[str, int], default: int | None = None
) -> Column:
    """Look up ``text`` in ``codes`` by exact match, returning ``default`` for unmatched or null values."""
    code_map = create_map(*[lit(item) for entry in codes.items() for item in entry])
    return coalesce(
        try_element_at(code_map.cast("map<string,int>"), text), lit(default)
    )


def label() -> Column:
    """Return the binary target label: 1 if ``outcome`` is ``FIXED``, otherwise 0."""
    return encode(col("outcome"), {FIXED: 1}, default=0).alias("label")


def first_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the leftmost matching keyword, preferring the longest on ties, or null if none matches.

    Keywords are matched as literal, case-sensitive substrings.
    """
    pattern = "|".join(
        re.escape(keyword) for keyword in sorted(keywords, key=len, reverse=True)
    )
    return regexp_substr(text, lit(pattern))


def encode_by_keyword(text: Column, codes: Mapping[str, int]) -> Column:
    """Return the code of the ``first_keyword`` match, or 0 if no keyword matches."""
    return encode(first_keyword(text, codes), codes, default=0)
