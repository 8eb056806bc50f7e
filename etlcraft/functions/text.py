"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_string_array(c: Column | str, sep: str = ", ") -> Column:
    """Join a list of strings in list order; an empty list gives "", a null list null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_join(col, sep)


def contains_ignore_case(c: Column | str, needle: str) -> Column:
    """True when the text contains ``needle``, comparing case-insensitively.

    Both sides are lower-cased with Unicode rules before the substring test;
    a null text never matches.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col).contains(F.lower(F.lit(needle))), F.lit(False))
