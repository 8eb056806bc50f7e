"""Key normalisers for country and area codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode whitespace character: Java's Unicode-aware \s, the space
# separators \p{Z}, and the ASCII information separators U+001C..U+001F,
# which Python also treats as whitespace.
_ANY_SPACE = r"(?U)[\s\p{Z}\x{1C}-\x{1F}]+"
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"


def normalize_key(c: Column | str) -> Column:
    """Upper-case and remove all whitespace, inner and Unicode spaces included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.upper(col), _ANY_SPACE, "")


def trim_upper_key(c: Column | str) -> Column:
    """Trim whitespace at both ends and upper-case; inner spaces stay."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))
