"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column | str) -> Column:
    """Lower-case hex MD5 of the value's decimal text; null for a null value.

    The value is cast to bigint first, so a key hashes the same way in every
    table that carries it, whatever integer width it was loaded with.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.md5(col.cast("bigint").cast("string"))
