"""Sorted previews and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int, position_column: str | None = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 when a position column is asked for.

    Spark plans ``orderBy().limit()`` as a distributed top-k: each task keeps
    its best ``n`` rows, and only those reach the final merge.  The
    numbering window then runs over at most ``n`` rows.
    """
    limited = df.orderBy(*order).limit(n)
    if not position_column:
        return limited
    numbered = limited.withColumn(position_column, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position_column, *[c for c in df.columns])
