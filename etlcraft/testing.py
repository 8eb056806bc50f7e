"""Helpers to compare a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise_rows(rows: Iterable[Sequence], digits: int = 9) -> Counter:
    """Rows as a multiset of tuples with floats rounded to ``digits`` significant digits."""
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_views(con, folder: str, names: Iterable[str]) -> None:
    """Register each ``<folder>/<name>.parquet`` as a DuckDB view called ``name``."""
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{n}.parquet')")


def differences(spark_df: DataFrame, sql_rows: Sequence[Sequence], digits: int = 9, limit: int = 5) -> list[str]:
    """Human-readable differences between a Spark result and expected rows (empty when equal)."""
    got = normalise_rows(spark_df.collect(), digits)
    want = normalise_rows(sql_rows, digits)
    if got == want:
        return []
    extra = list((got - want).elements())[:limit]
    missing = list((want - got).elements())[:limit]
    return [f"rows: spark {sum(got.values())}, expected {sum(want.values())}",
            f"only in spark: {extra}", f"only expected: {missing}"]
