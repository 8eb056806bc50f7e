"""Casts, fills and row filters."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """A column reference that tolerates spaces, dots and other symbols in the name."""
    return F.col("`" + name.replace("`", "``") + "`")





def fill_missing_int(c: Column | str, fill: int = 0) -> Column:
    """A missing count becomes ``fill``; the result is a bigint."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("bigint"), F.lit(fill).cast("bigint"))


def strict_cast(c: Column | str, to_type: str, name: str | None = None, fmt: str | None = None) -> Column:
    """Cast that fails the job on a value that does not convert; nulls stay null.

    It behaves the same whether or not the session runs in ANSI mode.
    """
    col = F.col(c) if isinstance(c, str) else c
    label = name or (c if isinstance(c, str) else "value")
    if to_type == "date" and fmt:
        converted = F.try_to_date(col.cast("string"), fmt) if hasattr(F, "try_to_date") else F.to_date(col, fmt)
    else:
        converted = col.try_cast(to_type)
    bad = col.isNotNull() & converted.isNull()
    message = F.concat(F.lit(f"cannot cast {label} to {to_type}: "), col.cast("string"))
    return F.when(bad, F.raise_error(message).cast(to_type)).otherwise(converted)


def cast_strict(df: DataFrame, types: Mapping[str, str], formats: Mapping[str, str] | None = None) -> DataFrame:
    """Cast the named columns strictly, keeping column order."""
    formats = formats or {}
    return df.withColumns({c: strict_cast(c, t, c, formats.get(c)) for c, t in types.items()})



def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    cond = None
    for c in columns:
        term = quoted(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)



def lookup_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """The rows whose ``column`` equals ``value``; Parquet statistics skip the rest."""
    return df.where(quoted(column) == F.lit(value))
