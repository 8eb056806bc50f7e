"""Long-to-wide pivots and nested-list flattening."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlcraft.operators.projection import quoted


class AmbiguousColumnError(ValueError):
    """Pivot values that would become columns differing only in letter case."""


def discover_pivot_values(df: DataFrame, name_column: str, present: Column | None = None) -> list[str]:
    """The distinct non-null values of ``name_column`` (rows with a value only), sorted.

    This runs one small distinct job; the result decides the pivot's columns.
    """
    rows = df.where(quoted(name_column).isNotNull())
    if present is not None:
        rows = rows.where(present)
    values = sorted(r[0] for r in rows.select(quoted(name_column)).distinct().collect())
    folded: dict[str, str] = {}
    for v in values:
        if v.lower() in folded:
            raise AmbiguousColumnError(f"pivot values {folded[v.lower()]!r} and {v!r} differ only in case")
        folded[v.lower()] = v
    return values


def pivot_first(df: DataFrame, keys: Sequence[str], name_column: str, value_column: str, order: Column,
                names: Sequence[str] | None = None, aliases: Mapping[str, str] | None = None,
                present: Column | None = None) -> DataFrame:
    """Long to wide: one row per key group, one column per name, first value wins.

    Rows with a null key are ignored.  The cell for a name is the present
    value with the smallest ``order`` (a column or struct carrying the input
    order, such as a line number); a name with no present value in the group
    gives null.  A group is kept when any of its rows, of any name, has a
    present value.  ``present`` defaults to "value is not null".

    This is one grouped aggregation with conditional ``min_by`` per name, so
    partial aggregation happens before the shuffle and no pivot-value job is
    needed when ``names`` is given.
    """
    aliases = aliases or {}
    value = quoted(value_column)
    is_present = value.isNotNull() if present is None else present
    base = df
    for k in keys:
        base = base.where(quoted(k).isNotNull())
    if names is None:
        names = discover_pivot_values(base, name_column, is_present)
    aggs = [
        F.min_by(value, F.when((quoted(name_column) == F.lit(n)) & is_present, order)).alias(aliases.get(n, n))
        for n in names
    ]
    kept = F.max(is_present.cast("int")).alias("__kept")
    return (base.groupBy(*[quoted(k) for k in keys]).agg(*aggs, kept)
            .where(F.col("__kept") == 1).drop("__kept"))


def explode_struct_list(df: DataFrame, list_column: str, keep: Sequence[str] = (),
                        fields: Mapping[str, str] | None = None) -> DataFrame:
    """One row per element of a list of structs; null or empty lists give no row.

    ``fields`` maps element field names to output names.  Repeated elements
    and null fields are kept.
    """
    exploded = df.select(*[quoted(k) for k in keep], F.explode(quoted(list_column)).alias("__e"))
    fields = fields or {}
    outs = [F.col(f"__e.`{src}`").alias(dst) for src, dst in fields.items()]
    return exploded.select(*[quoted(k) for k in keep], *outs)
