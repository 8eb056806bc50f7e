"""Joins: null-safe equi-joins and the validated one-to-one join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etlcraft.operators.projection import quoted


class DuplicateKeyError(ValueError):
    """A join key occurs more than once on a side that must be unique."""


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Equi-join on ``keys`` where null matches null.

    Key columns appear once (the left value, or the right one for rows only
    the right side has).  Other columns present on both sides get the
    suffixes, as pandas does.
    """
    lt, rt = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.`{k}`").eqNullSafe(F.col(f"__r.`{k}`")) for k in keys]
    joined = lt.join(rt, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    out = []
    for k in keys:
        if how in ("right", "right_outer", "full", "full_outer", "outer"):
            out.append(F.coalesce(F.col(f"__l.`{k}`"), F.col(f"__r.`{k}`")).alias(k))
        else:
            out.append(F.col(f"__l.`{k}`").alias(k))
    for c in left.columns:
        if c not in keys:
            out.append(F.col(f"__l.`{c}`").alias(c + suffixes[0] if c in shared else c))
    for c in right.columns:
        if c not in keys:
            out.append(F.col(f"__r.`{c}`").alias(c + suffixes[1] if c in shared else c))
    return joined.select(*out)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_column: str = "occurrences") -> DataFrame:
    """Key values that occur more than once; a null counts as one key value."""
    return (df.groupBy(*[quoted(k) for k in keys]).agg(F.count(F.lit(1)).alias(count_column))
            .where(F.col(count_column) > 1))


def assert_unique_keys(sides: dict[str, DataFrame], keys: Sequence[str]) -> None:
    """Fail when any side repeats a key, even a key with no partner on the other side.

    All sides are checked in one job.  It is a separate action on purpose: a
    check inside the join's plan could be pruned or bypassed by a filter that
    the optimizer pushes below it.
    """
    tagged = None
    for name, df in sides.items():
        part = duplicate_keys(df.select(*[quoted(k) for k in keys]), keys).withColumn("side", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    sample = tagged.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['side']}:{tuple(r[k] for k in keys)}" for r in sample)
        raise DuplicateKeyError(f"join keys {list(keys)} are not unique: {shown}")


def join_one_to_one(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                    validate: bool = True) -> DataFrame:
    """Null-safe equi-join that first proves both sides unique on ``keys``."""
    if validate:
        assert_unique_keys({"left": left, "right": right}, keys)
    return join_null_safe(left, right, keys, how)
