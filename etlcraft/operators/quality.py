"""Data-quality checks.

Each check returns its offending rows; it passes when there are none.  A
suite turns a set of checks into one row per check with its failure count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlcraft.operators.projection import quoted


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their counts."""
    return (df.where(quoted(column).isNotNull()).groupBy(quoted(column))
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(quoted(column).isNull())


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key matches no parent row."""
    keys = parent.select(quoted(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return (child.where(quoted(column).isNotNull())
            .join(keys, quoted(column) == F.col("__parent_key"), "left_anti"))


def check_predicate(df: DataFrame, failing: Column) -> DataFrame:
    """Rows for which ``failing`` is true; a null outcome passes."""
    return df.where(F.coalesce(failing, F.lit(False)))


def count_failures(name: str, failures: DataFrame, name_column: str = "check_name") -> DataFrame:
    """One row ``(name, failures)`` counting the offending rows of a check."""
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias(name_column), "failures")


def row_checks(name_failing: Sequence[tuple[str, Column]], df: DataFrame, name_column: str = "check_name") -> DataFrame:
    """Several row-level checks over one table in a single pass.

    ``name_failing`` pairs a check name with a condition that is true for a
    failing row.  The result has one row per check, in the given order.
    """
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__c{i}") for i, (_, cond) in enumerate(name_failing)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{n}', __c{i}" for i, (n, _) in enumerate(name_failing))
    return wide.selectExpr(f"stack({len(name_failing)}, {pairs}) as ({name_column}, failures)")


def check_suite(results: Sequence[DataFrame], name_column: str = "check_name") -> DataFrame:
    """Union of per-check failure counts with a ``passed`` flag; every check is reported."""
    out = None
    for r in results:
        out = r if out is None else out.unionByName(r)
    return out.select(quoted(name_column), F.col("failures").cast("bigint").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))
