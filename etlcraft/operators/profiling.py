"""Profiles: null counts, value counts and row reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from etlcraft.operators.projection import quoted


def null_profile(df: DataFrame, columns: Sequence[str] | None = None, total_label: str = "total") -> DataFrame:
    """Nulls per column and in total, with the table's row count on every row.

    One aggregation pass; the wide result is unpivoted to one row per column.
    """
    cols = list(columns or df.columns)
    aggs = [F.count_if(quoted(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)]
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    total = " + ".join(f"__n{i}" for i in range(len(cols)))
    pairs = ", ".join([f"'{c}', __n{i}" for i, c in enumerate(cols)] + [f"'{total_label}', {total}"])
    return wide.selectExpr(f"stack({len(cols) + 1}, {pairs}) as (column_name, null_count)", "__rows as row_count")


def value_counts(df: DataFrame, column: str, count_column: str = "rows") -> DataFrame:
    """Rows per value of ``column`` (null is one value), most frequent first."""
    return (df.groupBy(quoted(column)).agg(F.count(F.lit(1)).alias(count_column))
            .orderBy(F.col(count_column).desc(), quoted(column).asc_nulls_first()))


class StageCounts:
    """Row counts of a chain's stages, taken by Spark while it computes them: no stage is scanned just to be counted.

    Wrap each stage's DataFrame with :meth:`count` before an action that reads
    all of it, such as a write; then ask for the :meth:`report`.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self._seen = spark, {}

    def count(self, stage: str, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """``df``, whose rows (or those that meet ``condition``) are counted when it is first computed."""
        self._seen[stage] = Observation()
        rows = F.count(F.lit(1)) if condition is None else F.count_if(condition)
        return df.observe(self._seen[stage], rows.alias("rows"))

    def report(self) -> DataFrame:
        """One row per stage, in order: stage, rows."""
        return self.spark.createDataFrame([(stage, seen.get["rows"]) for stage, seen in self._seen.items()], "stage string, rows bigint")
