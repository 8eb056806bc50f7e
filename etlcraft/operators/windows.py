"""Ranking and gap filling over ordered groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etlcraft.operators.joins import join_null_safe
from etlcraft.operators.projection import quoted
from etlcraft.session import materialize


def _sort(name: str, ascending: bool) -> Column:
    # Spark's default null placement: first when ascending, last when descending.
    return quoted(name).asc_nulls_first() if ascending else quoted(name).desc_nulls_last()


def dense_rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[tuple[str, bool]],
                      rank_column: str = "rank", slices: int | None = None) -> DataFrame:
    """Dense rank of each row within its group, without sending a group to one task.

    ``order_by`` is a list of ``(column, ascending)``.  Equal order values
    share a rank; ranks start at 1 and have no gaps.  A null in a group
    column is a group of its own.

    A plain window would sort each whole group in a single task, which stalls
    on a hot group.  Instead the distinct key values (groups plus order
    values, pre-aggregated map-side) are range-partitioned on the full sort
    order, so a large group spans several slices.  Each slice ranks its part
    of every group locally, a small table of per-slice key counts gives each
    part its offset, and the ranked keys are joined back to the rows.
    Adaptive execution splits that join if one key value is itself hot.  The
    sliced keys are written once, so calling this runs one job.
    """
    groups = list(partition_by)
    orders = [c for c, _ in order_by]
    keys = df.select(*[quoted(c) for c in groups + orders]).distinct()
    sort_exprs = [quoted(g).asc_nulls_first() for g in groups] + [_sort(c, a) for c, a in order_by]
    # without a number, adaptive execution joins small slices
    sliced = keys.repartitionByRange(*([slices] if slices else []), *sort_exprs).withColumn("__slice", F.spark_partition_id())
    local_window = Window.partitionBy("__slice", *[quoted(g) for g in groups]).orderBy(*[_sort(c, a) for c, a in order_by])
    # Slices come from sampled range bounds, and the slice id is not
    # deterministic, so two evaluations could cut the keys differently.  The
    # locally ranked keys are therefore written once to the shared folder
    # and both the offsets and the ranks are derived from that single copy.
    local = materialize(sliced.withColumn("__local", F.row_number().over(local_window)), "ranked-keys")
    sizes = local.groupBy("__slice", *[quoted(g) for g in groups]).agg(F.max("__local").alias("__n"))
    before = Window.partitionBy(*[quoted(g) for g in groups]).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    ranked = (join_null_safe(local, offsets, ["__slice", *groups])
              .select(*[quoted(c) for c in groups + orders], (F.col("__local") + F.col("__offset")).cast("bigint").alias(rank_column)))
    return join_null_safe(df, ranked, groups + orders)


def interpolate_linear(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                       measures: Sequence[str]) -> DataFrame:
    """Fill nulls in each measure linearly by row position within each group.

    A null between two known values gets the straight-line value by row
    position (not by the distance between order values); nulls before the
    first or after the last known value take the nearest known value; a
    series with no known value stays null.  No row is added or removed.

    Both neighbours come from running frames (a forward one and a reversed
    one), which Spark evaluates in one pass; a frame reaching to the end of
    the group would be re-evaluated for every row.
    """
    parts = [quoted(p) for p in partition_by]
    position = Window.partitionBy(*parts).orderBy(*order_by)
    out = df.withColumn("__pos", F.row_number().over(position))
    forward = Window.partitionBy(*parts).orderBy(F.col("__pos").asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy(*parts).orderBy(F.col("__pos").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The neighbours of all measures share one sort for each direction.
    for side, frame in (("p", forward), ("n", backward)):
        near = {}
        for i, m in enumerate(measures):
            at = F.when(quoted(m).isNotNull(), F.col("__pos"))
            near[f"__{side}v{i}"] = F.last(quoted(m), ignorenulls=True).over(frame)
            near[f"__{side}p{i}"] = F.last(at, ignorenulls=True).over(frame)
        out = out.withColumns(near)
    filled = {}
    for i, m in enumerate(measures):
        before, after = F.col(f"__pv{i}"), F.col(f"__nv{i}")
        slope = (after - before) / (F.col(f"__np{i}") - F.col(f"__pp{i}"))
        between = before + slope * (F.col("__pos") - F.col(f"__pp{i}"))
        filled[m] = F.coalesce(quoted(m).cast("double"), F.when(before.isNotNull() & after.isNotNull(), between), before, after)
    return out.select(*[filled[c].alias(c) if c in filled else quoted(c) for c in df.columns])
