"""Insert-or-update by key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etlcraft.operators.joins import DuplicateKeyError
from etlcraft.operators.projection import quoted
from etlcraft.operators.windows import dense_rank_within


def clock_literal(clock: dt.datetime | str) -> Column:
    """A wall-clock timestamp without zone, as stored in audit columns."""
    text = clock.isoformat(sep=" ") if isinstance(clock, dt.datetime) else str(clock)
    return F.lit(text).cast("timestamp_ntz")


def assert_unique_batch(batch: DataFrame, key: str) -> None:
    """Reject a batch that carries a key more than once."""
    dup = batch.groupBy(quoted(key)).count().where(F.col("count") > 1).limit(3).collect()
    if dup:
        raise DuplicateKeyError(f"batch repeats {key}: {[r[0] for r in dup]}")


def number_in_order(keys: DataFrame, key: str, column: str) -> DataFrame:
    """Number distinct key values 1, 2, ... in ascending order, without gathering them in one task."""
    return dense_rank_within(keys, [], [(key, True)], column)


def upsert_by_key(current: DataFrame, batch: DataFrame, key: str, measures: Sequence[str], clock: dt.datetime | str,
                  id_column: str = "id", created_column: str = "created_at", updated_column: str = "updated_at") -> DataFrame:
    """The table after inserting new keys and updating existing ones.

    A matched key keeps its id and creation time; all measures are replaced,
    even by null, and the update time becomes ``clock``.  A new key gets an
    id above the current maximum, in ascending key order, and both audit
    times set to ``clock``.  Keys absent from the batch are unchanged.
    """
    now = clock_literal(clock)
    incoming = batch.select(quoted(key), *[quoted(m).alias(f"__new_{m}") for m in measures]).withColumn("__in_batch", F.lit(True))
    existing = current.select(quoted(key)).withColumn("__exists", F.lit(True))
    fresh = incoming.join(existing, key, "left_anti").select(quoted(key))
    max_id = current.agg(F.max(quoted(id_column))).first()[0] or 0
    numbered = number_in_order(fresh, key, "__seq")
    joined = (current.join(incoming, key, "full_outer")
              .join(numbered, key, "left"))
    in_batch = F.coalesce(F.col("__in_batch"), F.lit(False))
    was_there = quoted(id_column).isNotNull()
    cols = {
        id_column: F.when(was_there, quoted(id_column)).otherwise(F.lit(max_id) + F.col("__seq")).cast("bigint"),
        key: quoted(key),
    }
    for m in measures:
        cols[m] = F.when(in_batch, F.col(f"__new_{m}")).otherwise(quoted(m))
    cols[created_column] = F.when(was_there, quoted(created_column)).otherwise(now)
    cols[updated_column] = F.when(in_batch, now).otherwise(quoted(updated_column))
    ordered = [c for c in current.columns]
    return joined.select(*[cols[c].alias(c) if c in cols else quoted(c) for c in ordered])
