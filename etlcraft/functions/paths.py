"""Object-name helpers for files that land in a bucket."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/"
JSON_SUFFIX = ".json"
STAGED_PREFIX = "staging/transformed_"
ARCHIVE_PREFIX = "processed/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_raw_json_object(name: Column | str) -> Column:
    """True for object names under ``raw/`` that end in ``.json`` (case-sensitive)."""
    col = _col(name)
    return F.coalesce(col.startswith(RAW_PREFIX) & col.endswith(JSON_SUFFIX), F.lit(False))


def object_base_name(name: Column | str) -> Column:
    """The part after the last ``/``, without a trailing ``.json``."""
    return F.regexp_replace(F.substring_index(_col(name), "/", -1), r"\.json$", "")


def staged_prefix(name: Column | str) -> Column:
    """``staging/transformed_`` followed by the base name."""
    return F.concat(F.lit(STAGED_PREFIX), object_base_name(name))


def archive_path(name: Column | str) -> Column:
    """``processed/`` followed by the name without its leading ``raw/``."""
    col = _col(name)
    rest = F.when(col.startswith(RAW_PREFIX), F.substring(col, len(RAW_PREFIX) + 1, 1 << 30)).otherwise(col)
    return F.concat(F.lit(ARCHIVE_PREFIX), rest)


def run_stamp(clock) -> str:
    """A run's time as ``yyyyMMdd_HHmmss``, for naming its outputs."""
    return clock.strftime("%Y%m%d_%H%M%S")
