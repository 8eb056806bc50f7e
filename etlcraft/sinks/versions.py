"""Datasets that are replaced in one step, so that readers always find a complete version.

A dataset's folder keeps each version in a folder of its own and, in a small
log, which version came when::

    <location>/_data/00000002-4f1c…/part-*.parquet
    <location>/_versions/00000002

A version is written and checked completely before its log entry appears,
and the entry appears in a single rename.  A reader takes the newest entry and
then reads a folder that never changes again.  Two writers cannot both
add the same entry: an update of the stored rows then fails instead of undoing
the other's work.

A plain folder of files counts as the first version of a dataset without a log.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from etlcraft.sinks import fs
from etlcraft.sinks.files import CSV_WRITE_OPTIONS, with_bom_header
from etlcraft.sources.files import read_csv

#: How long a version that this run made and replaced stays for readers who have begun to read it.
KEEP_SECONDS = 3600.0


class ConcurrentUpdateError(RuntimeError):
    """Another writer replaced the dataset after this one had read it."""


class VersionedDataset:
    """A Parquet or CSV dataset at ``location``, replaced as a whole."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet", keep_seconds: float = KEEP_SECONDS):
        self.spark, self.location, self.fmt, self.keep_seconds = spark, location.rstrip("/"), fmt, keep_seconds
        self._made: list[str] = []  # versions made here, oldest first
        self._replaced: dict[str, float] = {}

    def latest(self) -> int:
        """The number of the newest version; 0 if none was logged yet."""
        return max((int(e.name) for e in fs.list_dir(self.spark, f"{self.location}/_versions") if e.name.isdigit()), default=0)

    def path(self, version: int | None = None) -> str | None:
        """The folder that holds ``version``, by default the newest; None if there is none."""
        version = version or self.latest()
        if version:
            return f"{self.location}/_data/{fs.read_text(self.spark, f'{self.location}/_versions/{version:08d}')}"
        plain = [e for e in fs.list_dir(self.spark, self.location) if not e.name.startswith(("_", "."))]
        return self.location if plain else None

    def exists(self) -> bool:
        return self.path() is not None

    def read(self, schema: T.StructType | str | None = None, version: int | None = None) -> DataFrame:
        """The newest version, or an earlier one that is still kept; without any version, no rows of ``schema``."""
        path = self.path(version)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"nothing was ever published at {self.location}")
            return self.spark.createDataFrame([], schema)
        return self._load(path, schema)

    def replace(self, df: DataFrame, derived_from: int | None = None, validate=None, skip_empty: bool = False,
                partition_by: list[str] | None = None, bom: bool = False, **options: str) -> bool:
        """Make ``df`` the dataset's newest version; returns whether it was written.

        ``df`` may read the version it replaces.  If it was computed from the
        stored rows, name their version in ``derived_from``: the call fails
        if another writer has replaced it since.  ``validate`` is called with
        the written rows and may raise to keep them from being published; with
        ``skip_empty`` an empty result leaves the dataset as it was.  Both
        look at the written files, so ``df`` is computed once.
        """
        name = f"{(self.latest() if derived_from is None else derived_from) + 1:08d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.location}/_data/{name}"
        writer = (with_bom_header(df) if bom else df).write.format(self.fmt).options(**{**(CSV_WRITE_OPTIONS if self.fmt == "csv" else {}), **options})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        try:
            if skip_empty and self._load(path, df.schema).isEmpty():
                fs.delete_own(self.spark, path)
                return False
            if validate is not None:
                validate(self._load(path, None))
            while not self._log((self.latest() if derived_from is None else derived_from) + 1, name):
                if derived_from is not None:
                    raise ConcurrentUpdateError(f"{self.location} was replaced after version {derived_from} had been read")
        except Exception:
            fs.delete_own(self.spark, path)
            raise
        self._retire(path)
        return True

    def switch_name(self, name: str) -> None:
        """Make the catalog name ``name`` stand for the newest version, columns and rows, in one catalog update.

        The name is a view on the version's folder, for Parquet only.  It can't
        replace a table of that name.
        """
        query = f"SELECT * FROM parquet.`{self.path()}`"
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER VIEW {name} AS {query}")
        else:
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")

    def _log(self, version: int, name: str) -> bool:
        return fs.put_text_if_absent(self.spark, f"{self.location}/_versions/{version:08d}", name)

    def _load(self, path: str, schema: T.StructType | str | None) -> DataFrame:
        if self.fmt == "csv":
            return read_csv(self.spark, path, schema=schema)
        return self.spark.read.format(self.fmt).load(path)

    def _retire(self, newest: str) -> None:
        """Remove versions made here that were replaced long enough ago; those of other runs stay."""
        now = time.monotonic()
        for path in self._made:
            self._replaced.setdefault(path, now)
            if now - self._replaced[path] > self.keep_seconds:
                fs.delete_own(self.spark, path)
        self._made = [p for p in self._made if now - self._replaced[p] <= self.keep_seconds] + [newest]


def replace_table(df: DataFrame, name: str, location: str) -> None:
    """Replace the columns and rows of the table ``name``, whose versions lie at ``location``.

    Readers of the name see the old table until the new one is complete.
    """
    dataset = VersionedDataset(df.sparkSession, location)
    dataset.replace(df)
    dataset.switch_name(name)
