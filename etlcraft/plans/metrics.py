"""Daily place metrics: the average rating and place counts of each run date.

The metrics table holds one row per date.  A run computes that date's
numbers from the scraped records and upserts them by date: an existing date
keeps its id and creation time, a new date gets the next id.  The table is
replaced in one step, so readers always find a complete version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.functions.numeric import mean_half_even
from etlcraft.operators.ordering import top_n
from etlcraft.operators.projection import lookup_by_key
from etlcraft.operators.quality import check_suite, check_unique, count_failures, row_checks
from etlcraft.operators.upsert import assert_unique_batch, upsert_by_key
from etlcraft.plans.places import has_rating_value
from etlcraft.session import materialize, new_work_location
from etlcraft.sinks.versions import VersionedDataset
from etlcraft.sources.files import read_json_lenient
from etlcraft.sources.tables import read_table

METRICS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("metric_date", T.DateType()),
    T.StructField("average_rating", T.DoubleType()),
    T.StructField("total_places", T.LongType()),
    T.StructField("places_with_rating", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
MEASURES = ["average_rating", "total_places", "places_with_rating"]

# A day file's records, read with the rating as a variant so that a rating
# scraped as a string or boolean neither fails the file nor passes as a number.
DAY_FILE_SCHEMA = T.StructType([
    T.StructField("placeId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("totalScore", T.VariantType()),
    T.StructField("reviewsCount", T.LongType()),
])

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


class ConstraintError(ValueError):
    """The metrics table would break one of its declared constraints."""


def read_day_file(spark: SparkSession, path: str, run_date: dt.date | str, array_files: bool = True) -> DataFrame:
    """Records of one day's place file, shaped like the scraped-records table.

    A missing or malformed file gives no rows.  ``totalScore`` is the rating
    only when the scraped value was a JSON number; ``score_raw`` is the
    scraped JSON token (null when the key was absent).  The file is one JSON
    array, or JSON Lines with ``array_files=False``.
    """
    raw = read_json_lenient(spark, path, DAY_FILE_SCHEMA, array_files)
    v = F.col("totalScore")
    numeric = F.schema_of_variant(v).rlike(_NUMERIC_VARIANT)
    return raw.select(
        "placeId", "title",
        F.when(v.isNotNull() & numeric, F.try_variant_get(v, "$", "double")).alias("totalScore"),
        F.when(v.isNotNull(), F.to_json(v)).alias("score_raw"),
        "reviewsCount",
        F.lit(str(run_date)).cast("date").alias("run_date"),
    )


def metrics_by_date(records: DataFrame) -> DataFrame:
    """Per run date: rounded mean of numeric ratings, row count and rows with a rating value.

    Dates without any numeric rating are left out: nothing is stored for them.
    """
    return (records.groupBy(F.col("run_date").alias("metric_date")).agg(
        mean_half_even("totalScore").alias("average_rating"),
        F.count(F.lit(1)).alias("total_places"),
        F.count_if(has_rating_value()).alias("places_with_rating"),
        F.count("totalScore").alias("__numeric"),
    ).where(F.col("__numeric") > 0).drop("__numeric"))


def constraint_checks(table: DataFrame) -> DataFrame:
    """The metrics table's declared constraints as checks: unique date, required date and average."""
    rows = row_checks([("not_null_metric_date", F.col("metric_date").isNull()),
                       ("not_null_average_rating", F.col("average_rating").isNull())], table)
    unique = count_failures("unique_metric_date", check_unique(table, "metric_date"))
    return check_suite([unique, rows])


class DailyMetricsTable:
    """The daily metrics table stored at a location, replaced in one step."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.stored = VersionedDataset(spark, location)

    def create_if_absent(self, initial: DataFrame | None = None) -> None:
        """Create the table when it does not exist, empty or from an existing history."""
        if self.stored.exists():
            return
        start = initial if initial is not None else self.spark.createDataFrame([], METRICS_SCHEMA)
        self.stored.replace(start.select(*[F.col(f.name).cast(f.dataType) for f in METRICS_SCHEMA.fields]), validate=assert_constraints)

    def read(self) -> DataFrame:
        return self.stored.read()

    def lookup(self, metric_date: dt.date | str) -> DataFrame:
        """The stored row for one date (none if absent)."""
        return lookup_by_key(self.read(), "metric_date", F.lit(str(metric_date)).cast("date"))

    def upsert(self, batch: DataFrame, clock: dt.datetime | str, batch_is_unique: bool = False) -> DataFrame:
        """Insert or update the batch's dates and publish the new table; returns it as stored.

        A batch that repeats a date is rejected, unless the caller knows its
        dates are unique (a grouped aggregation's output, for instance).
        """
        if not batch_is_unique:
            assert_unique_batch(batch, "metric_date")
        version = self.stored.latest()
        current = self.stored.read(version=version)
        self.stored.replace(upsert_by_key(current, batch, "metric_date", MEASURES, clock), derived_from=version, validate=assert_constraints)
        return self.read()


def assert_constraints(table: DataFrame) -> None:
    """Raise when the table breaks a declared constraint."""
    failed = [r for r in constraint_checks(table).collect() if not r["passed"]]
    if failed:
        raise ConstraintError(f"metrics table constraints fail: {[(r['check_name'], r['failures']) for r in failed]}")


def materialized(batch: DataFrame) -> DataFrame:
    """Store a batch of per-date metrics (one row per date) once, so the checks,
    the upsert and the write read it instead of re-aggregating the records."""
    return materialize(batch, "metric-batch")


# Fixed clock of the registered runs, so that reruns give identical tables.
DEFAULT_CLOCK = dt.datetime(2026, 4, 1, 6, 0, 0)


def _store(spark: SparkSession, tables_dir: str, location: str | None) -> DailyMetricsTable:
    table = DailyMetricsTable(spark, location or f"{new_work_location(spark, 'metrics')}/daily_metrics")
    table.create_if_absent(read_table(spark, tables_dir, "metric_history"))
    return table


def run_daily_metrics(spark: SparkSession, records: DataFrame, table: DailyMetricsTable, run_date: dt.date | str,
                      clock: dt.datetime | str = DEFAULT_CLOCK) -> DataFrame:
    """Compute one run date's metrics and upsert them; without a numeric rating nothing is written."""
    batch = materialized(metrics_by_date(records.where(F.col("run_date") == F.lit(str(run_date)).cast("date"))))
    if batch.isEmpty():
        return table.read()
    table.upsert(batch, clock)
    if table.lookup(run_date).isEmpty():
        raise ConstraintError(f"the metrics row for {run_date} is missing after the write")
    return table.read()


def daily_metrics_from_file(spark: SparkSession, day_file: str, table_location: str, run_date: dt.date | str,
                            clock: dt.datetime | str = DEFAULT_CLOCK) -> DataFrame:
    """One run of the daily job from that day's place file to the stored metrics row.

    The table is created if absent.  A missing or malformed file, or one
    without any numeric rating, leaves the table unchanged.  Returns the
    stored row for the date (none if nothing was ever written for it).
    """
    table = DailyMetricsTable(spark, table_location)
    table.create_if_absent()
    run_daily_metrics(spark, read_day_file(spark, day_file, run_date), table, run_date, clock)
    return table.lookup(run_date)


def daily_metrics(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None,
                  clock: dt.datetime | str = DEFAULT_CLOCK, location: str | None = None) -> DataFrame:
    """The metrics table after upserting one run date (by default the earliest scraped date)."""
    records = read_table(spark, tables_dir, "place_snapshots")
    day = run_date or records.agg(F.min("run_date")).first()[0]
    table = _store(spark, tables_dir, location)
    run_daily_metrics(spark, records, table, day, clock)
    return table.read()


def daily_metrics_backfill(spark: SparkSession, tables_dir: str, clock: dt.datetime | str = DEFAULT_CLOCK,
                           location: str | None = None) -> DataFrame:
    """The metrics table after upserting every scraped run date at once."""
    records = read_table(spark, tables_dir, "place_snapshots")
    table = _store(spark, tables_dir, location)
    table.upsert(materialized(metrics_by_date(records)), clock)
    return table.read()


def latest_daily_metrics(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent rows of the metrics table."""
    return top_n(read_table(spark, tables_dir, "metric_history"), [F.col("metric_date").desc()], n, None)


def metric_for_date(spark: SparkSession, tables_dir: str, metric_date: str = "2026-01-10") -> DataFrame:
    """The stored metrics row for one date."""
    return lookup_by_key(read_table(spark, tables_dir, "metric_history"), "metric_date", F.lit(metric_date).cast("date"))


def metric_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics table's constraints checked over its stored rows."""
    return constraint_checks(read_table(spark, tables_dir, "metric_history"))


# --- expected results as SQL (DuckDB) -------------------------------------------------

_DAY_SQL = """
day AS (
  SELECT run_date AS metric_date, -- ratings as whole millionths: the sum is exact, and so is the choice at a tie
         CAST(sum(CAST(round(totalScore * 1000000) AS HUGEINT)) // (10000 * count(totalScore))
              + CASE WHEN 2 * (sum(CAST(round(totalScore * 1000000) AS HUGEINT)) % (10000 * count(totalScore)))
                          + (sum(CAST(round(totalScore * 1000000) AS HUGEINT)) // (10000 * count(totalScore))) % 2
                          > 10000 * count(totalScore) THEN 1 ELSE 0 END AS DOUBLE) / 100 AS average_rating, count(*) AS total_places,
         count(*) FILTER (WHERE score_raw IS NOT NULL AND score_raw <> 'null') AS places_with_rating
  FROM place_snapshots {where} GROUP BY run_date HAVING count(totalScore) > 0)"""

_UPSERT_SQL = """
, new_ids AS (
  SELECT metric_date, (SELECT coalesce(max(id), 0) FROM metric_history) + row_number() OVER (ORDER BY metric_date) AS id
  FROM day WHERE metric_date NOT IN (SELECT metric_date FROM metric_history))
SELECT coalesce(h.id, n.id) AS id, coalesce(h.metric_date, d.metric_date) AS metric_date,
       CASE WHEN d.metric_date IS NOT NULL THEN d.average_rating ELSE h.average_rating END AS average_rating,
       CASE WHEN d.metric_date IS NOT NULL THEN d.total_places ELSE h.total_places END AS total_places,
       CASE WHEN d.metric_date IS NOT NULL THEN d.places_with_rating ELSE h.places_with_rating END AS places_with_rating,
       CASE WHEN h.id IS NOT NULL THEN h.created_at ELSE TIMESTAMP '2026-04-01 06:00:00' END AS created_at,
       CASE WHEN d.metric_date IS NOT NULL THEN TIMESTAMP '2026-04-01 06:00:00' ELSE h.updated_at END AS updated_at
FROM metric_history h FULL OUTER JOIN day d ON h.metric_date = d.metric_date
LEFT JOIN new_ids n ON n.metric_date = d.metric_date
"""

DAILY_METRICS_SQL = ("WITH " + _DAY_SQL.format(where="WHERE run_date = (SELECT min(run_date) FROM place_snapshots)")
                     + _UPSERT_SQL)
DAILY_METRICS_BACKFILL_SQL = "WITH " + _DAY_SQL.format(where="") + _UPSERT_SQL

LATEST_DAILY_METRICS_SQL = "SELECT * FROM metric_history ORDER BY metric_date DESC LIMIT 10"
METRIC_FOR_DATE_SQL = "SELECT * FROM metric_history WHERE metric_date = DATE '2026-01-10'"
METRIC_TABLE_CHECKS_SQL = """
WITH c AS (
  SELECT 'unique_metric_date' AS check_name,
         (SELECT count(*) FROM (SELECT metric_date FROM metric_history WHERE metric_date IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_metric_date', (SELECT count(*) FROM metric_history WHERE metric_date IS NULL)
  UNION ALL SELECT 'not_null_average_rating', (SELECT count(*) FROM metric_history WHERE average_rating IS NULL))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c
"""
