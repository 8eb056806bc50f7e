"""Place reviews: flatten each raw place file's reviews, stage them, archive the file.

Raw place files land under ``raw/`` in a bucket.  Staging writes one CSV per
source file under ``staging/`` (header ``author_name,rating``, with a
byte-order mark for spreadsheets) and then moves the source to
``processed/``.  Object names outside ``raw/`` are never handled, so the
job's own outputs do not feed back into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.functions.paths import archive_path, is_raw_json_object, object_base_name, staged_prefix
from etlcraft.operators.reshape import explode_struct_list
from etlcraft.plans.places import PLACE_RECORD_SCHEMA
from etlcraft.sinks import fs
from etlcraft.sinks.staged_files import FILE_COLUMNS, finish_moves, staged_files, write_per_source
from etlcraft.sources.files import cast_detected, read_csv, source_file_name, source_file_path
from etlcraft.sources.tables import read_table

REVIEW_COLUMNS = ["source_file", "author_name", "rating"]
STAGED_SCHEMA = T.StructType([T.StructField("author_name", T.StringType()), T.StructField("rating", T.LongType())])


def flatten_reviews(records: DataFrame) -> DataFrame:
    """One row per review element of every record; null or empty lists give none."""
    return explode_struct_list(records, "reviews", keep=["source_file"], fields={"name": "author_name", "stars": "rating"})


def raw_file_events(events: DataFrame) -> DataFrame:
    """Notifications for raw JSON objects only (``raw/…json``)."""
    return events.where(is_raw_json_object("name"))


def arrival_file_paths(events: DataFrame) -> DataFrame:
    """Base name, staged-output prefix and archive path of each raw file notification."""
    return raw_file_events(events).select("event_id", "name", object_base_name("name").alias("base_name"),
                                          staged_prefix("name").alias("staged_prefix"), archive_path("name").alias("archive_path"))


def pending_raw_files(events: DataFrame) -> DataFrame:
    """Raw objects a drain would process: uploads, latest generation and first and last sighting."""
    return raw_file_events(events).groupBy("bucket", "name").agg(
        F.count(F.lit(1)).alias("uploads"), F.max("generation").alias("latest_generation"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))


def review_star_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating, and distinct (author, rating) pairs among them.

    The distinct count is planned as a two-level aggregation on (rating,
    author), so the dominant five-star group is pre-aggregated across tasks.
    """
    author = F.struct(F.col("author_name"))
    return (reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct(author).alias("distinct_reviews"))
            .orderBy(F.col("reviews").desc()))


def reviews_per_file(records: DataFrame) -> DataFrame:
    """Per source file: records, records with reviews, review rows, and whether it gets staged."""
    n = F.when(F.col("reviews").isNotNull(), F.size("reviews"))
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(n, F.lit(0)) > 0).alias("records_with_reviews"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("review_rows"),
    ).withColumn("staged", F.col("review_rows") > 0)


# --- staging raw files ------------------------------------------------------

def read_raw_place_files(spark: SparkSession, root: str, array_files: bool = True) -> DataFrame:
    """Place records of every ``.json`` object below ``raw/``, with the object's name, size and time of change.

    A file holding one JSON array is one task (it cannot be split); with
    ``array_files=False`` the files are JSON Lines and split freely.
    """
    base = fs.qualify(spark, root).rstrip("/") + "/"
    reader = spark.read.schema(PLACE_RECORD_SCHEMA).option("mode", "PERMISSIVE")
    if array_files:
        reader = reader.option("multiLine", "true")
    name = F.substring(source_file_path(), len(base) + 1, 1 << 30)
    facts = {"source_file": name, "file_size": F.col("_metadata.file_size"), "file_modified": F.unix_millis("_metadata.file_modification_time")}
    if not fs.exists(spark, f"{root}/raw"):
        return spark.createDataFrame([], PLACE_RECORD_SCHEMA).withColumns({"source_file": F.lit(None).cast("string"), "file_size": F.lit(None).cast("long"), "file_modified": F.lit(None).cast("long")})
    df = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(f"{root}/raw")
    return df.withColumns(facts).where(is_raw_json_object("source_file"))


def staged_name(source_file: str, run_id: str) -> Column:
    """``transformed_<base>_<hash of the object name>_<run>.csv``: the staged output of a source file for one run.

    The hash of the full name tells equal base names apart.
    """
    name = F.substring_index(staged_prefix(source_file), "/", -1)
    return F.concat(name, F.lit("_"), F.substring(F.md5(F.col(source_file).cast("binary")), 1, 16), F.lit(f"_{run_id}.csv"))


def stage_reviews(reviews: DataFrame, root: str, run_id: str) -> None:
    """Write one staged CSV per source file for this run, put them in place and archive the sources.

    ``reviews`` has source_file, file_size, file_modified, has_row, author_name
    and rating.  A retry replaces the outputs of the same run; the older ones
    go to ``staging/_replaced/``.
    """
    named = reviews.withColumns({"staged_name": staged_name("source_file", run_id), "archive_name": archive_path("source_file")})
    write_per_source(named.select(*FILE_COLUMNS, "author_name", "rating"), root, run_id)
    finish_moves(reviews.sparkSession, root, run_id)


def read_staged(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """All review rows that a run has staged, with the source file they came from."""
    if not fs.exists(spark, f"{root}/staging"):
        return spark.createDataFrame([], "source_file string, author_name string, rating bigint")
    rows = read_csv(spark, f"{root}/staging/transformed_*_{run_id}.csv", schema=STAGED_SCHEMA).withColumn("staged_name", source_file_name())
    return rows.join(staged_files(spark, root, run_id), "staged_name").select(*REVIEW_COLUMNS)


def drain_raw(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Stage and archive every raw place file still under ``raw/`` (a batch drain).

    Files without reviews get no output and stay in place.  Returns all rows
    that the run has staged, read back from its CSVs: a run that stopped
    half-way is taken up where it stopped, and its retry returns every file.
    """
    finish_moves(spark, root, run_id)
    records = read_raw_place_files(spark, root).withColumn("has_row", F.lit(True))
    stage_reviews(explode_struct_list(records, "reviews", keep=["source_file", "file_size", "file_modified", "has_row"],
                                      fields={"name": "author_name", "stars": "rating"}), root, run_id)
    return read_staged(spark, root, run_id)


def load_staged_reviews(spark: SparkSession, pattern: str, table_location: str, table_name: str = "staged_reviews") -> DataFrame:
    """Load all staged CSVs matching a wildcard into one table, with detected column types.

    Names stay text even where all of them look like numbers.  The byte-order
    mark before the first header is removed; the rows are appended once to the
    table, whose contents are returned.
    """
    typed = cast_detected(read_csv(spark, pattern), text=["author_name"], without_values={"rating": "bigint"})
    typed.write.mode("append").format("parquet").option("path", table_location).saveAsTable(table_name)
    return spark.table(table_name)


# --- jobs over stored tables -------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "place_snapshots")


def arrival_file_paths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arrival_file_paths(read_table(spark, tables_dir, "file_events"))


def pending_raw_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_raw_files(read_table(spark, tables_dir, "file_events"))


def review_star_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_star_distribution(flatten_reviews(_records(spark, tables_dir)))


def reviews_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_per_file(_records(spark, tables_dir))


# --- expected results as SQL (DuckDB) -------------------------------------------------

REVIEWS_SQL = """
SELECT source_file, r.name AS author_name, r.stars AS rating
FROM (SELECT source_file, unnest(reviews) AS r FROM place_snapshots WHERE reviews IS NOT NULL)
"""

ARRIVAL_FILE_PATHS_SQL = """
SELECT event_id, name, regexp_replace(regexp_extract(name, '[^/]*$'), '\\.json$', '') AS base_name,
       'staging/transformed_' || regexp_replace(regexp_extract(name, '[^/]*$'), '\\.json$', '') AS staged_prefix,
       'processed/' || substr(name, 5) AS archive_path
FROM file_events WHERE starts_with(name, 'raw/') AND ends_with(name, '.json')
"""

PENDING_RAW_FILES_SQL = """
SELECT bucket, name, count(*) AS uploads, max(generation) AS latest_generation, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM file_events WHERE starts_with(name, 'raw/') AND ends_with(name, '.json') GROUP BY 1, 2
"""

REVIEW_STAR_DISTRIBUTION_SQL = f"""
WITH r AS ({REVIEWS_SQL})
SELECT rating, count(*) AS reviews, count(DISTINCT coalesce(author_name, chr(0) || 'null')) AS distinct_reviews
FROM r GROUP BY rating
"""

REVIEWS_PER_FILE_SQL = """
SELECT source_file, count(*) AS records, count(*) FILTER (WHERE len(reviews) > 0) AS records_with_reviews,
       CAST(coalesce(sum(len(reviews)), 0) AS BIGINT) AS review_rows, coalesce(sum(len(reviews)), 0) > 0 AS staged
FROM place_snapshots GROUP BY source_file
"""

REVIEWS_STAGING_SQL = REVIEWS_SQL
REVIEWS_STREAM_SQL = f"""
SELECT * FROM ({REVIEWS_SQL})
WHERE source_file IN (SELECT name FROM file_events WHERE starts_with(name, 'raw/') AND ends_with(name, '.json'))
"""
LOAD_STAGED_REVIEWS_SQL = "SELECT author_name, rating FROM (" + REVIEWS_SQL + ")"
