"""Scraped places: flatten, rank within categories, and rating statistics.

Place records arrive nested, as the scraper delivers them: a location
struct, a list of categories and a list of reviews.  The flat places table
has one row per record; the ranking orders rated places within their
category string for each run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.functions.text import contains_ignore_case, join_string_array
from etlcraft.operators.joins import join_null_safe
from etlcraft.operators.ordering import top_n
from etlcraft.operators.projection import fill_missing_int, quoted
from etlcraft.operators.windows import dense_rank_within
from etlcraft.session import materialize, new_work_location
from etlcraft.sinks.files import write_csv
from etlcraft.sinks.versions import VersionedDataset, replace_table
from etlcraft.sources.files import read_json_documents
from etlcraft.sources.tables import read_table

# A scraped place record as it appears in the raw JSON files.
PLACE_RECORD_SCHEMA = T.StructType([
    T.StructField("placeId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("totalScore", T.DoubleType()),
    T.StructField("reviewsCount", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("location", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("reviews", T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("stars", T.LongType())]))),
])

PLACES_COLUMNS = ["place_id", "name", "rating", "user_ratings_total", "latitude", "longitude", "address", "types", "run_date"]
RANKING_COLUMNS = ["name", "rating", "user_ratings_total", "types", "run_date", "rank_in_type"]


def read_place_files(spark: SparkSession, path: str, array_files: bool = True) -> DataFrame:
    """Place records from raw JSON files, with the declared record schema.

    A file is one JSON array, or with ``array_files=False`` JSON Lines, which
    Spark reads in splits.  ``run_date=...`` folders give the run date.
    """
    return read_json_documents(spark, path, PLACE_RECORD_SCHEMA, array_files=array_files, with_file_path="source_path")


def flatten_places(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per place record.

    The rating is the scraped score when it was a JSON number; a missing
    review count becomes 0; coordinates come from the location struct (null
    when it or the field is absent); categories are joined with ", " in list
    order.  Text is kept exactly as scraped.  A field that the export lacks
    altogether gives no column; ``keep`` names source columns to pass on.
    """
    run_date = F.col("run_date").cast("date") if "run_date" in records.columns else F.lit(None).cast("date")
    flat = {
        "placeId": [F.col("placeId").alias("place_id")],
        "title": [F.col("title").alias("name")],
        "totalScore": [F.col("totalScore").cast("double").alias("rating")],
        "reviewsCount": [fill_missing_int("reviewsCount").alias("user_ratings_total")],
        "location": [F.col("location.lat").alias("latitude"), F.col("location.lng").alias("longitude")],
        "address": [F.col("address")],
        "categories": [join_string_array("categories").alias("types")],
    }
    present = [c for source, columns in flat.items() if source in records.columns for c in columns]
    return records.select(*present, run_date.alias("run_date"), *[c for c in keep if c in records.columns])


def rank_places(places: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Dense rank of rated places within (run date, category string).

    Unrated places are dropped first.  Ties on (rating, review count) share
    a rank; a multi-category string is a group of its own and a null
    category string is one group.  The rank is computed without sending a
    whole category to one task (see ``dense_rank_within``).  ``max_rank``
    keeps only the top ranks of each group (a top-k report).
    """
    rated = places.where(F.col("rating").isNotNull()).select("name", "rating", "user_ratings_total", "types", "run_date")
    ranked = dense_rank_within(rated, ["run_date", "types"], [("rating", False), ("user_ratings_total", False)], "rank_in_type")
    if max_rank is not None:
        ranked = ranked.where(F.col("rank_in_type") <= max_rank)
    return ranked.withColumn("rank_in_type", F.col("rank_in_type").cast("int")).select(*RANKING_COLUMNS)


def presentation_order() -> list:
    """Run date, category string (nulls first), rank, name (nulls first), rating and count descending."""
    return [
        F.col("run_date").asc(),
        F.col("types").asc_nulls_first(),
        F.col("rank_in_type").asc(),
        F.col("name").asc_nulls_first(),
        F.col("rating").desc(),
        F.col("user_ratings_total").desc(),
    ]


def ranking_preview(ranking: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` ranking rows in presentation order, numbered from 1."""
    return top_n(ranking, presentation_order(), n, "position").withColumn("position", F.col("position").cast("int"))


def filter_category(places: DataFrame, needle: str) -> DataFrame:
    """Rows whose category string contains ``needle``, ignoring case."""
    return places.where(contains_ignore_case("types", needle))


def category_rating_summary(records: DataFrame) -> DataFrame:
    """Per category string: records, rated records and min, max, mean, median rating.

    The median is exact.  Spark's ``percentile`` keeps one counter per
    distinct rating (not one entry per row) and combines partial results
    map-side, so a hot category does not gather its rows in one task.
    """
    types = join_string_array("categories").alias("types")
    score = F.col("totalScore")
    return (records.select(types, score).groupBy("types").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(score).alias("rated"),
        F.min(score).alias("min_rating"),
        F.max(score).alias("max_rating"),
        F.avg(score).alias("mean_rating"),
        F.percentile(score, 0.5).alias("median_rating"),
    ))


def category_rating_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rating quartiles per category string, for huge skewed categories.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group size) and merges sketches across tasks.
    """
    types = join_string_array("categories").alias("types")
    q = F.percentile_approx(F.col("totalScore"), [0.25, 0.5, 0.75], accuracy)
    return (records.where(F.col("totalScore").isNotNull()).select(types, "totalScore")
            .groupBy("types").agg(F.count(F.lit(1)).alias("rated"), q.alias("__q"))
            .select("types", "rated", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75")))


def daily_rating_spread(records: DataFrame) -> DataFrame:
    """Per run date: count, minimum, maximum and exact median of numeric ratings."""
    score = F.col("totalScore")
    return records.groupBy("run_date").agg(
        F.count(score).alias("rated"),
        F.min(score).alias("min_rating"),
        F.max(score).alias("max_rating"),
        F.percentile(score, 0.5).alias("median_rating"),
    )


def current_places(records: DataFrame) -> DataFrame:
    """One flat row per place: its record with the latest run date, then the latest fetch.

    Records that still tie are told apart by their own values, so the result
    does not depend on row order.  The newest record is an aggregate, combined
    within each task before the shuffle, however often a place was scraped.
    """
    flat = flatten_places(records, keep=("fetched_at",))
    newest = ["run_date", "fetched_at", "rating", "user_ratings_total", "name", "address", "types", "latitude", "longitude"]
    latest = flat.groupBy("place_id").agg(F.max(F.struct(*[c for c in newest if c in flat.columns])).alias("r"))
    return latest.select("place_id", *[F.col(f"r.{c}").alias(c) for c in PLACES_COLUMNS[1:] if c in flat.columns])


def merge_places(stored: VersionedDataset, records: DataFrame) -> DataFrame:
    """Fold newly scraped records into the stored directory of current places; returns it as stored.

    A place of the export takes over what the export says, nulls included.  A
    column that the export lacks keeps its stored values.  The old directory stays
    readable until the merged one is complete, and if the job fails.
    """
    version = stored.latest()
    directory = stored.read(version=version)
    fresh = current_places(records)
    new = fresh.select("place_id", *[quoted(c).alias(f"__new_{c}") for c in fresh.columns[1:]], F.lit(True).alias("__new"))
    merged = directory.join(new, "place_id", "full_outer").select("place_id", *[
        F.when(F.col("__new"), F.col(f"__new_{c}")).otherwise(quoted(c)).alias(c) if c in fresh.columns else quoted(c) for c in directory.columns[1:]])
    stored.replace(merged, derived_from=version)
    return stored.read()


def judge_records(records: DataFrame) -> DataFrame:
    """Every record with the ``reasons`` that keep it from the daily ratings, null if there is none.

    ``not_numeric``: a rating was scraped, but it is no number.
    ``out_of_range``: it is not from 0 to 5.  ``repeated``: the record equals
    another in every column; one of them is exempt.  Equal records are first
    counted, so that a record repeated very often never gathers in one task.
    """
    counted = records.groupBy(*[quoted(c) for c in records.columns]).agg(F.count(F.lit(1)).alias("__copies"))
    each = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "__copies")))
    score = F.col("totalScore")
    reasons = F.array_join(F.array(
        F.when(has_rating_value() & score.isNull(), "not_numeric"),
        F.when(F.isnan(score) | (score < 0) | (score > 5), "out_of_range"),
        F.when(F.col("__copy") > 1, "repeated")), ",")
    return each.select(*[quoted(c) for c in records.columns], F.nullif(reasons, F.lit("")).alias("reasons"))


def rating_history(records: DataFrame) -> DataFrame:
    """Periods in which a place's rating stayed the same; ``valid_to`` is null for the last one.

    A date's rating is that of its latest fetch.  Rows are first reduced to one
    per place and date, so a place's window is bounded by the number of dates.
    """
    daily = (records.where(F.col("totalScore").isNotNull()).groupBy(F.col("placeId").alias("place_id"), "run_date")
             .agg(F.max(F.struct("fetched_at", "totalScore"))["totalScore"].alias("rating")))
    by_date = Window.partitionBy("place_id").orderBy("run_date")
    starts = daily.withColumn("__before", F.lag("rating").over(by_date)).where(~F.col("rating").eqNullSafe(F.col("__before")))
    return starts.select("place_id", F.col("run_date").alias("valid_from"), F.lead("run_date").over(by_date).alias("valid_to"), "rating")


def has_rating_value(raw: str = "score_raw"):
    """The scraped rating key held a value: present and not JSON null."""
    return F.col(raw).isNotNull() & (F.col(raw) != F.lit("null"))


def is_truthy_rating(raw: str = "score_raw", numeric: str = "totalScore"):
    """The scraped value is truthy: a non-zero number, a non-empty string or true."""
    falsy_tokens = ["null", "0", '""', "false"]
    numeric_zero = F.coalesce(F.col(numeric) == 0, F.lit(False))
    return F.col(raw).isNotNull() & ~F.col(raw).isin(falsy_tokens) & ~numeric_zero


def rating_coverage_by_date(records: DataFrame) -> DataFrame:
    """Per run date, the three counts that "has a rating" can mean, and the mean rating."""
    return records.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("total_places"),
        F.count_if(has_rating_value()).alias("non_null"),
        F.count(F.col("totalScore")).alias("numeric"),
        F.count_if(is_truthy_rating()).alias("truthy"),
        F.avg("totalScore").alias("mean_rating"),
    )


# --- jobs over stored tables -------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "place_snapshots")


def store_places(records: DataFrame, output: str | None = None, table_name: str = "places", csv: bool = True) -> DataFrame:
    """Flatten place records, write them as a BOM-marked CSV and replace the places table.

    Returns the stored table as read back.
    """
    spark = records.sparkSession
    out = output or new_work_location(spark, "places")
    flat = flatten_places(records)
    if csv:
        write_csv(flat, f"{out}/csv", bom=True)
    replace_table(flat, table_name, f"{out}/table")
    return spark.table(table_name)


def places_clean(spark: SparkSession, tables_dir: str, output: str | None = None, table_name: str = "places") -> DataFrame:
    """The places table and its CSV, from the stored place records."""
    return store_places(_records(spark, tables_dir), output, table_name)


def place_records_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Set bad place records aside, with their reasons, and pass the others on to the daily averages.

    Both go to datasets below ``output``: ``quarantine`` and ``passed``.
    """
    out = output or new_work_location(spark, "place-records")
    records = _records(spark, tables_dir)
    judged = materialize(judge_records(records), "judged-records")
    quarantine = VersionedDataset(spark, f"{out}/quarantine")
    VersionedDataset(spark, f"{out}/passed").replace(judged.where("reasons IS NULL").drop("reasons"))
    quarantine.replace(judged.where("reasons IS NOT NULL"))
    return quarantine.read().select("source_file", F.col("placeId").alias("place_id"), "run_date", "score_raw", "reasons")


def places_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the places table, then rank its rated places within category string and run date."""
    store_places(_records(spark, tables_dir), csv=False)
    return rank_stored_places(spark)


def rank_stored_places(spark: SparkSession, table_name: str = "places") -> DataFrame:
    """The ranking over a stored places table."""
    return rank_places(spark.table(table_name))


def places_ranking_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ten ranking rows in presentation order.

    Every group has at least one row, so the first ``n`` groups hold the first
    ``n`` rows, and only the groups needed to reach that many are ranked.
    """
    places = flatten_places(_records(spark, tables_dir)).where(F.col("rating").isNotNull())
    order = [F.col("run_date").asc(), F.col("types").asc_nulls_first()]
    groups = places.groupBy("run_date", "types").agg(F.count(F.lit(1)).alias("__rows")).orderBy(*order).limit(n)
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = groups.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).where(F.col("__before") < n)
    return ranking_preview(rank_places(join_null_safe(places, first, ["run_date", "types"], "left_semi")), n)


def category_ranking_filtered(spark: SparkSession, tables_dir: str, needle: str = "cafe") -> DataFrame:
    """The ranking limited to category strings containing ``needle``, ignoring case.

    The filter is on the group key, so it runs before ranking and whole
    groups are kept or dropped; ranks equal those of the full ranking.
    """
    return rank_places(filter_category(flatten_places(_records(spark, tables_dir)), needle))


def places_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_places(_records(spark, tables_dir))


def place_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_history(_records(spark, tables_dir))


def category_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_rating_summary(_records(spark, tables_dir))


def category_rating_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_rating_quantiles(_records(spark, tables_dir))


def daily_rating_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rating_spread(_records(spark, tables_dir))


def rating_coverage_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_coverage_by_date(_records(spark, tables_dir))


# --- expected results as SQL (DuckDB) -------------------------------------------------

PLACES_CLEAN_SQL = """
SELECT placeId AS place_id, title AS name, totalScore AS rating,
       coalesce(reviewsCount, 0) AS user_ratings_total,
       location.lat AS latitude, location.lng AS longitude, address,
       array_to_string(categories, ', ') AS types, run_date
FROM place_snapshots
"""

PLACE_RECORDS_QUARANTINE_SQL = """
WITH judged AS (
  SELECT *, concat_ws(',',
    CASE WHEN score_raw IS NOT NULL AND score_raw <> 'null' AND totalScore IS NULL THEN 'not_numeric' END,
    CASE WHEN isnan(totalScore) OR totalScore < 0 OR totalScore > 5 THEN 'out_of_range' END,
    CASE WHEN row_number() OVER (PARTITION BY placeId, run_date, fetched_at, source_file, title, totalScore, score_raw,
                                 reviewsCount, address, location, categories, reviews) > 1 THEN 'repeated' END) AS reasons
  FROM place_snapshots)
SELECT source_file, placeId AS place_id, run_date, score_raw, reasons FROM judged WHERE reasons <> ''
"""

PLACES_CURRENT_SQL = """
SELECT placeId AS place_id, title AS name, totalScore AS rating, coalesce(reviewsCount, 0) AS user_ratings_total,
       location.lat AS latitude, location.lng AS longitude, address, array_to_string(categories, ', ') AS types, run_date
FROM place_snapshots
QUALIFY row_number() OVER (PARTITION BY placeId ORDER BY run_date DESC, fetched_at DESC, totalScore DESC NULLS LAST,
  coalesce(reviewsCount, 0) DESC, title DESC NULLS LAST, address DESC NULLS LAST,
  array_to_string(categories, ', ') DESC NULLS LAST, location.lat DESC NULLS LAST, location.lng DESC NULLS LAST) = 1
"""

PLACE_RATING_HISTORY_SQL = """
WITH daily AS (
  SELECT placeId, run_date, totalScore FROM place_snapshots WHERE totalScore IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY placeId, run_date ORDER BY fetched_at DESC, totalScore DESC) = 1),
compared AS (SELECT *, lag(totalScore) OVER (PARTITION BY placeId ORDER BY run_date) AS before FROM daily)
SELECT placeId AS place_id, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY placeId ORDER BY run_date) AS valid_to, totalScore AS rating
FROM compared WHERE totalScore IS DISTINCT FROM before
"""

PLACES_RANKING_SQL = """
WITH places AS (
  SELECT title AS name, totalScore AS rating, coalesce(reviewsCount, 0) AS user_ratings_total,
         array_to_string(categories, ', ') AS types, run_date
  FROM place_snapshots)
SELECT name, rating, user_ratings_total, types, run_date,
       CAST(dense_rank() OVER (PARTITION BY run_date, types
                               ORDER BY rating DESC, user_ratings_total DESC) AS INTEGER) AS rank_in_type
FROM places WHERE rating IS NOT NULL
"""

PLACES_RANKING_PREVIEW_SQL = f"""
WITH ranking AS ({PLACES_RANKING_SQL})
SELECT CAST(row_number() OVER (ORDER BY run_date, types NULLS FIRST, rank_in_type, name NULLS FIRST,
                               rating DESC, user_ratings_total DESC) AS INTEGER) AS position,
       name, rating, user_ratings_total, types, run_date, rank_in_type
FROM ranking
ORDER BY run_date, types NULLS FIRST, rank_in_type, name NULLS FIRST, rating DESC, user_ratings_total DESC
LIMIT 10
"""

CATEGORY_RANKING_FILTERED_SQL = f"""
SELECT * FROM ({PLACES_RANKING_SQL}) WHERE contains(lower(types), 'cafe')
"""

CATEGORY_RATING_SUMMARY_SQL = """
SELECT array_to_string(categories, ', ') AS types, count(*) AS records, count(totalScore) AS rated,
       min(totalScore) AS min_rating, max(totalScore) AS max_rating, avg(totalScore) AS mean_rating,
       quantile_cont(totalScore, 0.5) AS median_rating
FROM place_snapshots GROUP BY 1
"""

DAILY_RATING_SPREAD_SQL = """
SELECT run_date, count(totalScore) AS rated, min(totalScore) AS min_rating, max(totalScore) AS max_rating,
       quantile_cont(totalScore, 0.5) AS median_rating
FROM place_snapshots GROUP BY run_date
"""

RATING_COVERAGE_BY_DATE_SQL = """
SELECT run_date, count(*) AS total_places,
       count(*) FILTER (WHERE score_raw IS NOT NULL AND score_raw <> 'null') AS non_null,
       count(totalScore) AS numeric,
       count(*) FILTER (WHERE score_raw IS NOT NULL AND score_raw NOT IN ('null', '0', '""', 'false')
                        AND NOT coalesce(totalScore = 0, false)) AS truthy,
       avg(totalScore) AS mean_rating
FROM place_snapshots GROUP BY run_date
"""
