"""Stage reviews as storage notifications for raw place files arrive.

Notifications are read as a stream of JSON lines.  Each micro-batch keeps
only raw JSON objects (``raw/…json``), whose files tasks open by the names in
the rows.  It writes one staged CSV per file and then, from the stored list of
what was written, replaces the earlier output of a re-uploaded file and moves
the sources to ``processed/``.  The streaming checkpoint records which
notifications were handled, so a restart neither loses nor repeats a file; a
replayed batch first finishes the moves that were left and then stages what
was not archived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.plans.places import PLACE_RECORD_SCHEMA
from etlcraft.plans.reviews import raw_file_events, read_staged, stage_reviews
from etlcraft.sinks.staged_files import finish_moves
from etlcraft.sources.objects import read_objects

NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

#: All batches share a run: a file's newer output has the name of the older one and replaces it.
RUN = "stream"


def notifications(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of storage notifications written as JSON lines into ``folder``."""
    reader = spark.readStream.schema(NOTIFICATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(folder)


def handle_notifications(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Stage and archive the raw files named by one batch of notifications.

    A re-upload replaces what was staged for its name, even if it holds no
    reviews.  Files that are gone, because an earlier batch archived them, are
    passed over.
    """
    finish_moves(spark, root, RUN)
    files = read_objects(raw_file_events(events), root)
    records = F.from_json("body", T.ArrayType(PLACE_RECORD_SCHEMA))
    none = F.array().cast(PLACE_RECORD_SCHEMA["reviews"].dataType)
    reviews = F.flatten(F.transform(records, lambda r: F.coalesce(r["reviews"], none)))
    rows = files.select("source_file", "file_size", "file_modified", F.posexplode_outer(reviews).alias("at", "review"))
    stage_reviews(rows.select("source_file", "file_size", "file_modified", F.col("at").isNotNull().alias("has_row"),
                              F.col("review.name").alias("author_name"), F.col("review.stars").alias("rating")), root, RUN)


def run_review_stream(spark: SparkSession, root: str, notifications_folder: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every notification available now, then stop; rerun to pick up new ones."""
    query = (notifications(spark, notifications_folder, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, batch_id: handle_notifications(spark, root, df))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def staged_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Current staged review rows with their source file (replaced outputs excluded)."""
    return read_staged(spark, root, RUN)
