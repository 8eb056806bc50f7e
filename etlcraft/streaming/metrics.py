"""Keep the daily metrics table current while place files arrive.

The scraped records are read as a stream of files.  A streaming aggregation
keeps, per run date, the running rating sum and counts in Spark's state
store; in update mode each micro-batch emits exactly the dates its files
touched - late files included - with totals over everything seen so far.
Each batch's dates are then upserted into the metrics table.  The
checkpoint holds the state and the processed files, so a restart neither
loses nor double-counts a file, and replaying a batch upserts the same
values again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from etlcraft.functions.numeric import mean_half_even
from etlcraft.plans.metrics import DailyMetricsTable
from etlcraft.plans.places import has_rating_value
from etlcraft.session import materialize

#: Partitions of the running totals at most.  There is one row per date, and each partition has files to write in every micro-batch.
STATE_PARTITIONS = 8


def running_day_totals(records: DataFrame) -> DataFrame:
    """Per run date: rounded mean rating, row count, rows with a rating value and numeric ratings."""
    return records.groupBy(F.col("run_date").alias("metric_date")).agg(
        mean_half_even("totalScore").alias("average_rating"),
        F.count(F.lit(1)).alias("total_places"),
        F.count_if(has_rating_value()).alias("places_with_rating"),
        F.count("totalScore").alias("__numeric"),
    )


def upsert_totals(table: DailyMetricsTable, totals: DataFrame, clock: dt.datetime | str) -> None:
    """Upsert the touched dates that have a numeric rating.

    They are stored and read back in the table's session: a stream's own has
    no adaptive execution, and would deal these few rows to all shuffle
    partitions in each step of the upsert.
    """
    batch = materialize(totals.where(F.col("__numeric") > 0)
                        .select("metric_date", "average_rating", "total_places", "places_with_rating"), "metric-totals", table.spark)
    if not batch.isEmpty():
        table.upsert(batch, clock, batch_is_unique=True)


def run_metrics_stream(spark: SparkSession, landing: str, schema: T.StructType, table: DailyMetricsTable, checkpoint: str,
                       clock: dt.datetime | str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> None:
    """Process every file available now in arrival order, then stop."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    totals = running_day_totals(reader.load(landing))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), STATE_PARTITIONS))
    try:  # a stream keeps the settings that it starts with
        query = (totals.writeStream.outputMode("update")
                 .foreachBatch(lambda df, batch_id: upsert_totals(table, df, clock))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
