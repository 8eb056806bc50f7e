"""Session helpers: a builder with sensible defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "etlcraft", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with adaptive execution on and a UTC session clock.

    Adaptive execution lets Spark coalesce small shuffle partitions, split
    skewed join partitions and turn a join into a broadcast join once the real
    size of one side is known.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Intermediate tables, checkpoints and lake zones that a job creates without
    being given a location live below it, so every executor can reach them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work files")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_location(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/etlcraft/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str, session: SparkSession | None = None):
    """Write ``df`` once as Parquet below the shared folder and return it read back, in ``session`` or its own.

    This cuts the lineage of a small intermediate result that later steps
    read several times: it is computed by one job instead of once per use,
    survives the loss of executors, and gives the optimizer its real size.
    """
    location = new_work_location(df.sparkSession, label)
    df.write.parquet(location)
    return (session or df.sparkSession).read.parquet(location)
