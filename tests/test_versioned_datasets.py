"""Datasets and tables replaced in one step, with readers and other writers at work."""

import threading

import pytest
from pyspark.sql import functions as F

from etlcraft.plans.metrics import DailyMetricsTable
from etlcraft.sinks.versions import ConcurrentUpdateError, VersionedDataset, replace_table

FAILS = "raise_error('stop')"


def test_readers_always_find_a_complete_version(spark, workdir):
    """Each version k has k % 7 + 1 rows and a column of its own; a torn read would mix them."""
    def version(k):
        return spark.range(0, k % 7 + 1, 1, 1).select(F.lit(k).alias("version"), F.lit(1).alias(f"only_in_{k}"))

    dataset = VersionedDataset(spark, f"{workdir}/polled")
    dataset.replace(version(0))
    dataset.switch_name("polled")
    faults, seen, stop = [], set(), threading.Event()

    def poll():
        while not stop.is_set():
            for df in (spark.table("polled"), VersionedDataset(spark, f"{workdir}/polled").read()):
                try:
                    rows = df.collect()
                    k = rows[0]["version"]
                    assert df.columns == ["version", f"only_in_{k}"] and len(rows) == k % 7 + 1
                    seen.add(k)
                except Exception as error:
                    faults.append(repr(error))

    reader = threading.Thread(target=poll)
    reader.start()
    for k in range(1, 101):
        dataset.replace(version(k))
        dataset.switch_name("polled")
    stop.set()
    reader.join()
    assert not faults, faults[0]
    assert len(seen) > 20
    assert spark.table("polled").first()["version"] == 100


def test_a_dataset_can_replace_its_own_input(spark, workdir):
    dataset = VersionedDataset(spark, f"{workdir}/t")
    dataset.replace(spark.range(3).withColumn("v", F.lit("old")))
    dataset.replace(dataset.read().withColumn("v", F.lit("new")))
    assert {tuple(r) for r in dataset.read().collect()} == {(0, "new"), (1, "new"), (2, "new")}
    assert {r.v for r in dataset.read(version=1).collect()} == {"old"}


def test_failed_empty_and_invalid_versions_change_nothing(spark, workdir):
    dataset = VersionedDataset(spark, f"{workdir}/t")
    assert not dataset.replace(spark.range(0), skip_empty=True) and not dataset.exists()
    assert dataset.read("id long").count() == 0
    dataset.replace(spark.range(3))
    with pytest.raises(Exception, match="stop"):
        dataset.replace(spark.range(1).selectExpr(FAILS))

    def refuse(rows):
        raise ValueError(f"{rows.count()} rows refused")

    with pytest.raises(ValueError, match="5 rows refused"):
        dataset.replace(spark.range(5), validate=refuse)
    assert not dataset.replace(spark.range(0), skip_empty=True)
    assert dataset.latest() == 1 and dataset.read().count() == 3


def test_an_update_never_undoes_another(spark, workdir):
    one, other = (VersionedDataset(spark, f"{workdir}/t") for _ in range(2))
    one.replace(spark.range(3))
    read = one.latest()
    other.replace(spark.range(9))
    with pytest.raises(ConcurrentUpdateError):
        one.replace(one.read(version=read).union(spark.range(1)), derived_from=read)
    assert one.read().count() == 9
    one.replace(spark.range(4))  # not computed from the stored rows: the later one counts
    assert other.read().count() == 4


def test_a_plain_folder_is_the_first_version(spark, workdir):
    spark.range(2).write.parquet(f"{workdir}/plain")
    dataset = VersionedDataset(spark, f"{workdir}/plain")
    assert dataset.read().count() == 2
    dataset.replace(dataset.read().union(spark.range(1)), derived_from=0)
    assert dataset.read().count() == 3


def test_only_own_and_long_replaced_versions_are_removed(spark, workdir):
    earlier = VersionedDataset(spark, f"{workdir}/t")
    earlier.replace(spark.range(1))
    now = VersionedDataset(spark, f"{workdir}/t", keep_seconds=-1)
    for n in (2, 3, 4):
        now.replace(spark.range(n))
    assert [v for v in range(1, 5) if _readable(now, v)] == [1, 4]


def _readable(dataset, version):
    try:
        return dataset.read(version=version).count() == version
    except Exception:
        return False


def test_csv_versions_keep_text(spark, workdir):
    dataset = VersionedDataset(spark, f"{workdir}/t", "csv")
    dataset.replace(spark.createDataFrame([("007", None), ('a "b", c', "")], "a string, b string"), bom=True)
    assert {tuple(r) for r in dataset.read("a string, b string").collect()} == {("007", None), ('a "b", c', "")}


def test_a_table_changes_columns_and_survives_a_failed_replacement(spark, workdir):
    replace_table(spark.range(3), "kept_table", f"{workdir}/kept")
    replace_table(spark.range(2).select(F.col("id").alias("k"), F.lit("x").alias("v")), "kept_table", f"{workdir}/kept")
    with pytest.raises(Exception, match="stop"):
        replace_table(spark.range(1).selectExpr(FAILS), "kept_table", f"{workdir}/kept")
    assert {tuple(r) for r in spark.table("kept_table").collect()} == {(0, "x"), (1, "x")}


def test_metrics_written_but_not_logged_leave_the_history(spark, workdir):
    table = DailyMetricsTable(spark, f"{workdir}/metrics")
    table.create_if_absent(spark.sql("""SELECT 41L id, DATE'2026-01-01' metric_date, 3.25D average_rating, 4L total_places, 2L places_with_rating,
                                        TIMESTAMP_NTZ'2026-01-02' created_at, TIMESTAMP_NTZ'2026-01-02' updated_at"""))
    spark.range(1).write.parquet(f"{workdir}/metrics/_data/00000002-stopped")
    again = DailyMetricsTable(spark, f"{workdir}/metrics")
    again.create_if_absent()
    assert [r.id for r in again.read().collect()] == [41]
