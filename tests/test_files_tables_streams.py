"""Sources, sinks, the metrics table and the streaming jobs, on small files written by the tests."""

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from etlcraft.plans import reviews
from etlcraft.plans.metrics import DailyMetricsTable, metrics_by_date, read_day_file
from etlcraft.plans.places import flatten_places, rating_coverage_by_date, read_place_files
from etlcraft.sinks import fs
from etlcraft.sinks.files import BOM, write_csv
from etlcraft.sources.files import read_csv
from etlcraft.streaming.metrics import run_metrics_stream
from etlcraft.streaming.reviews import run_review_stream, staged_reviews


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_round_trip_keeps_text_and_nulls(spark, workdir):
    rows = [(' a, "b" ', "Hà Nội", None, 1.2345678901e10), ("", "  padded  ", "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double")
    write_csv(df, f"{workdir}/out", bom=True)
    parts = [p for p in os.listdir(f"{workdir}/out") if p.endswith(".csv")]
    assert all(open(f"{workdir}/out/{p}", encoding="utf-8").read().startswith(BOM + "a,") for p in parts)
    back = read_csv(spark, f"{workdir}/out", schema="a string, b string, c string, d double")
    assert back.columns == ["a", "b", "c", "d"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_day_file_reading_is_lenient(spark, workdir):
    _write(f"{workdir}/day/ok.json", json.dumps([
        {"placeId": "p1", "totalScore": 0}, {"placeId": "p2", "totalScore": 4}, {"placeId": "p3", "totalScore": "4.5"},
        {"placeId": "p4", "totalScore": None}, {"placeId": "p5", "totalScore": True}]))
    records = read_day_file(spark, f"{workdir}/day/ok.json", "2026-01-01")
    assert records.count() == 5
    cov = rating_coverage_by_date(records).first()
    assert (cov.total_places, cov.non_null, cov.numeric, cov.truthy, cov.mean_rating) == (5, 4, 2, 3, 2.0)
    _write(f"{workdir}/day/bad.json", '[{"placeId": "p1", "totalScore": 4.5}, {"placeId": ')
    assert read_day_file(spark, f"{workdir}/day/bad.json", "2026-01-01").count() == 0
    assert read_day_file(spark, f"{workdir}/day/missing.json", "2026-01-01").count() == 0


def test_average_rating_rounds_to_two_places(spark):
    df = spark.createDataFrame([(3.9,), (4.65,), (None,)], "totalScore double").withColumns(
        {"run_date": F.lit("2026-01-01").cast("date"), "score_raw": F.col("totalScore").cast("string")})
    assert metrics_by_date(df).first().average_rating == 4.28  # halfway: the even neighbour


def test_metrics_table_rerun_and_no_rating(spark, workdir):
    table = DailyMetricsTable(spark, f"{workdir}/metrics")
    table.create_if_absent()
    first = spark.createDataFrame([("2026-01-01", 4.2, 10, 9)], "metric_date string, average_rating double, total_places bigint, places_with_rating bigint")
    first = first.withColumn("metric_date", F.col("metric_date").cast("date"))
    table.upsert(first, "2026-01-01 06:00:00")
    table.upsert(first.withColumn("places_with_rating", F.lit(None).cast("bigint")), "2026-01-02 06:00:00")
    rows = table.read().collect()
    assert len(rows) == 1 and rows[0].id == 1 and rows[0].places_with_rating is None
    assert str(rows[0].created_at) == "2026-01-01 06:00:00" and str(rows[0].updated_at) == "2026-01-02 06:00:00"
    unrated = spark.createDataFrame([("2026-01-05", None)], "run_date string, totalScore double").withColumns(
        {"run_date": F.col("run_date").cast("date"), "score_raw": F.lit("null")})
    assert metrics_by_date(unrated).isEmpty()


def test_place_files_with_odd_shapes(spark, workdir):
    # Reviewer names below are made up for the test.
    _write(f"{workdir}/raw/a.json", json.dumps([
        {"placeId": "p1", "location": "somewhere", "categories": ["a", "b"]},
        {"placeId": "p2", "categories": [], "reviews": None},
        {"placeId": "p3", "location": {"lat": 1.5}, "reviews": []},
        {"placeId": "p4", "reviews": [{"stars": 1}]}]))
    records = read_place_files(spark, f"{workdir}/raw/a.json")
    flat = {r.place_id: r for r in flatten_places(records).collect()}
    assert len(flat) == 4 and flat["p1"].latitude is None and flat["p3"].latitude == 1.5 and flat["p3"].longitude is None
    assert flat["p1"].types == "a, b" and flat["p2"].types == "" and flat["p4"].types is None
    assert flat["p4"].user_ratings_total == 0
    rows = reviews.flatten_reviews(records.withColumn("source_file", F.lit("a"))).collect()
    assert [(r.author_name, r.rating) for r in rows] == [(None, 1)]


def _bucket(workdir):
    # Place records and reviewer names are made up for the test.
    root = f"{workdir}/bucket"
    _write(f"{root}/raw/2026/01/01/places_1.json", json.dumps([
        {"placeId": "p1", "reviews": [{"name": "reviewer-a", "stars": 5}, {"name": "reviewer-a", "stars": 5}]},
        {"placeId": "p2", "reviews": [{"name": None, "stars": None}]}]))
    _write(f"{root}/raw/2026/01/02/places_2.json", json.dumps([{"placeId": "p3", "reviews": []}]))
    _write(f"{root}/exports/raw/places_3.json", json.dumps([{"placeId": "p9", "reviews": [{"name": "x", "stars": 1}]}]))
    _write(f"{root}/raw/places_4.json.tmp", "[")
    return root


def test_drain_stages_archives_and_never_duplicates(spark, workdir):
    root = _bucket(workdir)
    rows = reviews.drain_raw(spark, root, "run1")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(
        [("raw/2026/01/01/places_1.json", "reviewer-a", 5)] * 2 + [("raw/2026/01/01/places_1.json", None, None)], key=repr)
    assert [n[:22] for n in os.listdir(f"{root}/staging") if n.endswith("_run1.csv")] == ["transformed_places_1_" + hashlib.md5(b"raw/2026/01/01/places_1.json").hexdigest()[:1]]
    assert os.path.exists(f"{root}/processed/2026/01/01/places_1.json")
    assert not os.path.exists(f"{root}/raw/2026/01/01/places_1.json")
    assert os.path.exists(f"{root}/raw/2026/01/02/places_2.json")
    assert os.path.exists(f"{root}/exports/raw/places_3.json")
    again = reviews.drain_raw(spark, root, "run1")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    loaded = reviews.load_staged_reviews(spark, f"{root}/staging/transformed_*.csv", f"{workdir}/wh", "staged_reviews_test")
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted([("reviewer-a", 5), ("reviewer-a", 5), (None, None)], key=repr)


def test_review_stream_survives_a_restart(spark, workdir):
    root = _bucket(workdir)
    notes = f"{workdir}/notes"
    events = [{"event_id": i, "bucket": "b", "name": n, "generation": i, "size_bytes": 1, "event_time": f"2026-01-0{i} 00:00:00"}
              for i, n in enumerate(["raw/2026/01/01/places_1.json", "staging/transformed_x.csv", "raw/2026/01/02/places_2.json"], 1)]
    _write(f"{notes}/1.json", "\n".join(json.dumps(e) for e in events[:2]))
    run_review_stream(spark, root, notes, f"{workdir}/ckpt")
    first = sorted(map(tuple, staged_reviews(spark, root).collect()), key=repr)
    _write(f"{notes}/2.json", json.dumps(events[2]) + "\n" + json.dumps({**events[0], "event_id": 9, "generation": 9}))
    run_review_stream(spark, root, notes, f"{workdir}/ckpt")
    run_review_stream(spark, root, notes, f"{workdir}/ckpt")
    assert sorted(map(tuple, staged_reviews(spark, root).collect()), key=repr) == first
    assert len(first) == 3
    assert os.path.exists(f"{root}/raw/2026/01/02/places_2.json")


def test_metrics_stream_recomputes_dates_touched_by_late_files(spark, workdir):
    schema = "run_date date, totalScore double, score_raw string"
    land = f"{workdir}/landing"
    table = DailyMetricsTable(spark, f"{workdir}/metrics")
    table.create_if_absent()
    day = spark.createDataFrame([("2026-01-01", 4.0, "4"), ("2026-01-02", 2.0, "2")], "run_date string, totalScore double, score_raw string")
    day.withColumn("run_date", F.col("run_date").cast("date")).coalesce(1).write.parquet(f"{land}/a")
    run_metrics_stream(spark, f"{land}/*", spark.createDataFrame([], schema).schema, table, f"{workdir}/ckpt", "2026-04-01 06:00:00")
    late = spark.createDataFrame([("2026-01-01", 5.0, "5")], "run_date string, totalScore double, score_raw string")
    late.withColumn("run_date", F.col("run_date").cast("date")).coalesce(1).write.parquet(f"{land}/b")
    run_metrics_stream(spark, f"{land}/*", spark.createDataFrame([], schema).schema, table, f"{workdir}/ckpt", "2026-04-01 06:00:00")
    run_metrics_stream(spark, f"{land}/*", spark.createDataFrame([], schema).schema, table, f"{workdir}/ckpt", "2026-04-01 06:00:00")
    got = {str(r.metric_date): (r.id, r.average_rating, r.total_places) for r in table.read().collect()}
    assert got == {"2026-01-01": (1, 4.5, 2), "2026-01-02": (2, 2.0, 1)}


def test_fs_rename_refuses_to_lose_a_target(spark, workdir):
    _write(f"{workdir}/a/x.txt", "1")
    fs.rename(spark, f"{workdir}/a", f"{workdir}/b/a")
    assert fs.exists(spark, f"{workdir}/b/a/x.txt") and not fs.exists(spark, f"{workdir}/a")


def test_seed_tables_load_typed_and_named(spark, workdir):
    from etlcraft.plans.sales import SEED_SCHEMAS, customer_dimension
    from etlcraft.sources.files import load_seed_tables
    # Seed rows are made up for the test.
    _write(f"{workdir}/seeds/customers.csv", 'customer_id,customer_name,city\n1," Ann, B ",Hà Nội\n2,,\n')
    tables = load_seed_tables(spark, {"raw_customers": (f"{workdir}/seeds/customers.csv", SEED_SCHEMAS["raw_customers"])})
    assert [tuple(r) for r in spark.table("raw_customers").orderBy("customer_id").collect()] == [(1, " Ann, B ", "Hà Nội"), (2, None, None)]
    assert customer_dimension(tables["raw_customers"]).where("customer_id = 1").first().customer_sk == "c4ca4238a0b923820dcc509a6f75849b"


def test_metrics_stream_restart_after_a_failed_batch(spark, workdir, monkeypatch):
    import etlcraft.streaming.metrics as streaming_metrics

    schema = spark.createDataFrame([], "run_date date, totalScore double, score_raw string").schema
    land = f"{workdir}/landing"
    for i, (day, score) in enumerate([("2026-01-01", 4.0), ("2026-01-01", 2.0), ("2026-01-02", 3.0)]):
        spark.createDataFrame([(day, score, str(score))], "run_date string, totalScore double, score_raw string") \
            .withColumn("run_date", F.col("run_date").cast("date")).coalesce(1).write.parquet(f"{land}/f{i}")
    table = DailyMetricsTable(spark, f"{workdir}/metrics")
    table.create_if_absent()
    real = streaming_metrics.upsert_totals
    calls = {"n": 0}

    def fail_second(t, df, clock):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated crash in the second micro-batch")
        real(t, df, clock)

    monkeypatch.setattr(streaming_metrics, "upsert_totals", fail_second)
    with pytest.raises(Exception):
        run_metrics_stream(spark, f"{land}/*", schema, table, f"{workdir}/ckpt", "2026-04-01 06:00:00", max_files_per_trigger=1)
    monkeypatch.setattr(streaming_metrics, "upsert_totals", real)
    run_metrics_stream(spark, f"{land}/*", schema, table, f"{workdir}/ckpt", "2026-04-01 06:00:00", max_files_per_trigger=1)
    got = {str(r.metric_date): (r.average_rating, r.total_places) for r in table.read().collect()}
    assert got == {"2026-01-01": (3.0, 2), "2026-01-02": (3.0, 1)}


def test_metrics_stream_handles_its_few_rows_in_few_tasks(spark, workdir, monkeypatch):
    rows = spark.createDataFrame([("2026-01-01", 4.0, "4.0")], "run_date string, totalScore double, score_raw string")
    rows = rows.withColumn("run_date", F.col("run_date").cast("date"))
    rows.write.parquet(f"{workdir}/landing")
    table = DailyMetricsTable(spark, f"{workdir}/metrics")
    table.create_if_absent()
    adaptive, upsert = [], DailyMetricsTable.upsert

    def watched(self, batch, *args, **kwargs):
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return upsert(self, batch, *args, **kwargs)

    monkeypatch.setattr(DailyMetricsTable, "upsert", watched)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        run_metrics_stream(spark, f"{workdir}/landing", rows.schema, table, f"{workdir}/ckpt", "2026-04-01 06:00:00")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len([n for n in os.listdir(f"{workdir}/ckpt/state/0") if n.isdigit()]) <= 8
    assert adaptive == ["true"]
    assert [(r.average_rating, r.total_places) for r in table.read().collect()] == [(4.0, 1)]


def test_plain_file_names_are_not_decoded_for_every_row(spark, workdir):
    from etlcraft.sources.files import source_file_path
    for name in ("plain.txt", "a+b é%.txt"):
        _write(f"{workdir}/names/{name}", "1\n")
    found = spark.read.text(f"{workdir}/names").select(source_file_path().alias("path"))
    assert sorted(r.path.rsplit("/", 1)[-1] for r in found.collect()) == ["a+b é%.txt", "plain.txt"]
    assert "CASE WHEN Contains(" in found._jdf.queryExecution().optimizedPlan().toString()


def test_raw_place_files_as_json_lines(spark, workdir):
    root = f"{workdir}/bucket"
    # Place records are made up for the test.
    _write(f"{root}/raw/a.json", '{"placeId": "p1", "reviews": [{"name": "n1", "stars": 4}]}\n{"placeId": "p2"}\n')
    records = reviews.read_raw_place_files(spark, root, array_files=False)
    assert sorted((r.placeId, r.source_file) for r in records.collect()) == [("p1", "raw/a.json"), ("p2", "raw/a.json")]


def test_reband_in_place_replaces_the_dataset_it_reads(spark, workdir):
    from etlcraft.plans.indicators import reband_in_place
    location = f"{workdir}/curated"
    spark.createDataFrame([("A", 0.49, "x"), ("B", 0.7, "x"), (None, None, "x")], "Country_Code string, HDI_Value double, HDI_Level string") \
        .write.parquet(location)
    out = reband_in_place(spark, location, [("High", 0.85), ("Low", 0.5), ("Medium", None)])
    assert sorted((r.Country_Code or "", r.HDI_Level) for r in out.collect()) == [("", "Unknown"), ("A", "Low"), ("B", "High")]
    assert out.columns == ["Country_Code", "HDI_Value", "HDI_Level"]


def test_drain_keeps_object_names_with_spaces_and_plus(spark, workdir):
    root = f"{workdir}/bucket"
    # A place record and reviewer name made up for the test.
    _write(f"{root}/raw/2026/01/01/places a+b é.json", json.dumps([{"placeId": "p1", "reviews": [{"name": "reviewer-z", "stars": 3}]}]))
    rows = reviews.drain_raw(spark, root, "run1")
    assert [tuple(r) for r in rows.collect()] == [("raw/2026/01/01/places a+b é.json", "reviewer-z", 3)]
    assert os.path.exists(f"{root}/processed/2026/01/01/places a+b é.json")


def test_daily_job_from_a_day_file(spark, workdir):
    from etlcraft.plans.metrics import daily_metrics_from_file
    table = f"{workdir}/metrics"
    _write(f"{workdir}/day.json", json.dumps([{"placeId": "p1", "totalScore": 2.1}, {"placeId": "p2", "totalScore": 3.6},
                                              {"placeId": "p3", "totalScore": 4.9}, {"placeId": "p4"}]))
    row = daily_metrics_from_file(spark, f"{workdir}/day.json", table, "2026-01-03", "2026-04-01 06:00:00").first()
    assert (row.id, row.average_rating, row.total_places, row.places_with_rating) == (1, 3.53, 4, 3)
    _write(f"{workdir}/truncated.json", '[{"placeId": "p1", "totalScore": 4.5}')
    assert daily_metrics_from_file(spark, f"{workdir}/truncated.json", table, "2026-01-04").count() == 0
    assert daily_metrics_from_file(spark, f"{workdir}/absent.json", table, "2026-01-05").count() == 0
    assert DailyMetricsTable(spark, table).read().count() == 1


def test_reruns_change_nothing(spark, data_dir, workdir):
    from etlcraft.plans import indicators, metrics
    tables = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, indicators.indicators_refresh(spark, tables, lake=f"{workdir}/lake").collect()), key=repr)
    again = sorted(map(tuple, indicators.indicators_refresh(spark, tables, lake=f"{workdir}/lake").collect()), key=repr)
    assert first == again and len(first) > 0
    once = sorted(map(tuple, metrics.daily_metrics(spark, tables, location=f"{workdir}/metrics").collect()), key=repr)
    twice = sorted(map(tuple, metrics.daily_metrics(spark, tables, location=f"{workdir}/metrics").collect()), key=repr)
    assert once == twice
    assert sorted(map(tuple, metrics.daily_metrics_backfill(spark, tables, location=f"{workdir}/metrics").collect()), key=repr) == \
        sorted(map(tuple, metrics.daily_metrics_backfill(spark, tables, location=f"{workdir}/metrics").collect()), key=repr)


def test_a_wildcard_lists_its_folder_once(spark, workdir, capsys):
    for i in range(3):
        with open(f"{workdir}/part_{i}.csv", "w") as out:
            out.write(f"a\n{i}\n")
    with open(f"{workdir}/other.csv", "w") as out:
        out.write("a\n9\n")
    rows = read_csv(spark, f"{workdir}/part_*.csv")
    rows.explain()
    assert "InMemoryFileIndex(1 paths)" in capsys.readouterr().out
    assert sorted(r[0] for r in rows.collect()) == ["0", "1", "2"]
