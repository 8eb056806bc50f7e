"""Directory merges, quarantines and retention, on a few rows made up for the tests."""

import datetime as dt

from etlcraft.plans import places, sales
from etlcraft.sinks.versions import VersionedDataset

RECORD = "placeId string, run_date date, fetched_at timestamp, title string, totalScore double, score_raw string, address string, categories array<string>"


def record(place, day, title, score=4.0, address="street", raw=None):
    return place, dt.date(2026, 1, day), dt.datetime(2026, 1, day), title, score, raw or str(score), address, ["Café"]


def test_an_export_without_addresses_keeps_the_stored_ones(spark, workdir):
    stored = VersionedDataset(spark, f"{workdir}/directory")
    stored.replace(places.current_places(spark.createDataFrame([record("a", 1, "A"), record("b", 1, "B"), record("b", 2, "B2")], RECORD)))
    export = spark.createDataFrame([record("b", 3, None, None, raw="null"), record("c", 3, "C")], RECORD).drop("address")
    want = {("a", "A", 4.0, "street"), ("b", None, None, "street"), ("c", "C", 4.0, None)}
    for _ in range(2):  # merging again changes nothing
        merged = places.merge_places(stored, export)
        assert {(r.place_id, r.name, r.rating, r.address) for r in merged.collect()} == want


def test_bad_records_are_named_and_good_ones_stay_once(spark):
    bad, good = record("x", 1, "text", None, raw='"4.5"'), record("y", 1, "fine")
    rows = [bad] * 3 + [good] * 2 + [record("z", 1, "high", 5.5), record("n", 1, "nan", float("nan")), record("m", 1, "missing", None, raw="null")]
    judged = places.judge_records(spark.createDataFrame(rows, RECORD)).collect()
    assert sorted((r.title, r.reasons or "") for r in judged) == [
        ("fine", ""), ("fine", "repeated"), ("high", "out_of_range"), ("missing", ""), ("nan", "out_of_range"),
        ("text", "not_numeric"), ("text", "not_numeric,repeated"), ("text", "not_numeric,repeated")]


def test_published_facts_pass_their_tests(spark, tables, workdir):
    judged = sales.sales_facts_publish(spark, tables, output=workdir)
    published, aside = (VersionedDataset(spark, f"{workdir}/{name}").read() for name in ("fact_sales", "quarantine"))
    assert published.count() + aside.count() == judged.count() and aside.count() > 0
    failures = sales.sales_tests(sales.dim_customers(spark, tables), published).where("test_name NOT LIKE 'dim%' AND NOT passed")
    assert failures.count() == 0


def test_retention_counts_returning_customers(spark):
    rows = [("a", dt.date(2026, 1, 5), 10), ("a", dt.date(2026, 1, 9), 10), ("a", dt.date(2026, 3, 1), 5), ("b", dt.date(2026, 1, 31), 1),
            ("c", dt.date(2026, 3, 2), 7), ("c", dt.date(2026, 1, 1), 0), (None, dt.date(2025, 1, 1), 9)]
    fact = spark.createDataFrame(rows, "customer_sk string, order_date date, total_amount long")
    got = sorted(tuple(r) for r in sales.customer_retention(fact).collect())
    january, march = dt.date(2026, 1, 1), dt.date(2026, 3, 1)
    assert got == [(january, 0, 2, 2, 1.0), (january, 1, 2, 0, 0.0), (january, 2, 2, 1, 0.5), (march, 0, 1, 1, 1.0)]
    assert sales.customer_retention(fact.limit(0)).count() == 0
