"""Fetching paged API responses on executors, with recorded bodies instead of a network."""

import json

import pytest
from pyspark.sql import functions as F

from etlcraft.plans.indicators import MissingPageError, allowlist, fetch_responses, ingest_responses, parse_hdi_response, parse_indicator_responses
from etlcraft.sinks.versions import VersionedDataset
from etlcraft.sources.api import fetch_pages, page_count, with_page

# Recorded page bodies, made up for the test: two pages for one request.
PAGES = {
    1: [{"page": 1, "pages": 2, "per_page": 1, "total": 2},
        [{"countryiso3code": "ABCD", "country": {"id": "AB", "value": "Area A"}, "date": "2020",
          "indicator": {"id": "NY.GDP.PCAP.CD", "value": "x"}, "value": 10.5}]],
    2: [{"page": 2, "pages": 2, "per_page": 1, "total": 2},
        [{"countryiso3code": "WXYZ", "country": {"id": "WX", "value": "Area W"}, "date": "2021",
          "indicator": {"id": "NY.GDP.PCAP.CD", "value": "x"}, "value": 7.25}]],
}


def recorded_transport():
    """A transport serving the recorded pages; built in a function so it is shipped to workers by value."""
    pages = {k: json.dumps(v) for k, v in PAGES.items()}

    def get(url, timeout):
        if "fail" in url:
            raise RuntimeError("HTTP 500")
        return pages[int(url.rsplit("page=", 1)[1])]

    return get


def test_page_helpers():
    assert with_page("https://h/x?format=json&page=1", 3).endswith("format=json&page=3")
    assert page_count(json.dumps(PAGES[1])) == 2
    assert page_count('[{"message": []}]') == 1


def test_fetch_follows_the_page_count(spark):
    requests = spark.createDataFrame([("https://h/v2/country/ABCD;WXYZ/indicator/NY.GDP.PCAP.CD?format=json&page=1",)], "request_url string")
    pages = fetch_pages(requests, transport=recorded_transport(), tasks=2)
    got = sorted((r.page, r.page_url.endswith(f"page={r.page}")) for r in pages.collect())
    assert got == [(1, True), (2, True)]
    parsed = parse_indicator_responses(pages.withColumns({"response_id": F.col("page"), "request_url": F.col("page_url")}).withColumn("indicator_code", F.lit("NY.GDP.PCAP.CD")))
    assert sorted((r.Country_Code, r.Indicator_Name, r.Value) for r in parsed.collect()) == [("ABCD", "GDP_Per_Capita", 10.5), ("WXYZ", "GDP_Per_Capita", 7.25)]


def test_fetched_bodies_are_stored_then_parsed_and_a_missing_page_fails(spark, workdir):
    requests = spark.createDataFrame([("https://h/v2/country/ABCD;WXYZ/indicator/NY.GDP.PCAP.CD?format=json&page=1", "NY.GDP.PCAP.CD")], "request_url string, indicator_code string")
    areas = allowlist(spark.createDataFrame([("ABCD",), ("wx yz",)], "countryIsoCode string"))
    stored = fetch_responses(requests, f"{workdir}/responses", recorded_transport())
    long = ingest_responses(stored, areas, f"{workdir}/raw")
    assert sorted((r.Country_Code, r.Value) for r in long.collect()) == [("ABCD", 10.5), ("WXYZ", 7.25)]
    with pytest.raises(MissingPageError, match="1 of 2 pages"):
        ingest_responses(stored.where("request_url like '%page=1'"), areas, f"{workdir}/raw")
    assert VersionedDataset(spark, f"{workdir}/raw").read().count() == 2


def test_fetch_fails_the_job_on_an_http_error(spark):
    requests = spark.createDataFrame([("https://h/fail?page=1",)], "request_url string")
    with pytest.raises(Exception):
        fetch_pages(requests, transport=recorded_transport()).collect()


def test_hdi_bare_array_bodies(spark):
    # Recorded HDI bodies, made up for the test.
    bodies = [(2, json.dumps([{"countryIsoCode": "ABCD", "country": "Area A", "year": 2020, "indicatorCode": "hdi", "value": 0.5}])),
              (1, json.dumps([{"countryIsoCode": "ABCD", "country": "Area A", "year": "2020", "indicatorCode": "hdi", "value": ".."}])),
              (3, '{"error": "x"}')]
    df = spark.createDataFrame(bodies, "response_id bigint, body string")
    got = sorted(tuple(r) for r in parse_hdi_response(df).collect())
    assert got == [(1, "ABCD", "Area A", "2020", "hdi", ".."), (2, "ABCD", "Area A", "2020", "hdi", "0.5")]


def test_each_request_is_a_partition_and_pages_keep_their_order(spark, workdir):
    urls = [f"https://h/v2/country/{area}/indicator/X?page=1" for area in ("ABCD", "WXYZ", "MNOP", "QRST", "EFGH")]
    requests = spark.createDataFrame([(u, "X") for u in [*urls, urls[0]]], "request_url string, indicator_code string")
    assert sorted(p for p, in fetch_pages(requests, transport=recorded_transport()).select(F.spark_partition_id()).collect()) == sorted([0, 1, 2, 3, 4] * 2)
    stored = fetch_responses(requests, f"{workdir}/responses", recorded_transport()).orderBy("response_id").collect()
    assert [(r.request_url, r.page) for r in stored] == [(with_page(u, p), p) for u in sorted(urls) for p in (1, 2)]


def test_addresses_of_pages():
    assert with_page("https://h/x?per_page=500", 1) == "https://h/x?per_page=500"
    assert with_page("https://h/x?per_page=500", 2) == "https://h/x?per_page=500&page=2"
    assert with_page("https://h/a;b?page=1&per_page=5", 12) == "https://h/a;b?page=12&per_page=5"
