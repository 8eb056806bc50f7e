"""Small inputs with results worked out by hand: HDI releases and rating histories."""

import datetime as dt

import pytest

from etlcraft.plans.indicators import ResponseShapeError, ingest_hdi_responses, release_changes
from etlcraft.plans.places import rating_history
from etlcraft.sinks.versions import VersionedDataset


def test_hdi_bodies_are_numbered_and_compared(spark, workdir):
    # Recorded bodies, made up for the test; the second recording of address b is ignored.
    rows = [(5, "b", '[{"countryIsoCode": "X", "year": "2021", "indicatorCode": "hdi", "value": "0.50"}]'),
            (9, "b", '[{"countryIsoCode": "Q"}]'),
            (2, "a", '[{"countryIsoCode": " x", "country": "Ex", "year": 2020, "indicatorCode": "hdi", "value": ".."}, {"countryIsoCode": "Y", "year": "2020", "indicatorCode": "le", "value": "70"}]'),
            (3, "c", "[]")]
    responses = spark.createDataFrame(rows, "response_id long, request_url string, body string")
    new = ingest_hdi_responses(responses, f"{workdir}/raw")
    assert sorted((r.line_no, r.countryIsoCode, r.value) for r in new.collect()) == [(1, " x", ".."), (2, "Y", "70"), (3, "X", "0.50")]

    old = spark.createDataFrame([(1, "X", "X", "2021", "hdi", "0.5"), (2, "X", "X", "2020", "hdi", "0.4"), (3, "Y", "Y", "2020.0", "le", "71")], new.schema)
    changes = {(r.Country_Code, r.Year): (r.Old_Value, r.New_Value, r.Change) for r in release_changes(old, new).collect()}
    assert changes == {("X", 2020): (0.4, None, "removed"), ("Y", 2020): (71.0, 70.0, "revised")}

    with pytest.raises(ResponseShapeError):
        ingest_hdi_responses(responses.unionAll(spark.createDataFrame([(10, "d", '{"error": 1}')], responses.schema)), f"{workdir}/raw")
    assert VersionedDataset(spark, f"{workdir}/raw", "csv").read().count() == 3


def test_rating_periods(spark):
    day = [dt.date(2026, 1, d) for d in range(1, 6)]
    early, late = dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2)
    rows = [("p", day[0], early, 4.0), ("p", day[1], early, 3.0), ("p", day[1], late, 4.0), ("p", day[2], early, None), ("p", day[3], early, 0.0), ("p", day[4], early, 4.0)]
    records = spark.createDataFrame(rows, "placeId string, run_date date, fetched_at timestamp, totalScore double")
    assert sorted(tuple(r) for r in rating_history(records).collect()) == [("p", day[0], day[3], 4.0), ("p", day[3], day[4], 0.0), ("p", day[4], None, 4.0)]
