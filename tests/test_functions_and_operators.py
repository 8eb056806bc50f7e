"""Edge cases of the column functions and DataFrame operators on small built rows."""

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from etlcraft.functions.hashing import surrogate_key
from etlcraft.functions.keys import normalize_key, trim_upper_key
from etlcraft.functions.numeric import lenient_double, lenient_whole
from etlcraft.functions.paths import archive_path, is_raw_json_object, object_base_name
from etlcraft.operators.joins import DuplicateKeyError, join_one_to_one
from etlcraft.operators.profiling import null_profile
from etlcraft.operators.projection import cast_strict
from etlcraft.operators.quality import check_not_null, check_predicate, check_relationships, check_unique
from etlcraft.operators.reshape import AmbiguousColumnError, pivot_first
from etlcraft.operators.upsert import upsert_by_key
from etlcraft.operators.windows import dense_rank_within, interpolate_linear
from etlcraft.plans.indicators import UnknownStrategyError, fill_gaps
from etlcraft.plans.places import rank_places


def test_keys_normalise_and_trim(spark):
    df = spark.createDataFrame([(" v nm ",), (" vnm\t",), (None,)], "c string")
    got = df.select(normalize_key("c").alias("n"), trim_upper_key("c").alias("t")).collect()
    assert [tuple(r) for r in got] == [("VNM", "V NM"), ("VNM", "VNM"), (None, None)]


def test_lenient_casts(spark):
    df = spark.createDataFrame([("2020",), ("2020.0",), ("x",), ("2020.5",), ("..",), ("1d",), (None,), ("1e999",)], "y string")
    got = df.select(lenient_whole("y").alias("w"), lenient_double("y").alias("d")).collect()
    assert [r.w for r in got] == [2020, 2020, None, None, None, None, None, None]
    assert [r.d for r in got] == [2020.0, 2020.0, None, 2020.5, None, None, None, None]


def test_surrogate_key_of_one(spark):
    df = spark.createDataFrame([(1,), (None,)], "id bigint")
    assert [r[0] for r in df.select(surrogate_key("id")).collect()] == ["c4ca4238a0b923820dcc509a6f75849b", None]


def test_object_paths(spark):
    names = ["raw/2026/01/02/raw_places.json", "raw/x.json.tmp", "staging/a.csv", "exports/raw/a.json"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select(is_raw_json_object("name").alias("ok"), object_base_name("name").alias("b"), archive_path("name").alias("a")).collect()
    assert [r.ok for r in got] == [True, False, False, False]
    assert got[0].b == "raw_places" and got[0].a == "processed/2026/01/02/raw_places.json"


def test_strict_cast_fails_on_bad_value(spark):
    df = spark.createDataFrame([("1", "2025-01-01"), (None, None)], "id string, d string")
    ok = cast_strict(df, {"id": "bigint", "d": "date"}, {"d": "yyyy-MM-dd"}).collect()
    assert ok[0].id == 1 and ok[1].id is None
    bad = spark.createDataFrame([("x",)], "id string")
    with pytest.raises(Exception):
        cast_strict(bad, {"id": "bigint"}).collect()


def test_dense_rank_ties_and_unrated(spark):
    rows = [("a", 5.0, 9), ("b", 5.0, 1), ("c", 5.0, 1), ("d", 4.8, 50), ("e", None, 0)]
    places = spark.createDataFrame([(n, r, c, "Cafe", "2026-01-01") for n, r, c in rows],
                                   "name string, rating double, user_ratings_total bigint, types string, run_date string")
    got = {r.name: r.rank_in_type for r in rank_places(places).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 3}


def test_dense_rank_matches_window_on_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [(("hot" if rnd.random() < 0.6 else rnd.choice(["x", "y", None])), rnd.randint(0, 20) / 4, rnd.randint(0, 5))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, a double, b bigint")
    ours = dense_rank_within(df, ["g"], [("a", False), ("b", True)], "r", slices=16)
    w = Window.partitionBy("g").orderBy(F.col("a").desc(), F.col("b").asc())
    plain = df.withColumn("r", F.dense_rank().over(w))
    assert sorted(map(tuple, ours.select("g", "a", "b", "r").collect()), key=repr) == \
        sorted(map(tuple, plain.select("g", "a", "b", "r").collect()), key=repr)


def test_interpolation_by_row_position(spark):
    years = [1, 2, 3, 9, 10, 11]
    values = [None, 1.0, None, None, 7.0, None]
    df = spark.createDataFrame([("A", y, v) for y, v in zip(years, values)] + [("B", 1, None)], "k string, y bigint, v double")
    got = interpolate_linear(df, ["k"], [F.col("y")], ["v"]).orderBy("k", "y").collect()
    assert [r.v for r in got] == [1.0, 1.0, 3.0, 5.0, 7.0, 7.0, None]


def test_interpolation_matches_pandas(spark):
    rnd = random.Random(3)
    rows = [(k, y, (None if rnd.random() < 0.4 else rnd.uniform(0, 10))) for k in "abcd" for y in range(20)]
    df = spark.createDataFrame(rows, "k string, y bigint, v double")
    ours = {(r.k, r.y): r.v for r in interpolate_linear(df, ["k"], [F.col("y")], ["v"]).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "y", "v"]).sort_values(["k", "y"])
    pdf["v"] = pdf.groupby("k")["v"].transform(lambda s: s.interpolate(method="linear", limit_direction="both"))
    for k, y, v in pdf.itertuples(index=False):
        if pd.isna(v):
            assert ours[(k, y)] is None
        else:
            assert ours[(k, y)] == pytest.approx(v)


def test_unknown_gap_strategy_is_rejected(spark):
    panel = spark.createDataFrame([("A", "a", 1, 1.0, "1")], "Country_Code string, Country_Name string, Year bigint, m double, __year_text string")
    with pytest.raises(UnknownStrategyError):
        fill_gaps(panel, "mean")


def test_pivot_first_value_in_line_order(spark):
    rows = [(1, "A", "n", "2020", "hdi", None), (2, "A", "n", "2020", "hdi", "2"), (3, "A", "n", "2020", "hdi", "3"),
            (4, "B", None, "2020", "hdi", "9"), (5, "C", "c", "2020", "hdi", None), (6, "D", "d", "2020", "gii", "1")]
    df = spark.createDataFrame(rows, "line_no bigint, code string, name string, year string, ind string, value string")
    got = {r.code: r.hdi for r in pivot_first(df, ["code", "name", "year"], "ind", "value", F.col("line_no"), names=["hdi"]).collect()}
    assert got == {"A": "2", "D": None}


def test_pivot_first_matches_pandas(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice("ab"), rnd.choice([2000, 2001]), rnd.choice(["x", "y", "z"]), (None if rnd.random() < 0.3 else float(i)))
            for i in range(400)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "seq bigint, k string, y bigint, ind string, v double")
    ours = {(r.k, r.y): (r.x, r.y_, r.z) for r in pivot_first(df, ["k", "y"], "ind", "v", F.col("seq"), aliases={"y": "y_"}).collect()}
    pdf = pd.DataFrame(sorted(rows), columns=["seq", "k", "y", "ind", "v"])
    wide = pdf.pivot_table(index=["k", "y"], columns="ind", values="v", aggfunc="first")
    for (k, y), row in wide.iterrows():
        assert ours[(k, y)] == tuple(None if pd.isna(row[c]) else row[c] for c in ["x", "y", "z"])


def test_pivot_rejects_names_differing_only_in_case(spark):
    df = spark.createDataFrame([(1, "A", "gdp", 1.0), (2, "A", "GDP", 2.0)], "seq bigint, k string, ind string, v double")
    with pytest.raises(AmbiguousColumnError):
        pivot_first(df, ["k"], "ind", "v", F.col("seq"))


def test_one_to_one_join(spark):
    left = spark.createDataFrame([("A", None, 1.0), ("B", 2000, 2.0)], "code string, year bigint, h double")
    right = spark.createDataFrame([("A", None, 5.0)], "code string, year bigint, f double")
    assert [tuple(r) for r in join_one_to_one(left, right, ["code", "year"]).collect()] == [("A", None, 1.0, 5.0)]
    repeated = right.unionByName(spark.createDataFrame([("Z", 1, 1.0), ("Z", 1, 2.0)], right.schema))
    with pytest.raises(DuplicateKeyError):
        join_one_to_one(left, repeated, ["code", "year"])


def test_only_the_not_null_check_fails_on_a_null(spark):
    child = spark.createDataFrame([(1, None), (2, "a")], "id bigint, k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert check_unique(child, "k").count() == 0
    assert check_not_null(child, "k").count() == 1
    assert check_relationships(child, "k", parent, "k").count() == 0
    assert check_predicate(child, F.col("k") <= F.lit("")).count() == 0


def test_null_profile_counts(spark):
    df = spark.createDataFrame([(1, None), (None, None)], "a bigint, b string")
    got = {r.column_name: (r.null_count, r.row_count) for r in null_profile(df).collect()}
    assert got == {"a": (1, 2), "b": (2, 2), "total": (3, 2)}


def test_upsert_keeps_id_and_creation_time(spark):
    current = spark.createDataFrame([(1, "2026-01-01", 4.0, 10, 9, "2026-01-01 06:00:00", "2026-01-01 06:00:00")],
                                    "id bigint, d string, avg double, n bigint, r bigint, created_at string, updated_at string")
    current = current.withColumn("created_at", F.col("created_at").cast("timestamp_ntz")).withColumn("updated_at", F.col("updated_at").cast("timestamp_ntz"))
    batch = spark.createDataFrame([("2026-01-01", 4.5, 11, None), ("2026-01-03", 3.0, 2, 2), ("2026-01-02", 3.5, 1, 1)],
                                  "d string, avg double, n bigint, r bigint")
    once = upsert_by_key(current, batch, "d", ["avg", "n", "r"], "2026-04-01 06:00:00")
    rows = {r.d: r for r in once.collect()}
    assert rows["2026-01-01"].id == 1 and rows["2026-01-01"].r is None and str(rows["2026-01-01"].created_at) == "2026-01-01 06:00:00"
    assert str(rows["2026-01-01"].updated_at) == "2026-04-01 06:00:00"
    assert rows["2026-01-02"].id == 2 and rows["2026-01-03"].id == 3
    twice = upsert_by_key(once, batch, "d", ["avg", "n", "r"], "2026-04-01 06:00:00")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_correlation_is_null_without_two_varying_pairs(spark):
    from etlcraft.plans.indicators import correlation
    rows = [(1, 0.5, 10.0), (2, 0.5, 20.0), (2, 0.5, 30.0), (3, 0.1, 1.0), (3, 0.2, 2.0), (3, 0.3, 3.0), (3, None, 9.0)]
    df = spark.createDataFrame(rows, "Year bigint, HDI_Value double, FDI_Net_Inflows double")
    got = {r.Year: (r.pairs, r.pearson) for r in correlation(df, ["Year"]).collect()}
    assert got[1] == (1, None) and got[2] == (2, None)
    assert got[3][0] == 3 and got[3][1] == pytest.approx(1.0)


def test_rank_limit_keeps_top_ranks_only(spark):
    rows = [("a", 5.0, 9), ("b", 5.0, 1), ("c", 4.0, 1), ("d", 3.0, 50)]
    df = spark.createDataFrame([(n, r, c, "Cafe", "2026-01-01") for n, r, c in rows],
                               "name string, rating double, user_ratings_total bigint, types string, run_date string")
    assert sorted(r.name for r in rank_places(df, max_rank=2).collect()) == ["a", "b"]
