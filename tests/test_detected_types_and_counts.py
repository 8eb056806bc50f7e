"""Column types detected in one pass, and stage counts taken while data is written."""

import datetime as dt

from pyspark.sql import functions as F

from etlcraft.operators.profiling import StageCounts
from etlcraft.sources.files import cast_detected, detect_types, read_csv


def test_types_fit_every_value(spark):
    rows = {"whole": ["1", "-20", "0"], "code": ["007", "12", "13"], "decimal": ["1", "2.50", "-3e2"], "flag": ["true", "FALSE", None],
            "day": ["2026-01-31", None, "2025-12-01"], "no day": ["2026-02-30", "2026-01-01", None], "time": ["2026-01-31 10:00:00", "2026-01-31T10:00:00.5", None],
            "huge": ["99999999999999999999", "1", "2"], "none": [None] * 3, "mixed": ["1", "x", ""], "blank": ["", "", None], "minus": ["-0", "1", "2"]}
    df = spark.createDataFrame(list(zip(*rows.values())), ", ".join(f"`{c}` string" for c in rows)).repartition(3)
    assert detect_types(df) == {"whole": "bigint", "code": "string", "decimal": "double", "flag": "boolean", "day": "date", "no day": "string",
                                "time": "timestamp_ntz", "huge": "double", "none": None, "mixed": "string", "blank": "string", "minus": "double"}
    typed = cast_detected(df, text=["whole"], without_values={"none": "bigint"})
    assert dict(typed.dtypes) | {"whole": "string", "none": "bigint", "day": "date"} == dict(typed.dtypes)
    assert {r.day for r in typed.collect()} == {dt.date(2026, 1, 31), None, dt.date(2025, 12, 1)}
    assert {r.code for r in typed.collect()} == {"007", "12", "13"}


def test_large_csv_files_can_be_split(spark, workdir):
    with open(f"{workdir}/large.csv", "w", encoding="utf-8") as f:
        f.write("﻿id,name\n" + "".join(f'{k},"name {k}"\n' for k in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole, split = (read_csv(spark, f"{workdir}/large.csv", multi_line=m) for m in (True, False))
        assert whole.rdd.getNumPartitions() == 1 and split.rdd.getNumPartitions() > 4
        assert split.columns == ["id", "name"] and split.select("id").distinct().count() == whole.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_stages_are_counted_while_they_are_written(spark, workdir):
    seen = StageCounts(spark)
    raw = seen.count("raw", spark.range(100))
    even = seen.count("even", raw.where("id % 2 = 0"))
    seen.count("large", even, F.col("id") > 90).write.parquet(f"{workdir}/out")
    assert [tuple(r) for r in seen.report().collect()] == [("raw", 100), ("even", 50), ("large", 4)]
