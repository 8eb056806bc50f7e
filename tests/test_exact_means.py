"""Rounded means against exact fractions, whatever the order of the rows."""

import random
from decimal import ROUND_HALF_EVEN, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from etlcraft.functions.numeric import mean_half_even


def rounded(values):
    hundredths = sum(map(lambda v: Fraction(str(v)), values)) * 100 / len(values)
    whole, rest = divmod(hundredths.numerator, hundredths.denominator)
    up = 2 * rest > hundredths.denominator or (2 * rest == hundredths.denominator and whole % 2)
    return float(Decimal(whole + up) / 100)


def test_means_match_fractions(spark):
    rng = random.Random(11)
    groups = {"tie down": [4.2, 4.33], "tie up": [4.2, 4.35], "negative tie": [-1.0, -1.01], "one": [0.005], "zeros": [0.0, 0.0],
              "just above": [4.265, 4.265000000000001], "thirds": [1.0, 2.0, 2.0]}
    groups |= {f"g{k}": [rng.randrange(0, 51) / 10 for _ in range(rng.choice([8, 40, 200]))] for k in range(60)}
    rows = [(name, v) for name, values in groups.items() for v in values]
    want = {name: rounded(values) for name, values in groups.items()}
    assert Decimal(str(want["tie down"])).quantize(Decimal("0.01"), ROUND_HALF_EVEN) == Decimal("4.26")
    for parts in (1, 3, 8):
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "name string, v double").repartition(parts)
        assert {r.name: r.m for r in df.groupBy("name").agg(mean_half_even("v").alias("m")).collect()} == want


def test_numbers_without_a_decimal_form(spark):
    rows = [("none", None), ("nan", float("nan")), ("nan", 1.0), ("infinite", float("inf")), ("large", 3e12), ("large", 1e12), ("some", None), ("some", 2.5)]
    got = {r.name: r.m for r in spark.createDataFrame(rows, "name string, v double").groupBy("name").agg(F.round(mean_half_even("v"), 2).alias("m")).collect()}
    assert got["none"] is None and got["nan"] != got["nan"]
    assert (got["infinite"], got["large"], got["some"]) == (float("inf"), 2e12, 2.5)
