"""Approximate rating quartiles checked against a brute-force sort of each group."""

import math
from collections import defaultdict

from etlcraft.plans import places


def test_quartiles_are_within_one_percent_of_rank(spark, tables):
    got = {r.types: r for r in places.category_rating_quantiles_job(spark, tables).collect()}
    records = spark.read.parquet(f"{tables}/place_snapshots.parquet").select("categories", "totalScore").collect()
    groups = defaultdict(list)
    for r in records:
        if r.totalScore is not None:
            groups[None if r.categories is None else ", ".join(r.categories)].append(r.totalScore)
    assert set(got) == set(groups)
    for types, values in groups.items():
        values.sort()
        n = len(values)
        row = got[types]
        assert row.rated == n
        assert row.q25 <= row.q50 <= row.q75
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == q]
            assert positions, f"{q} is not a rating of group {types!r}"
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n + 1e-9, (types, p, q)
