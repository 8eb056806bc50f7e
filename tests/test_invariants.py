"""Invariants: results do not depend on partitioning, and plans stay inside the JVM."""

import pytest

from etlcraft.operators.windows import dense_rank_within
from etlcraft.plans import places
from tests.test_queries_match_sql import CASES

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                 "PythonUDF", "AggregateInPandas", "WindowInPandas")


@pytest.mark.parametrize("partitions, slices", [(1, 1), (3, 5), (17, 64)])
def test_ranking_ignores_partitioning_and_slices(spark, tables, partitions, slices):
    rated = places.flatten_places(spark.read.parquet(f"{tables}/place_snapshots.parquet")).where("rating IS NOT NULL")
    base = dense_rank_within(rated, ["run_date", "types"], [("rating", False), ("user_ratings_total", False)], "r")
    other = dense_rank_within(rated.repartition(partitions), ["run_date", "types"],
                              [("rating", False), ("user_ratings_total", False)], "r", slices=slices)
    key = ["place_id", "run_date", "types", "rating", "user_ratings_total", "r"]
    assert sorted(map(tuple, base.select(key).collect()), key=repr) == sorted(map(tuple, other.select(key).collect()), key=repr)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=[c[0].__name__ for c in CASES])
def test_plans_have_no_python_stage(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [s for s in PYTHON_STAGES if s in plan]
