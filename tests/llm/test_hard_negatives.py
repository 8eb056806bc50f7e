"""Hard negatives against brute force, on small made-up vectors."""

import numpy as np
import pytest

from etlcraft.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(vectors, positives=5, negatives=10):
    rows = {(i, label, tuple(np.floor(np.array(v, dtype=np.float64) * 256).astype(int).tolist())) for i, v, label, _ in vectors
            if i is not None and label is not None and v is not None and None not in v and np.isfinite(np.array(v)).all()}
    out = []
    for i, label, anchor in rows:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, w)), j, other) for j, other, w in rows if j != i)
        for minus, positive, _ in [x for x in scored if x[2] == label][:positives]:
            inside = [(-m, j) for m, j, other in scored if other != label and 30 * -minus <= 100 * -m <= 90 * -minus][:negatives]
            out += [(i, positive, rank + 1, j, -minus, score) for rank, (score, j) in enumerate(inside)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(10, 6)) * 0.3
    rows = [(k, (centres[rng.integers(10)] + rng.normal(size=6) * rng.choice([0, 0.02, 0.2])).tolist(), int(rng.integers(3)), "x") for k in range(400)]
    odd = [None, [0.0] * 6, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [None] + [1.0] * 5, [], [0.4]]
    return (rows + [(1000 + 10 * k, v, 1, "x") for k, v in enumerate(odd)] + [(1100, rows[0][1], None, "x"), (None, rows[0][1], 1, "x")]
            + rows[:20] + [(20, rows[30][1], 0, "x"), (20, rows[31][1], 2, "x")])  # repeated rows, and an id with three vectors


@pytest.mark.parametrize("block_rows", [4096, 60])
def test_matches_brute_force(spark, vectors, block_rows):
    got = hard_negatives(spark.createDataFrame(vectors, SCHEMA), "vec_id % 10 = 0", block_rows=block_rows).collect()
    want = brute_force([(i, v if v is None or len(v) == 6 else v + [0.0] * (6 - len(v)), label, x) for i, v, label, x in vectors])
    assert len(want) > 1000
    assert sorted(map(tuple, got)) == want


def test_stops_before_the_lists_end():
    from etlcraft.llm.hard_negatives import SortedLists

    weights = np.zeros((5000, 2), dtype=np.int64)
    weights[:, 0] = np.arange(5000)
    reads = []

    class Counting(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.ndim == 1:
                reads.append(len(at))
            return super().__getitem__(at)

    lists = SortedLists(np.arange(5000), weights.view(Counting))
    rows, scores = lists.best(lists.among(np.ones(5000, dtype=bool)), -1, np.array([2, 0]), np.array([0]), np.array([1 << 40]), 3)[0]
    assert rows.tolist() == [4999, 4998, 4997]
    assert sum(reads) < 100


def test_empty_and_without_anchors(spark, vectors):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), "true").count() == 0
    assert hard_negatives(spark.createDataFrame(vectors, SCHEMA), "vec_id = -5").count() == 0
