"""Vector operators against brute force, on small made-up vectors."""

import numpy as np
import pytest

from etlcraft.llm import top_k, vector_links

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    rows = [(k, (centres[rng.integers(12)] + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).astype(np.float32).tolist(), int(rng.integers(3)), "x") for k in range(300)]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7]
    return rows + [(1000 + k, v, 1, "x") for k, v in enumerate(odd)] + [(1010, rows[0][1], None, "x"), (1011, rows[0][1], rows[0][2], "x")]


def usable(vectors):
    return [(i, np.array(v, dtype=np.float64), label) for i, v, label, _ in vectors if v and None not in v and np.isfinite(v).all()]


@pytest.mark.parametrize("block_rows", [2048, 40])
def test_links_match_brute_force(spark, vectors, block_rows):
    good = [x for x in usable(vectors) if x[1].any() and x[2] is not None]
    near = {i: [j for j, w, m in good if j != i and m == label and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93] for i, v, label in good}
    want = []
    for i, *_ in vectors:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := set(near.get(todo.pop(), ())) - seen)
            seen |= new
        want.append((i, len(near.get(i, ())), min(seen), i == min(seen)))
    got = vector_links.vector_links(spark.createDataFrame(vectors, SCHEMA), block_rows=block_rows).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_rows_that_repeat_an_id_have_links_of_their_own(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.01]), (2, [0.0, 1.0]), (2, None), (2, [0.0, 0.0]), (3, [0.01, 1.0]), (4, [0.5, -1.0]), (4, [0.5, -1.0])]
    got = vector_links.vector_links(spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA)).collect()
    want = [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 2, True), (2, 0, 2, True), (2, 0, 2, True), (3, 1, 2, False), (4, 1, 4, True), (4, 1, 4, True)]
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_top_k_matches_brute_force(spark, vectors, block_rows):
    whole = [(i, np.floor(v * 256).astype(int)) for i, v, _ in usable(vectors)]
    want = []
    for i, v in whole:
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for j, w in whole if j != i)[:5]
            want += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    rows = top_k.quantize(spark.createDataFrame(vectors, SCHEMA))
    got = top_k.top_k(rows, rows.filter("vec_id % 50 = 0"), block_rows=block_rows).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_links.vector_links(none).count() == 0
    assert top_k.top_k(top_k.quantize(none), top_k.quantize(none)).count() == 0
