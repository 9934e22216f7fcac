"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from rubblemap.llm import neighbours, twins

ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [1.0] * 15 + [None], 1), (9005, [1.0] * 16, None)]
SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(600, 16)) * random.uniform(0.5, 2, (600, 1))
    x[100:160] = x[0] + random.normal(size=(60, 16)) * 0.05
    x[200:240] = x[1]
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    return x.astype(float), spark.createDataFrame([*rows, *ODD], SCHEMA)


def test_nearest_vectors(spark, vectors):
    x, df = vectors
    found = {}
    for r in neighbours.nearest(df, df.filter("vec_id % 20 = 0")).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    x = np.vstack([x, np.ones(16)])
    ids = np.array([*range(600), 9005])
    hits = 0
    assert sorted(found) == list(range(0, 600, 20))
    for q, rows in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        want = ids[np.lexsort((ids, -scores.round(9)))[:20]]
        assert [r[0] for r in sorted(rows)] == list(range(1, 21))
        hits += len(set(want) & {r[1] for r in rows})
    assert hits >= 0.95 * 20 * len(found)
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_similar_vectors(spark, vectors):
    x, df = vectors
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(600) % 2
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(600)
    for _ in range(600):
        new = np.array([group[row].min() for row in near])
        if (new == group).all():
            break
        group = new
    rows = {r["vec_id"]: r for r in twins.similar_vectors(df).collect()}
    assert len(rows) == 605 and all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i, *_ in ODD)
    assert [rows[i]["n_links"] for i in range(600)] == (near.sum(axis=1) - 1).tolist()
    assert [rows[i]["component_id"] for i in range(600)] == group.tolist()
    assert twins.similar_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_answered(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 9)] + [(20, [1.0, 2.0, 3.0]), (21, [3.0, 2.0, 1.0]), (40, [5.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in neighbours.nearest(df, df.filter("vec_id IN (2, 20, 40)"), 2).collect()}
    assert got == {(2, 1): (8, 17.0), (2, 2): (7, 15.0), (20, 1): (21, 10.0)}
