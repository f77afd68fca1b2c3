import numpy as np
from pyspark.sql import functions as F

from callqa.llm import neighbours
from callqa.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def _found(table, count=5):
    out = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 4 == 0, neighbours=count).orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return out


def _expected(rows, count=5):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for k in np.flatnonzero(ids % 4 == 0):
        scores = (vectors * vectors[k]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != k][:count]
        out[ids[k]] = [(rank + 1, ids[j], scores[j]) for rank, j in enumerate(order)]
    return out


def test_recall_on_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MEAN_LEAF_ROWS", 40)
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + random.normal(size=8) / 3).tolist(), None) for i in range(1500)]
    found, expected = _found(spark.createDataFrame(rows, SCHEMA), 20), _expected(rows, 20)
    assert found.keys() == expected.keys()
    hits = sum(len({x[1] for x in found[q]} & {x[1] for x in expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)


def test_small_leaves_do_not_shorten_the_list(spark, monkeypatch):
    """Also when one leaf is enough for most queries."""
    monkeypatch.setattr(neighbours, "MEAN_LEAF_ROWS", 30)
    monkeypatch.setattr(neighbours, "leaves_needed", lambda *_: 1)
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=6) / 9 + np.eye(6)[0] * 5).tolist(), None) for i in range(900)]
    rows += [(900 + i, (np.eye(6)[1 + i // 3] * 40 + random.normal(size=6) / 99).tolist(), None) for i in range(15)]
    found = _found(spark.createDataFrame(rows, SCHEMA), 20)
    assert {i: len(x) for i, x in found.items()} == {i: 20 for i in range(0, 915, 4)}


def test_ties_and_unusable_vectors(spark):
    good = [(i, [1.0, 2.0], None) for i in range(40)] + [(40, [0.5, 0.1], None), (44, [-1.0, 3.0], None)]
    bad = [(100, None, None), (104, [0.0, 0.0], None), (108, [1.0, None], None), (112, [float("nan"), 1.0], None), (116, [float("inf"), 1.0], None), (120, [], None), (None, [1.0, 1.0], None)]
    assert _found(spark.createDataFrame(good + bad + good[:3], SCHEMA)) == _expected(good)


def test_few_and_no_candidates(spark):
    rows = [(0, [1.0], None), (1, [2.0], None)]
    assert _found(spark.createDataFrame(rows, SCHEMA)) == {0: [(1, 1, 2.0)]}
    assert _found(spark.createDataFrame(rows[:1], SCHEMA)) == {} and _found(spark.createDataFrame([], SCHEMA)) == {}


def test_vectors_of_each_length_are_searched_for_themselves(spark):
    rows = [(i, [float(i), 1.0], None) for i in range(1, 30)]
    longer = [(100 + i, [1.0, float(i), 2.0], None) for i in range(6)]
    single = [(200, [1.0] * 5, None), (203, [1.0] * 6, None)]
    assert _found(spark.createDataFrame(rows + longer + single, SCHEMA)) == _expected(rows) | _expected(longer)
