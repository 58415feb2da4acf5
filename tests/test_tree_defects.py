"""Scoring node tables with defects: null threshold, null leaf value, missing
child and undeclared feature, read as a SQL walk reads them."""

import numpy as np
import pytest
from valuator.operators import trees as TR


def _node(tid, nid, feature=None, thr=None, left=None, right=None, value=None, cover=10.0):
    return {"tree_id": tid, "node_id": nid, "feature": feature, "threshold": thr,
            "left_child": left, "right_child": right, "value": value, "cover": cover}


def _defective():
    # Made-up trees for the test, each with one kind of defect.
    return [
        _node(0, 0, "a", None, 1, 2), _node(0, 1, value=1.0), _node(0, 2, value=2.0),      # null threshold
        _node(1, 0, "b", 0.5, 1, 2), _node(1, 1, value=None), _node(1, 2, value=4.0),      # null leaf value
        _node(2, 0, "a", 0.0, 1, 9), _node(2, 1, value=8.0),                               # missing child
        _node(3, 0, "z", 0.0, 1, 2), _node(3, 1, value=16.0), _node(3, 2, value=32.0),     # undeclared feature
    ]


def _walk(x):
    """The reading spelled out: left when missing or <= threshold, unknown goes
    right, null leaves and dead ends add nothing."""
    a, b = x
    miss_a, miss_b = np.isnan(a), np.isnan(b)
    t0 = 1.0 if miss_a else 2.0
    t1 = 0.0 if (miss_b or b <= 0.5) else 4.0
    t2 = 8.0 if (miss_a or a <= 0.0) else 0.0
    return 100.0 + t0 + t1 + t2


ROWS = [(-1.0, 0.0), (1.0, 1.0), (np.nan, np.nan), (0.0, np.inf), (np.inf, -np.inf)]


def test_scorer_agrees_with_the_walk(spark):
    model = TR.ensemble_from_nodes(_defective(), ["a", "b"], 100.0)
    X = np.array(ROWS)
    want = [_walk(x) for x in X]
    assert np.allclose(TR.predict_matrix(model, X), want)
    df = spark.createDataFrame([(i, [float(v) for v in x]) for i, x in enumerate(ROWS)],
                               "listing_id int, features array<float>")
    got = {r["listing_id"]: r["prediction"] for r in TR.score_vectors(df, model).collect()}
    assert [got[i] for i in range(len(ROWS))] == pytest.approx(want)


def test_looping_children_stop_the_walk(spark):
    nodes = [_node(0, 0, "a", 0.0, 1, 0), _node(0, 1, value=5.0)]
    model = TR.ensemble_from_nodes(nodes, ["a"], 0.0)
    X = np.array([[-1.0], [1.0]])
    assert list(TR.predict_matrix(model, X)) == [5.0, 0.0]
    df = spark.createDataFrame([(0, [-1.0]), (1, [1.0])], "listing_id int, features array<float>")
    got = sorted((r[0], r[2]) for r in TR.score_vectors(df, model).collect())
    assert got == [(0, 5.0), (1, 0.0)]


def test_depth_of_deep_trees_and_of_loops(spark):
    deep = [("deep", 1, 0, i, "x" if i < 66 else None, i + 1 if i < 66 else None, 999) for i in range(67)]
    loop = [("loop", 1, 0, i, "x", (i + 1) % 3, 999) for i in range(3)]
    df = spark.createDataFrame([(*r, 0.5) for r in deep + loop], "name string, version int, tree_id int, node_id int, "
                               "feature string, left_child int, right_child int, base_score double")
    got = {r.name: r.max_depth for r in TR.tree_model_stats(df).collect()}
    assert got == {"deep": 66, "loop": 3}
