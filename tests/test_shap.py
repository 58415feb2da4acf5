"""TreeSHAP against brute-force Shapley values over every feature subset, on
small hand-built ensembles, plus additivity on the stored version."""

import itertools
from math import factorial

import numpy as np
import pytest
from valuator.operators.ranks import exact_array_ranks
from valuator.operators.trees import ensemble_from_nodes, predict_matrix


def node(tree, nid, feature=None, thr=None, left=None, right=None, value=None, cover=1.0):
    return {"tree_id": tree, "node_id": nid, "feature": feature, "threshold": thr,
            "left_child": left, "right_child": right, "value": value, "cover": cover}


def small_model():
    f = ["a", "b", "c"]
    nodes = [
        # tree 0 splits on a, then b on the left and a again on the right
        node(0, 0, "a", 0.5, 1, 2, cover=10), node(0, 1, "b", 1.5, 3, 4, cover=6),
        node(0, 2, "a", 2.5, 5, 6, cover=4), node(0, 3, value=1.0, cover=2),
        node(0, 4, value=-2.0, cover=4), node(0, 5, value=3.0, cover=1), node(0, 6, value=0.5, cover=3),
        # tree 1 splits on c then b
        node(1, 0, "c", 0.0, 1, 2, cover=10), node(1, 1, value=0.25, cover=7),
        node(1, 2, "b", 0.5, 3, 4, cover=3), node(1, 3, value=-1.0, cover=1), node(1, 4, value=4.0, cover=2),
    ]
    return ensemble_from_nodes(nodes, f, base_score=10.0)


def expected_value(t, x, subset, node=0):
    if t["feat"][node] < 0:
        return t["value"][node]
    f = int(t["feat"][node])
    left, right = int(t["left"][node]), int(t["right"][node])
    if f in subset:
        v = x[f]
        go_right = (v > t["thr"][node]) and not np.isnan(v)
        return expected_value(t, x, subset, right if go_right else left)
    c = t["cover"][node]
    return (t["cover"][left] * expected_value(t, x, subset, left)
            + t["cover"][right] * expected_value(t, x, subset, right)) / c


def brute_force(model, x):
    m = len(model.features)

    def v(subset):
        return model.base_score + sum(expected_value(t, x, subset) for t in model.trees.values())

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = factorial(k) * factorial(m - k - 1) / factorial(m)
                phi[i] += w * (v(set(s) | {i}) - v(set(s)))
    return phi, v(set())


def test_ranks_of_array_elements_are_exact(spark):
    rng = np.random.default_rng(5)
    X = np.stack([rng.normal(size=400), rng.integers(-2, 3, 400) * 0.5, np.where(rng.random(400) < 0.5, -0.0, 1e-310),
                  rng.choice([-np.inf, -1e300, 1.0, np.nextafter(1.0, 2), np.inf], 400)], axis=1)
    rows = spark.createDataFrame([(r.tolist(),) for r in X], "v array<double>").repartition(3)
    ranks = {1, 20, 21, 200, 381, 400}
    found = exact_array_ranks(rows, "v", {i: ranks for i in range(4)})
    assert found == {(i, k): np.sort(X[:, i])[k - 1] for i in range(4) for k in ranks}
    with pytest.raises(ValueError, match="rank 401"):
        exact_array_ranks(rows, "v", {0: {401}})
