"""Stored tree ensembles: loading, scoring, structure checks and importances.

A version's trees live in a node table
`(tree_id, node_id, feature, threshold, left_child, right_child, value, cover, gain)`
plus one `base_score`.  A row goes to `left_child` when its feature value is
`<= threshold` (NaN and null go left); the prediction is `base_score` plus one
leaf value per tree.

Rows are scored by a vectorised NumPy walk over Arrow batches.  Only the model
crosses the driver, after its node count has been checked.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest ensemble (in nodes) the driver will load.
MAX_MODEL_NODES = 5_000_000


@dataclass
class TreeEnsemble:
    """One stored model version: inputs in position order, fill values and trees."""

    name: str
    version: str
    base_score: float
    features: list[str]
    kinds: list[str]
    input_types: list[str] = field(default_factory=list)
    fill: dict = field(default_factory=dict)
    # tree_id -> arrays (node_id order) of feature index, threshold, left, right, value, cover
    trees: dict = field(default_factory=dict)

    @property
    def n_nodes(self) -> int:
        return sum(len(t["feat"]) for t in self.trees.values())

    @property
    def positions(self) -> list[tuple[str, str]]:
        return list(zip(self.features, self.kinds))


def _bad_number(x) -> bool:
    return x is None or x != x


def _trees_from_rows(rows, features) -> dict:
    """Node records -> per-tree arrays, reading defects as a SQL walk would.

    A row goes left when its value is missing or `value <= threshold`.  A split
    whose threshold is null compares as unknown, so present values go right
    (stored as a NaN threshold).  A null leaf value adds nothing, as `sum`
    skips nulls.  A walk that reaches a missing node, a missing child or a
    feature the version does not declare stops and adds nothing for that tree
    (an extra leaf worth 0 with zero cover).  `check_tree_nodes` reports all
    of these.
    """
    index = {f: i for i, f in enumerate(features)}
    by_tree: dict = {}
    for r in rows:
        by_tree.setdefault(r["tree_id"], []).append(r)
    trees = {}
    for tid, nodes in sorted(by_tree.items()):
        by_id = {}
        for n in nodes:
            if n["node_id"] in by_id and by_id[n["node_id"]] != n:
                raise ValueError(f"tree {tid}: node {n['node_id']} is stored twice with different content")
            by_id[n["node_id"]] = n
        size = max(by_id) + 2
        dead = size - 1
        feat = np.full(size, -1, dtype=np.int64)
        thr = np.zeros(size)
        left = np.full(size, dead, dtype=np.int64)
        right = np.full(size, dead, dtype=np.int64)
        value = np.zeros(size)
        cover = np.zeros(size)
        for i, n in by_id.items():
            if i < 0:
                continue
            cover[i] = n["cover"] if n["cover"] is not None else 0.0
            if n["feature"] is not None:
                if n["feature"] in index:
                    feat[i] = index[n["feature"]]
                    thr[i] = np.nan if _bad_number(n["threshold"]) else n["threshold"]
                    left[i] = n["left_child"] if n["left_child"] in by_id and n["left_child"] >= 0 else dead
                    right[i] = n["right_child"] if n["right_child"] in by_id and n["right_child"] >= 0 else dead
            else:
                value[i] = n["value"] if n["value"] is not None else 0.0
        trees[tid] = {"feat": feat, "thr": thr, "left": left, "right": right,
                      "value": value, "cover": cover}
    return trees


def load_ensemble(inputs: DataFrame, tree_nodes: DataFrame, name: str, version: str,
                  max_nodes: int = MAX_MODEL_NODES) -> TreeEnsemble:
    """Bring one version's inputs and trees to the driver (size-checked)."""
    spec = (inputs.where((F.col("name") == name) & (F.col("version") == version))
            .dropDuplicates(["position"]).orderBy("position").collect())
    if not spec:
        raise ValueError(f"no inputs stored for {name} version {version}")
    nodes = tree_nodes.where((F.col("name") == name) & (F.col("version") == version))
    n = nodes.count()
    if n > max_nodes:
        raise ValueError(f"{name} {version} has {n} nodes, above the limit {max_nodes}")
    rows = [r.asDict() for r in nodes.drop("name", "version").distinct().collect()]
    features = [r["feature"] for r in spec]
    base = rows[0]["base_score"] if rows else 0.0
    return TreeEnsemble(
        name=name, version=version, base_score=float(base),
        features=features, kinds=[r["kind"] for r in spec],
        input_types=[r["input_type"] for r in spec],
        fill={r["feature"]: r["fill_value"] for r in spec},
        trees=_trees_from_rows(rows, features),
    )


def ensemble_from_nodes(nodes: list[dict], features: list[str], base_score: float,
                        kinds: list[str] | None = None, name="model", version="0") -> TreeEnsemble:
    """Build an ensemble from in-memory node records (for trained models and tests)."""
    return TreeEnsemble(name=name, version=version, base_score=float(base_score),
                        features=list(features),
                        kinds=kinds or ["numeric"] * len(features),
                        trees=_trees_from_rows(nodes, features))


# ---------------------------------------------------------------- numpy path

def leaf_index(t: dict, X: np.ndarray) -> np.ndarray:
    """Leaf reached by every row of X (float64 matrix) in one tree."""
    node = np.zeros(len(X), dtype=np.int64)
    rows = np.arange(len(X))
    for _ in range(len(t["feat"])):
        f = t["feat"][node]
        inner = f >= 0
        if not inner.any():
            break
        x = X[rows, np.where(inner, f, 0)]
        t_node = t["thr"][node]
        right = inner & ~np.isnan(x) & ((x > t_node) | np.isnan(t_node))
        node = np.where(inner, np.where(right, t["right"][node], t["left"][node]), node)
    return node


def predict_matrix(model: TreeEnsemble, X: np.ndarray) -> np.ndarray:
    out = np.full(len(X), model.base_score, dtype=np.float64)
    for t in model.trees.values():
        out += t["value"][leaf_index(t, X)]
    return out


def _features_matrix(batch: pa.RecordBatch, col: str, width: int) -> np.ndarray:
    arr = batch.column(batch.schema.get_field_index(col))
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    X = flat.reshape(-1, width) if len(arr) else np.zeros((0, width))
    nulls = arr.flatten().is_null().to_numpy(zero_copy_only=False).reshape(-1, width) \
        if len(arr) else np.zeros((0, width), bool)
    X[nulls] = np.nan
    return X


def score_vectors(df: DataFrame, model: TreeEnsemble, features_col: str = "features",
                  out_col: str = "prediction") -> DataFrame:
    """Add the ensemble's prediction for a float32 feature-vector column.

    Only the vectors go to Python; all other columns stay in the JVM.
    """
    width = len(model.features)

    @F.pandas_udf("double")
    def predict(vectors: pd.Series) -> pd.Series:
        matrix = np.array([np.asarray(v, dtype=np.float64) for v in vectors]).reshape(-1, width)
        return pd.Series(predict_matrix(model, matrix), dtype="float64")

    return df.withColumn(out_col, predict(features_col))


# ---------------------------------------------------------------- node tables

def _version_nodes(tree_nodes: DataFrame) -> DataFrame:
    return tree_nodes.dropDuplicates(["name", "version", "tree_id", "node_id"])


def tree_model_stats(tree_nodes: DataFrame) -> DataFrame:
    """Per version: trees, nodes, leaves, depth, base score and features used.

    Depth is found by walking from the roots one level per join, until no node is
    left.  A walk with more steps than its tree has nodes runs in a loop and ends there.
    """
    nodes = _version_nodes(tree_nodes)
    keys = ["name", "version", "tree_id"]
    edges = (nodes.where(F.col("feature").isNotNull())
             .select(*keys, "node_id", F.explode(F.array("left_child", "right_child")).alias("child")))
    sizes = nodes.groupBy(*keys).agg(F.count(F.lit(1)).alias("size"))
    level = nodes.where(F.col("node_id") == 0).join(sizes, keys).select(*keys, "node_id", "size")
    depths = level.select("name", "version", F.lit(0).alias("depth"))
    for d in count(1):
        level = (level.where(F.col("size") >= d).join(edges, keys + ["node_id"])
                 .select(*keys, F.col("child").alias("node_id"), "size").distinct().checkpoint())
        if level.isEmpty():
            break
        depths = depths.unionByName(level.select("name", "version", F.lit(d).alias("depth")).distinct())
    max_depth = depths.groupBy("name", "version").agg(F.max("depth").alias("max_depth"))
    stats = nodes.groupBy("name", "version").agg(
        F.count_distinct("tree_id").cast("int").alias("n_trees"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(F.col("feature").isNull()).alias("n_leaves"),
        F.first("base_score", ignorenulls=True).alias("base_score"),
        F.count_distinct("feature").cast("int").alias("n_features_used"),
    )
    return (stats.join(max_depth, ["name", "version"], "left")
            .select("name", "version", "n_trees", "n_nodes", "n_leaves",
                    F.col("max_depth").cast("int").alias("max_depth"),
                    "base_score", "n_features_used"))


def rmse_by_round(vectors: DataFrame, model: TreeEnsemble, label_col: str,
                  features_col: str = "features", every: int = 50) -> DataFrame:
    """(round, rmse): error after trees 0..k for k = 0, every, 2*every, ... and the last.

    Each task walks its rows through the trees once and adds up the squared errors of
    every reported round, so a few numbers per batch are left to sum.  Rows without a
    label do not count.
    """
    tree_ids = sorted(model.trees)
    if not tree_ids:
        raise ValueError("the ensemble has no trees")
    rounds = sorted({k for k in range(0, len(tree_ids), every)} | {tree_ids[-1]})
    width = len(model.features)
    upto = np.array([[1.0 if t <= k else 0.0 for k in rounds] for t in tree_ids])

    def run(batches):
        for whole in batches:
            for i in range(0, whole.num_rows, 2000):
                b = whole.slice(i, 2000)
                X = _features_matrix(b, features_col, width)
                y = b.column(b.schema.get_field_index("y")).to_numpy(zero_copy_only=False).astype(np.float64)
                V = np.stack([model.trees[t]["value"][leaf_index(model.trees[t], X)] for t in tree_ids], axis=1)
                squares = (y[:, None] - (model.base_score + V @ upto)) ** 2
                yield pa.record_batch([pa.array(rounds, pa.int32()), squares.sum(axis=0), pa.array([len(y)] * len(rounds), pa.int64())],
                                      names=["round", "squares", "n"])

    return (vectors.select(F.col(label_col).cast("double").alias("y"), features_col).where("y IS NOT NULL")
            .mapInArrow(run, "round int, squares double, n long")
            .groupBy("round").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse")))
