"""Smoke tests, releases, backtests and drift, against plainer computations of the same results."""

import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from valuator.operators import distributions as D
from valuator.plans import  requests
from valuator.plans.common import raw_listings


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def test_distances_match_numpy(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 30, 400) / 2.0
    groups = {"a": rng.integers(5, 40, 300) / 2.0, "b": base, "c": np.array([math.inf, -1.0]), "d": np.array([100.0])}
    table = lambda rows, kind: spark.createDataFrame(rows, f"g string, feature string, value {kind}").groupBy("g", "feature", "value").agg(
        F.count("*").alias("n"))
    rows = [(g, "x", float(v)) for g, values in groups.items() for v in values]
    known = [("", "x", float(v)) for v in base]
    got = {r.g: r.distance for r in D.number_distance(table(rows, "double"), table(known, "double").drop("g"), ["g"]).collect()}
    for g, values in groups.items():
        at = np.concatenate([base, values])
        share = lambda rows: (rows[None, :] <= at[:, None]).mean(axis=1)
        assert got[g] == pytest.approx(np.abs(share(values) - share(base)).max())
    words = lambda rows: [(g, f, str(v)) for g, f, v in rows]
    got = {r.g: r.distance for r in D.category_distance(table(words(rows), "string"), table(words(known), "string").drop("g"), ["g"]).collect()}
    for g, values in groups.items():
        every = set(values) | set(base)
        assert got[g] == pytest.approx(sum(abs((values == v).mean() - (base == v).mean()) for v in every) / 2)


def test_drift_has_a_row_for_each_feature_of_each_month(spark, src):
    rows = requests.request_input_drift(spark, src).toPandas()
    sent = requests.decode_requests(spark, src).count()
    assert (rows.groupby("feature").n_rows.sum() == sent).all() and rows.feature.nunique() == 12
    assert not rows.duplicated(["endpoint", "month", "feature"]).any() and rows.distance.dropna().between(0, 1).all()
