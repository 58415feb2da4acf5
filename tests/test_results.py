"""Results of queries that no reference SQL covers, worked out by hand on small made-up
tables or recomputed in pandas."""

import math
import os
from datetime import datetime, timedelta

import pandas as pd
import pytest

from frames import data_dir
from valuator.plans import features, listings, models, promotion, registry, requests
from valuator.streaming import serve

#: Made-up car for smoke checks.
CAR = {"year": 2018, "car_age": 6, "manufacturer": "Ulix", "model": "danvex", "odometer": 55000, "state": "ca"}


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


@pytest.fixture
def tables(spark, src, tmp_path):
    """Writes made-up tables with the columns of the real ones; the others are linked."""
    def write(**rows):
        for file in os.listdir(src):
            name = file.removesuffix(".parquet")
            if name in rows:
                like = spark.read.parquet(os.path.join(src, file))
                full = [tuple(r.get(c) for c in like.columns) for r in rows[name]]
                spark.createDataFrame(full, like.schema).write.parquet(str(tmp_path / file))
            else:
                (tmp_path / file).symlink_to(os.path.join(src, file))
        return str(tmp_path)
    return write


def test_promotion_follows_gate_and_smoke_check(spark, tables):
    at = datetime(2026, 1, 1)
    version = lambda name, v, run, status="READY": {"name": name, "version": v, "run_id": run, "status": status, "created_at": at}
    metric = lambda run, key, value, day=0: {"run_id": run, "key": key, "value": value, "step": 0,
                                             "logged_at": at + timedelta(days=day)}
    d = tables(
        model_versions=[version("used_car_price", "9", "a"), version("used_car_price", "13", "b"),
                        version("weak", "1", "a"), version("weak", "2", "c"), version("unready", "1", "b", "PENDING_REGISTRATION"),
                        version("treeless", "1", "b"), version("blank", "1", "none")],
        run_metrics=[metric("b", "r2", 0.1), metric("b", "r2", 0.75, 1), metric("b", "mape", 60.0),
                     metric("c", "r2", math.nan), metric("c", "mape", 10.0)],
        alias_events=[{"seq": 1, "name": "weak", "alias": "champion", "version": "1", "action": "set", "changed_at": at}],
        version_tags=[{"seq": 7, "name": "weak", "version": "1", "key": "r2", "value": "0.8", "changed_at": at}])
    out = os.path.join(d, "out")
    got = promotion.evaluate_and_promote(spark, d, output_dir=out, records=[CAR]).select(
        "name", "candidate", "passed", "promoted", "champion").collect()
    assert sorted(map(tuple, got)) == [
        ("blank", "1", False, False, None), ("treeless", "1", True, False, None), ("unready", "1", False, False, None),
        ("used_car_price", "13", True, True, "13"), ("weak", "2", False, False, "1")]
    events = spark.read.parquet(os.path.join(out, "alias_events")).collect()
    tags = spark.read.parquet(os.path.join(out, "version_tags")).collect()
    assert [(e.seq, e.name, e.version, e.action) for e in events] == [(8, "used_car_price", "13", "set")]
    assert {t.key: t.value for t in tags} == {"validation_status": "passed", "r2": "0.75", "mape_pct": "60.0"}


def test_runs_with_and_without_records(spark, tables):
    at = datetime(2026, 1, 1)
    metric = lambda key, value, step, day=0: {"run_id": "a", "key": key, "value": value, "step": step,
                                              "logged_at": at + timedelta(days=day)}
    param = lambda key, value: {"run_id": "a", "key": key, "value": value}
    d = tables(model_runs=[{"run_id": r, "experiment": "e", "status": "FINISHED", "started_at": at} for r in "ab"],
               run_params=[param("train_size", "30"), param("test_size", "10"), param("gamma", "0.1"), param("max_depth", "deep")],
               run_metrics=[metric("mae", 5.0, 0), metric("mae", 4.0, 0, 1), metric("validation-rmse", 9.0, 0),
                            metric("validation-rmse", 7.0, 50), metric("validation-rmse", 8.0, 50, -1)])
    a, b = registry.run_summary(spark, d).orderBy("run_id").collect()
    assert (a.metrics, a.final_validation_rmse, a.n_train, a.n_test) == ({"mae": 4.0}, 7.0, 30, 10)
    assert (b.params, b.metrics, b.final_validation_rmse, b.n_train) == ({}, {}, None, None)
    only, = registry.run_hyperparameters(spark, d).collect()
    assert (only.max_depth, only.gamma, only.learning_rate, only.test_fraction) == (None, 0.1, None, 0.25)


def test_tree_defects_are_reported(spark, tables):
    node = lambda tree, i, **v: {"name": "used_car_price", "version": "13", "base_score": 1.0, "tree_id": tree, "node_id": i, **v}
    inner = {"feature": "year", "threshold": 2000.0, "left_child": 1, "right_child": 2, "gain": 1.0}
    leaves = lambda tree: [node(tree, 1, value=1.0, cover=4.0), node(tree, 2, value=2.0, cover=6.0)]
    d = tables(tree_nodes=[node(0, 0, **inner, cover=10.0), *leaves(0), node(1, 0, **inner, cover=11.0), *leaves(1),
                           node(2, 0, **inner, cover=4.0), leaves(2)[0], node(3, 1, value=1.0, cover=1.0),
                           node(4, 0, value=None, cover=1.0), node(5, 0, **inner | {"feature": "wheels"}, cover=10.0), *leaves(5)])
    got = {r.tree_id: r for r in models.check_tree_nodes(spark, d).collect()}
    assert [t for t in range(6) if got[t].valid] == [0]
    assert (got[1].cover_ok, got[2].children_ok, got[3].has_root, got[4].leaves_ok, got[5].inner_ok) == (False,) * 5


def test_approximations_are_near_the_exact_values(spark, src):
    clean = features.labelled_clean(spark, src).toPandas()
    for r in listings.impute_median_approx(spark, src).collect():
        assert r.median_approx == pytest.approx(clean[r.feature].astype(float).median(), rel=0.02)
    counted = listings.approx_distinct_values(spark, src).where("n_rows > 50").collect()
    assert counted and all(0 < r.n_distinct_approx <= 1.15 * r.n_rows for r in counted)


def test_vectors_examples_and_splits(spark, src):
    vectors = {r.listing_id: r.features for r in features.assemble_features(spark, src).collect()}
    for r in features.validate_features(spark, src).collect():
        column = [v[r.position] for v in vectors.values()]
        nan, inf = (sum(f(x) for x in column if x is not None) for f in (math.isnan, math.isinf))
        assert (r.n_null, r.n_nan, r.n_inf) == (column.count(None), nan, inf) and r.ok == (not (r.n_null or nan or inf))
    split = {r.listing_id: r.split for r in features.split_train_test(spark, src).collect()}
    example = features.input_example(spark, src).collect()
    assert len(example) == 5
    assert all(split[r.listing_id] == "train" and r.features == vectors[r.listing_id] for r in example)
    fitted = features.fit_on_train_only(spark, src).collect()
    assert {r.listing_id: r.split for r in fitted} == split
    assert all(min(r.features[:9]) >= 0 for r in fitted if r.split == "train")


def test_request_reports_add_up(spark, src):
    raw = spark.read.parquet(os.path.join(src, "score_requests.parquet")).toPandas()
    unique = raw.drop_duplicates("request_id")
    scored = requests.score_requests_batch(spark, src).select("request_id", "row_index", "predicted_price").toPandas()
    report = requests.request_error_report(spark, src).toPandas()
    assert report.n_requests.sum() == len(unique) and report.n_redelivered.sum() == len(raw) - len(unique)
    assert report[report.outcome == "ok"].n_rows.sum() == report.n_rows.sum() == len(scored)
    assert requests.enforce_signature(spark, src).count() == len(scored)
    drift = requests.request_category_drift(spark, src).toPandas()
    assert (drift.groupby("feature").n_rows.sum() == len(scored)).all()
    assert drift.share.tolist() == pytest.approx((drift.n_unseen / drift.n_rows).tolist())

    rows = scored.merge(unique, on="request_id")
    rows["day"] = rows.sent_at.dt.tz_localize(None).dt.date if rows.sent_at.dt.tz else rows.sent_at.dt.date
    want = rows.groupby(["endpoint", "day"]).agg(
        n_requests=("request_id", "nunique"), n_rows=("request_id", "size"), mean_prediction=("predicted_price", "mean")).reset_index()
    got = serve.stream_scoring_volume(spark, src).toPandas().sort_values(["endpoint", "day"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want[got.columns], check_dtype=False)
