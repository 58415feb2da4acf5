"""Cases at the edges of requests, runs, promotion, the stream and training; the
payloads and listings here are made up."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from valuator.operators import registry, requests, runs
from valuator.plans import promotion, training
from valuator.plans.requests import score_requests_batch
from valuator.spec import FEATURES
from valuator.streaming import serve


def _payload(**values):
    row = [values.get(f, "1") for f in FEATURES]
    return json.dumps({"dataframe_split": {"columns": list(FEATURES), "data": [row]}})


def test_payloads_count_as_a_whole_and_keep_their_number_text(spark):
    good = _payload(model=250.5).replace("250.5", "250.0")
    rows = [(1, good), (2, good + " trailing"), (3, good + good), (4, good + "]"), (5, f" {good}\n"), (6, good + "," + good)]
    df = spark.createDataFrame(rows, "request_id long, payload string")
    checked = requests.with_validation(df)
    assert {r.request_id: r.error for r in checked.collect()} == {
        i: None if i in (1, 5) else "malformed_json" for i in range(1, 7)}
    bound = requests.bind_features(requests.explode_rows(checked)).collect()
    assert [(r.request_id, r.model) for r in bound] == [(1, "250.0"), (5, "250.0")]


def test_integers_out_of_range_are_null(spark):
    df = spark.createDataFrame([("a", "max_depth", "3000000000"), ("a", "train_size", "9" * 30), ("a", "test_size", "7")],
                               "run_id string, key string, value string")
    r = runs.run_hyperparameters(df).first()
    assert (r.max_depth, r.train_size, r.test_size) == (None, None, 7)
    long = spark.createDataFrame([("9" * 25,)], "version string").select(registry.version_number()).first()[0]
    assert int(long) == int("9" * 25)


def test_promotions_into_one_folder_number_on(spark, tmp_path):
    for _ in range(2):
        promotion.evaluate_and_promote(spark, data_dir("sf0.001"), output_dir=str(tmp_path))
    seqs = [r.seq for kind in ("alias_events", "version_tags") for r in spark.read.parquet(str(tmp_path / kind)).collect()]
    assert seqs and len(seqs) == len(set(seqs))


def test_stream_keeps_requests_whatever_the_order_of_files(spark, tmp_path):
    src, log = data_dir("sf0.001"), tmp_path / "requests"
    log.mkdir()
    late = spark.read.parquet(os.path.join(src, "score_requests.parquet"))
    bounds = late.select(F.percentile_approx(F.unix_micros("received_at"), [0.33, 0.66])).first()[0]
    at = F.unix_micros("received_at")
    parts = [late.where(at > bounds[1]), late.where((at > bounds[0]) & (at <= bounds[1])), late.where(at <= bounds[0])]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        file = next((tmp_path / f"part{i}").glob("*.parquet"))
        shutil.copy(file, log / f"{i}.parquet")
        serve.start_serving(spark, str(log), src, out, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = serve.read_output(spark, out, "predictions").select(
        "request_id", "row_index", "predicted_price")
    want = score_requests_batch(spark, src).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_copies_in_later_batches_are_not_scored_again(spark, tmp_path):
    """The log arrives three times, with restarts in between; the stored files hold each row once."""
    src, log, out = data_dir("sf0.001"), tmp_path / "requests", str(tmp_path / "out")
    log.mkdir()
    for i in range(3):
        shutil.copy(os.path.join(src, "score_requests.parquet"), log / f"{i}.parquet")
        serve.start_serving(spark, str(log), src, out, str(tmp_path / "checkpoint")).awaitTermination()
    stored = spark.read.parquet(os.path.join(out, "predictions"))
    want = score_requests_batch(spark, src)
    assert sorted(map(tuple, stored.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
    errors = spark.read.parquet(os.path.join(out, "errors"))
    assert errors.count() == errors.select("request_id").distinct().count() > 0
