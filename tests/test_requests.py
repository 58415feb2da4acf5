"""Request decoding, validation order and the stream scorer against batch."""

import json
import os
import tempfile
import time

from pyspark.sql import functions as F

from frames import data_dir
from valuator.plans import requests as RP
from valuator.spec import FEATURES
from valuator.streaming import serve

ROW = ["Ford ", "F-150", "good", "gas", "automatic", "4wd", "truck", "white", "tx", 2015, "11", "85000"]


def payload(columns, data):
    return json.dumps({"dataframe_split": {"columns": columns, "data": data}})


def made_up_requests(spark):
    # Made-up requests for the test: one of each failure kind and valid shapes.
    cols = list(FEATURES)
    reqs = [
        (1, payload(cols, [ROW])),
        (2, payload(cols[::-1], [ROW[::-1], ROW[::-1]])),
        (3, payload(cols + ["extra"], [ROW + [1]])),
        (4, "{\"dataframe_split\": {\"columns\": [\"a\""),
        (5, json.dumps({"inputs": [ROW]})),
        (6, payload(cols + ["year"], [ROW + [2015]])),
        (7, payload(cols[:-1], [ROW[:-1]])),
        (8, payload(cols, [ROW[:-1]])),
        (9, payload(cols, [])),
        (1, payload(cols, [ROW])),
    ]
    ts = "2025-01-01 00:00:00"
    return spark.createDataFrame(
        [(rid, "ep", p) for rid, p in reqs], "request_id bigint, endpoint string, payload string") \
        .withColumn("sent_at", F.to_timestamp(F.lit(ts))).withColumn("received_at", F.to_timestamp(F.lit(ts)))


def test_validation_order(spark):
    v = RP.validated_requests(made_up_requests(spark))
    got = {r["request_id"]: r["error"] for r in v.select("request_id", "error").collect()}
    assert got == {1: None, 2: None, 3: None, 4: "malformed_json", 5: "bad_shape",
                   6: "duplicate_column", 7: "missing_column", 8: "row_length", 9: None}
    copies = {r[0]: r[1] for r in v.select("request_id", "n_copies").collect()}
    assert copies[1] == 2


def test_binding_by_name(spark):
    from valuator.operators import requests as Q
    v = RP.validated_requests(made_up_requests(spark))
    rows = Q.bind_features(RP.decoded_rows(v)).orderBy("request_id", "row_index").collect()
    assert [(r["request_id"], r["row_index"]) for r in rows] == [(1, 0), (2, 0), (2, 1), (3, 0)]
    for r in rows:
        assert r["manufacturer"] == "Ford " and r["year"] == 2015 and r["car_age"] == 11
        assert r["odometer"] == 85000.0


def test_stream_equals_batch_and_restart_adds_nothing(spark):
    src = data_dir("sf0.001")
    batch = RP.score_requests_batch(spark, src)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    q = serve.start_serving(spark, os.path.join(src, "score_requests.parquet"), src, out, ckpt)
    q.awaitTermination()
    first = serve.read_output(spark, out, "predictions").select(*RP.SCORED_COLUMNS)
    # Compared as exact multisets of rows.
    assert sorted(first.collect()) == sorted(batch.collect())
    raw_rows = spark.read.parquet(os.path.join(out, "predictions")).count()
    q = serve.start_serving(spark, os.path.join(src, "score_requests.parquet"), src, out, ckpt)
    q.awaitTermination()
    assert spark.read.parquet(os.path.join(out, "predictions")).count() == raw_rows
    resp = serve.read_output(spark, out, "responses")
    valid = RP.request_responses(spark, src)
    assert sorted(resp.select("request_id", "response").collect()) == \
        sorted(valid.select("request_id", "response").collect())


def test_errors_of_a_long_request_parse_it_once(spark, tmp_path):
    """A made-up request of 6,000 data rows, the last one too short."""
    long = payload(list(FEATURES), [ROW] * 6000 + [ROW[:-1]])
    requests = made_up_requests(spark).where("request_id = 1").limit(1)
    requests.withColumn("payload", F.lit(long)).write.parquet(str(tmp_path / "score_requests.parquet"))
    started = time.monotonic()
    assert [tuple(r) for r in RP.request_errors(spark, str(tmp_path)).collect()] == [(1, "ep", "row_length")]
    assert time.monotonic() - started < 20
