"""Streaming scorer for the request log.

The request table is read as a file stream.  Each micro-batch keeps one copy
per request_id, validates and decodes the payloads, scores every data row with
the endpoint's pinned model version and writes three outputs, each into a
folder named by the batch id: scored rows, error rows and JSON responses.
Writing a batch replaces its own folder, so a batch replayed after a restart
from the checkpoint leaves exactly one copy.

A redelivered request repeats its row, sending time included.  The ids of all
requests seen are therefore stored by sending day, and a batch looks up its own days
only: a copy that an earlier batch has handled is left out.  The stream has no
watermark, so files may arrive in any order and no request is ever too late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.operators import requests as Q
from valuator.plans import requests as RP
from valuator.plans.common import load_version
from valuator.sources.tables import new_output_dir, written_before
from valuator.spec import DEFAULT_MODEL, DEFAULT_VERSION


def _pins(endpoint_versions, default):
    pins = {tuple(map(str, v)) for v in (endpoint_versions or {}).values()}
    return pins | {tuple(map(str, default))}


def _unseen(spark: SparkSession, batch: DataFrame, batch_id: int, index: str) -> DataFrame:
    """The requests of a batch that no earlier batch has seen; `index` holds those ids by sending day.

    What the batch itself has written there before a restart does not count.
    """
    requests = batch.withColumn("day", F.floor(F.unix_seconds("sent_at") / F.lit(86400)).cast("int"))
    days = ",".join(sorted(str(r.day) for r in requests.select("day").distinct().collect()))
    schema = T.StructType([batch.schema["request_id"], T.StructField("day", T.IntegerType()), T.StructField("batch", T.LongType())])
    seen = written_before(spark, f"{index}/day={{{days}}}", schema, basePath=index).where(F.col("batch") < batch_id)
    return requests.join(seen.select("request_id", "day"), ["request_id", "day"], "left_anti").select(*batch.columns, "day")


def start_serving(spark: SparkSession, requests_path: str, models_dir: str, output_dir: str,
                  checkpoint_dir: str, endpoint_versions: dict | None = None,
                  default: tuple[str, str] = (DEFAULT_MODEL, DEFAULT_VERSION),
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None):
    """Start the scoring stream; returns the StreamingQuery.

    `models_dir` holds the model tables (model_inputs, model_vocab,
    tree_nodes); every pinned version is loaded once, before the stream starts.
    """
    batch_view = spark.read.parquet(requests_path)
    reader = spark.readStream.schema(batch_view.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = requests_path.rstrip("/")
    base = path.rsplit("/", 1)[-1]
    if any(f.rstrip("/").endswith("/" + base) for f in batch_view.inputFiles()):
        # A single Parquet file: stream its folder, admitting only that file.
        reader = reader.option("pathGlobFilter", base)
        path = path.rsplit("/", 1)[0]
    stream = reader.parquet(path)
    stored = {p: load_version(spark, models_dir, *p) for p in sorted(_pins(endpoint_versions, default))}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        index = os.path.join(output_dir, "seen")
        unseen = _unseen(spark, batch, batch_id, index).persist()
        validated = RP.validated_requests(unseen.drop("day")).persist()
        try:
            target = f"batch_id={batch_id}"
            (unseen.select("request_id", "day", F.lit(batch_id).cast("long").alias("batch")).distinct().repartition("day")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(index))
            (validated.where(F.col("error").isNotNull())
             .select("request_id", "endpoint", "error", "received_at")
             .write.mode("overwrite").parquet(os.path.join(output_dir, "errors", target)))
            valid = validated.where(F.col("error").isNull())
            scored = RP.score_request_rows(spark, models_dir, Q.explode_rows(valid),
                                           endpoint_versions, default, stored=stored)
            scored = scored.persist()
            scored.write.mode("overwrite").parquet(os.path.join(output_dir, "predictions", target))
            (RP.responses(valid, scored)
             .write.mode("overwrite").parquet(os.path.join(output_dir, "responses", target)))
            scored.unpersist()
        finally:
            validated.unpersist()
            unseen.unpersist()

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir)
              .queryName(f"serve_{os.path.basename(output_dir.rstrip('/'))}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_output(spark: SparkSession, output_dir: str, kind: str) -> DataFrame:
    """One output of the stream: `predictions`, `errors` or `responses`."""
    return spark.read.parquet(os.path.join(output_dir, kind)).drop("batch_id")


def _run(spark: SparkSession, source_dir: str, endpoint_versions=None) -> str:
    base = new_output_dir(spark, "serve_requests_stream")
    out, ckpt = os.path.join(base, "output"), os.path.join(base, "checkpoint")
    q = start_serving(spark, os.path.join(source_dir, "score_requests.parquet"), source_dir,
                      out, ckpt, endpoint_versions)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return out


def serve_requests_stream(spark: SparkSession, source_dir: str,
                          endpoint_versions: dict | None = None) -> DataFrame:
    """Run the scoring stream over the request log to its end and return its
    scored rows (one per valid request and data row)."""
    out = _run(spark, source_dir, endpoint_versions)
    return read_output(spark, out, "predictions") \
        .select(*RP.SCORED_COLUMNS)


def stream_scoring_volume(spark: SparkSession, source_dir: str,
                          endpoint_versions: dict | None = None) -> DataFrame:
    """Scored rows and mean prediction per endpoint and UTC day of sending."""
    out = _run(spark, source_dir, endpoint_versions)
    scored = read_output(spark, out, "predictions")
    return volume(scored)


def volume(scored: DataFrame) -> DataFrame:
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / F.lit(86400)).cast("int"))
    return (scored.groupBy("endpoint", day.alias("day"))
            .agg(F.count_distinct("request_id").alias("n_requests"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.avg("predicted_price").alias("mean_prediction")))
