"""Gate the newest version of every model and promote it when it passes.

For each name the candidate is the version with the largest integer value.  It
passes when it is READY and its stored r2 and mape meet inclusive bounds (NaN
fails).  A passing candidate also prices a few hand-written cars, and is
promoted only when every price is above 0.
Promotion appends a champion alias event and three tags to the registry
output; the old champion otherwise stays.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.functions.numbers import round_half_even
from valuator.operators import registry as R
from valuator.plans.common import table
from valuator.plans.release import smoke_test_versions
from valuator.sources.tables import new_output_dir


def _written_numbers(spark: SparkSession, path: str) -> DataFrame:
    """`seq` of what earlier runs appended at `path`; nothing if there was none."""
    try:
        return spark.read.parquet(path).select("seq")
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "seq bigint")


def evaluate_and_promote(spark: SparkSession, source_dir: str, min_r2: float = 0.75,
                         max_mape: float = 60.0, output_dir: str | None = None,
                         records: list[dict] | None = None) -> DataFrame:
    """For each model name, gate the highest version on its stored metrics and promote
    it to champion when it passes.  It must also price the smoke-test cars, or `records` if given, above 0."""
    versions = table(spark, source_dir, "model_versions")
    metrics = table(spark, source_dir, "run_metrics")
    events = table(spark, source_dir, "alias_events")
    tags = table(spark, source_dir, "version_tags")
    gated = (R.gate_latest(versions, metrics, min_r2, max_mape)
             .join(R.current_champions(events), "name", "left"))
    # One row per model name: a handful of decisions.
    decisions = gated.collect()
    # Versions without trees have no row here.
    smoke = {(r["name"], r["version"]) for r in smoke_test_versions(spark, source_dir, records)
             .groupBy("name", "version").agg(F.every("passed").alias("passed")).where("passed").collect()}
    rows = []
    for r in decisions:
        promoted = bool(r["passed"]) and (r["name"], r["version"]) in smoke
        rows.append((r["name"], r["version"], r["status"], r["r2"], r["mape"], bool(r["passed"]),
                     promoted, r["version"] if promoted else r["champion"]))
    result = spark.createDataFrame(
        rows, "name string, candidate string, status string, r2 double, mape double, "
              "passed boolean, promoted boolean, champion string")

    out = output_dir or new_output_dir(spark, "evaluate_and_promote")
    used = events.select("seq").unionByName(tags.select("seq"))
    for earlier in ("alias_events", "version_tags"):
        used = used.unionByName(_written_numbers(spark, os.path.join(out, earlier)))
    next_seq = (used.agg(F.max("seq")).collect()[0][0] or 0) + 1
    promoted = result.where("promoted").orderBy("name").collect()
    now = F.current_timestamp()
    ev, tg = [], []
    seq = next_seq
    for r in promoted:
        ev.append((seq, r["name"], "champion", r["candidate"], "set"))
        seq += 1
        for key, value in (("validation_status", "passed"), ("r2", r["r2"]), ("mape_pct", r["mape"])):
            tg.append((seq, r["name"], r["candidate"], key, value))
            seq += 1
    ev_df = spark.createDataFrame(ev, "seq bigint, name string, alias string, version string, action string") \
        .withColumn("changed_at", now)
    tg_df = spark.createDataFrame(
        [(s, n, v, k, None if isinstance(x, str) else float(x), x if isinstance(x, str) else None)
         for s, n, v, k, x in tg],
        "seq bigint, name string, version string, key string, num double, text string")
    tg_df = tg_df.select("seq", "name", "version", "key", F.coalesce(
        "text",
        F.when(F.col("key") == "r2", round_half_even("num", 4).cast("string"))
        .otherwise(round_half_even("num", 2).cast("string"))).alias("value")).withColumn("changed_at", now)
    ev_df.write.mode("append").parquet(os.path.join(out, "alias_events"))
    tg_df.write.mode("append").parquet(os.path.join(out, "version_tags"))
    return result
