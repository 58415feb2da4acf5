"""Batch queries over the scoring-request log: decoding, validation, error
routing, signature checks, scoring, responses and input drift.

Requests repeat when redelivered; every query first keeps one copy per
request_id (a key aggregate with partial combine, so a hot endpoint costs no
skew).  Payloads are parsed once per request and exploded to one row per data
row; the model is shipped to the tasks, the rows never leave them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.functions.text import clean_category
from valuator.operators import listings as L
from valuator.operators import requests as Q
from valuator.operators.distributions import category_distance, number_distance
from valuator.plans.common import clean_current, load_version, score_clean, table
from valuator.spec import CATEGORICAL, DEFAULT_MODEL, DEFAULT_VERSION, NUMERIC, UNKNOWN

SCORED_COLUMNS = ["request_id", "row_index", "endpoint", "name", "version", "predicted_price"]


def validated_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id with its parse result and `error` (null when valid)."""
    return Q.with_validation(Q.distinct_requests(requests))


def decoded_rows(validated: DataFrame) -> DataFrame:
    """One row per data row of the valid requests (invalid ones explode to nothing)."""
    return Q.explode_rows(validated)


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "score_requests")


def decode_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring-request payloads as typed feature rows bound by column name, one row per
    payload data row."""
    rows = decoded_rows(validated_requests(_requests(spark, source_dir)))
    return Q.bind_features(rows).select("request_id", "row_index", *CATEGORICAL,
                                        "year", "car_age", "odometer")


def request_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every request that cannot be scored, with the first reason it fails."""
    v = validated_requests(_requests(spark, source_dir))
    return Q.with_outcome(v, F.col("error").isNotNull(), "request_id", "endpoint", "error")


def signature_inputs(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                     version: str = DEFAULT_VERSION) -> list[tuple[str, str]]:
    """(feature, input_type) of a version in position order (a dozen rows)."""
    rows = (table(spark, source_dir, "model_inputs")
            .where((F.col("name") == name) & (F.col("version") == str(version)))
            .dropDuplicates(["feature"]).orderBy("position").collect())
    if not rows:
        raise ValueError(f"no signature stored for {name} version {version}")
    return [(r["feature"], r["input_type"]) for r in rows]


def enforce_signature(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                      version: str = DEFAULT_VERSION) -> DataFrame:
    """Decoded request rows whose required inputs are null or not of the type the model
    signature declares."""
    rows = decoded_rows(validated_requests(_requests(spark, source_dir)))
    return Q.signature_problems(rows, signature_inputs(spark, source_dir, name, version))


def request_error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requests, rows and redeliveries per endpoint and outcome, to monitor clients
    sending bad payloads."""
    v = validated_requests(_requests(spark, source_dir))
    outcome = F.coalesce(F.col("error"), F.lit("ok"))
    n_rows = F.when(F.col("error").isNull(), F.size("_data")).otherwise(F.lit(0))
    return (v.groupBy("endpoint", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.sum(n_rows).cast("bigint").alias("n_rows"),
                 F.sum(F.col("n_copies") - 1).cast("bigint").alias("n_redelivered")))


def clean_request_rows(rows: DataFrame) -> DataFrame:
    """Bound request rows cleaned with the training rule, ready to encode."""
    bound = Q.bind_for_scoring(rows)
    return bound.withColumns({c: clean_category(c) for c in CATEGORICAL})


def score_request_rows(spark: SparkSession, source_dir: str, rows: DataFrame,
                       endpoint_versions: dict | None = None,
                       default: tuple[str, str] = (DEFAULT_MODEL, DEFAULT_VERSION),
                       stored: dict | None = None) -> DataFrame:
    """Score exploded request rows with each endpoint's pinned (name, version).

    Endpoints absent from `endpoint_versions` use `default`.  Each pinned
    version scores only its endpoints' rows; the parts are unioned.  `stored`
    may hold already loaded versions keyed by (name, version).
    """
    endpoint_versions = dict(endpoint_versions or {})
    pins = {tuple(map(str, v)) for v in endpoint_versions.values()} | {tuple(map(str, default))}
    clean = clean_request_rows(rows)
    parts = []
    for name, version in sorted(pins):
        mine = [e for e, v in endpoint_versions.items() if tuple(map(str, v)) == (name, version)]
        others = list(endpoint_versions)
        if (name, version) == tuple(map(str, default)):
            cond = ~F.col("endpoint").isin(*others) if others else F.lit(True)
            if mine:
                cond = cond | F.col("endpoint").isin(*mine)
        else:
            cond = F.col("endpoint").isin(*mine)
        model = (stored or {}).get((name, version)) or load_version(spark, source_dir, name, version)
        parts.append(score_clean(clean.where(cond), model, out_col="predicted_price")
                     .select("request_id", "row_index", "endpoint", "sent_at",
                             F.lit(name).alias("name"), F.lit(version).alias("version"),
                             "predicted_price"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_requests_batch(spark: SparkSession, source_dir: str,
                         endpoint_versions: dict | None = None) -> DataFrame:
    """The stored request log scored in one batch: the same rows the streaming scorer
    writes, for replay and audit."""
    rows = decoded_rows(validated_requests(_requests(spark, source_dir)))
    return score_request_rows(spark, source_dir, rows, endpoint_versions).select(*SCORED_COLUMNS)


def responses(valid: DataFrame, scored: DataFrame) -> DataFrame:
    """Per valid request: predictions in data-row order and the JSON response.

    A request holds at most a few hundred rows, so its list is small; requests
    with an empty data list get an empty list.
    """
    per = (scored.groupBy("request_id")
           .agg(F.sort_array(F.collect_list(F.struct("row_index", "predicted_price"))).alias("_p")))
    out = (valid.select("request_id").join(per, "request_id", "left")
           .withColumn("predictions", F.coalesce(
               F.transform("_p", lambda x: x["predicted_price"]),
               F.array().cast("array<double>"))))
    return out.select("request_id", F.size("predictions").cast("int").alias("n_rows"), "predictions",
                      F.to_json(F.struct("predictions")).alias("response"))


def request_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The JSON response of each valid request: its predictions in data-row order."""
    v = validated_requests(_requests(spark, source_dir))
    scored = score_request_rows(spark, source_dir, Q.explode_rows(v))
    return responses(Q.with_outcome(v, F.col("error").isNull(), "request_id"), scored)


def request_category_drift(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                           version: str = DEFAULT_VERSION) -> DataFrame:
    """Share of request category values absent from the serving vocabulary.

    Values are counted per (endpoint, feature, value) first, so the join to the
    vocabulary sees distinct values only.
    """
    rows = clean_request_rows(decoded_rows(validated_requests(_requests(spark, source_dir))))
    counts = (rows.select("endpoint", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL
    ])).alias("x")).groupBy("endpoint", "x.feature", "x.value").agg(F.count(F.lit(1)).alias("cnt")))
    vocab = (table(spark, source_dir, "model_vocab")
             .where((F.col("name") == name) & (F.col("version") == str(version)))
             .select("feature", "value").distinct().withColumn("_seen", F.lit(True)))
    return (counts.join(vocab, ["feature", "value"], "left")
            .groupBy("endpoint", "feature")
            .agg(F.sum("cnt").alias("n_rows"),
                 F.sum(F.when(F.col("_seen").isNull(), F.col("cnt")).otherwise(0)).alias("n_unseen"))
            .select("endpoint", "feature", F.col("n_rows").cast("bigint"),
                    F.col("n_unseen").cast("bigint"),
                    (F.col("n_unseen") / F.col("n_rows")).alias("share")))


def _value_counts(rows: DataFrame, keys: list[str], features: tuple[str, ...], kind: str) -> DataFrame:
    """How often each value of each feature occurs: keys, `feature`, `value`, `n`."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(kind).alias("value")) for c in features])
    return rows.select(*keys, F.inline(values)).groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))


def request_input_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the inputs of requests have moved from the labelled current listings, per
    endpoint, month of sending and feature: share of missing values on both sides, and a
    distance from 0 (same distribution) to 1 (nothing in common)."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / F.lit(86400)).cast("int"))
    rows = Q.bind_features(decoded_rows(validated_requests(_requests(spark, source_dir))))
    rows = rows.withColumns({c: clean_category(c) for c in CATEGORICAL}).withColumn("month", F.trunc(day, "month"))
    listed = L.labelled(clean_current(spark, source_dir))
    keys, parts = ["endpoint", "month"], []
    for features, kind, distance in ((CATEGORICAL, "string", category_distance), (NUMERIC, "double", number_distance)):
        missing = F.col("value").isNull() | (F.isnan("value") if kind == "double" else F.col("value") == UNKNOWN)
        share = (F.sum(F.when(missing, F.col("n")).otherwise(0)) / F.sum("n"))
        # Counts are far fewer than rows; written once, as several steps read them.
        sent, known = (_value_counts(df, by, features, kind).checkpoint() for df, by in ((rows, keys), (listed, [])))
        present = (lambda df: df.where(~missing)) if kind == "double" else (lambda df: df)
        parts.append(sent.groupBy(*keys, "feature").agg(F.sum("n").alias("n_rows"), share.alias("missing_share"))
                     .join(known.groupBy("feature").agg(share.alias("baseline_missing_share")), "feature", "left")
                     .join(distance(present(sent), present(known), keys), [*keys, "feature"], "left"))
    return parts[0].unionByName(parts[1]).select(
        *keys, "feature", "n_rows", "missing_share", "baseline_missing_share", "distance")


# Requests that arrive later than this after sending count as late.
LATENESS_SECONDS = 24 * 3600


def request_latency_report(spark: SparkSession, source_dir: str,
                           lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Delay from sending to arrival per endpoint and UTC hour of sending: count,
    mean and largest delay, and how many requests arrived later than the limit.

    Redelivered copies are whole-row repeats, so distinct rows are requests; the
    per-hour aggregate combines map-side, so a dominant endpoint costs no skew.
    """
    reqs = _requests(spark, source_dir).select("request_id", "endpoint", "sent_at", "received_at") \
        .distinct()
    sent = F.unix_micros("sent_at")
    delay = (F.unix_micros("received_at") - sent) / F.lit(1e6)
    hour_start = F.floor(sent / F.lit(3_600_000_000))
    return (reqs.select("endpoint",
                        F.date_from_unix_date(F.floor(hour_start / F.lit(24)).cast("int")).alias("day"),
                        F.pmod(hour_start, F.lit(24)).cast("int").alias("hour"),
                        delay.alias("delay_s"))
            .groupBy("endpoint", "day", "hour")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.avg("delay_s").alias("mean_delay_s"),
                 F.max("delay_s").alias("max_delay_s"),
                 F.count_if(F.col("delay_s") > F.lit(float(lateness_seconds))).alias("n_late"))
            .withColumn("late_share", F.col("n_late") / F.col("n_requests")))
