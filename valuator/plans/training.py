"""Training the price model from raw listings, and storing it as a model version.

Preparation follows the training rule: current listings, categories cleaned,
numbers parsed, missing numbers filled with the exact median over all current
listings, unlabelled rows dropped, categories coded by sorted order over the
labelled rows, and a seeded exact-size split.  The prepared set is written to
the checkpoint folder once, so boosting iterates over stored rows rather than
re-running the preparation, and a lost executor re-reads instead of
recomputing.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.operators import boosting as B
from valuator.operators import encoding as E
from valuator.operators import importance as I
from valuator.operators import listings as L
from valuator.operators import metrics as M
from valuator.operators import regularized as R
from valuator.operators import sampling as S
from valuator.operators import trees as TR
from valuator.operators.ranks import exact_medians
from valuator.plans.common import StoredVersion, clean_current, load_version, raw_listings
from valuator.plans.explain import summarised
from valuator.sources.tables import new_output_dir, shared_dir, written_once
from valuator.spec import CATEGORICAL, FEATURES, NUMERIC, OUTPUT_NAME

MODEL_NAME = "used_car_price"
ROWS_PER_PARTITION = 50_000
EXPLAINED_ROWS = 2000
INPUT_TYPES = {"year": "bigint", "car_age": "bigint", "odometer": "double"}


def model_positions() -> list[tuple[str, str]]:
    """(feature, kind) in model order: the categoricals, then the numerics."""
    return [(c, "categorical") for c in CATEGORICAL] + [(c, "numeric") for c in NUMERIC]


@dataclass
class Prepared:
    data: DataFrame          # listing_id, split, features, label and the cleaned columns
    vocab: DataFrame         # feature, value, code
    medians: dict            # numeric feature -> fill value
    n_train: int
    n_test: int

    @property
    def positions(self) -> list[tuple[str, str]]:
        return model_positions()

    def as_strings(self) -> dict:
        """What a run records of its data."""
        return {"train_size": str(self.n_train), "test_size": str(self.n_test), "categorical": ",".join(CATEGORICAL),
                "numeric": ",".join(NUMERIC), "output": OUTPUT_NAME}


def prepare(spark: SparkSession, source_dir: str, test_size: float = 0.2, seed: int = 42,
            fit_on: str = "all") -> Prepared:
    """Clean, impute, encode, assemble and split.  With fit_on='train' the
    medians and the vocabulary see the train split only."""
    shared_dir(spark)
    clean = written_once(clean_current(spark, source_dir), "current-listings")
    labelled = L.labelled(clean)
    split = S.split_train_test(labelled, "listing_id", test_size, seed)
    if fit_on == "train":
        fit_rows = split.where(F.col("split") == "train")
        med_rows = fit_rows
    else:
        fit_rows, med_rows = labelled, clean
    return prepare_rows(split, fit_rows, med_rows)


def prepare_rows(split: DataFrame, fit_rows: DataFrame, med_rows: DataFrame) -> Prepared:
    """Encode and assemble cleaned rows with a `split`, with the vocabulary of `fit_rows` and the medians of `med_rows`."""
    med = exact_medians(med_rows, list(NUMERIC))
    medians = {}
    for c in NUMERIC:
        if med[c][0] is None:
            raise ValueError(f"column {c} has no values to take a median of")
        medians[c] = float(med[c][0])
    vocab = E.fit_vocabulary(fit_rows, CATEGORICAL).checkpoint()
    enc = E.encode_ordinal(split, vocab, CATEGORICAL)
    # The learner samples rows and bins by their place, so places depend on the
    # data alone: partitions by row count, rows in them by key.
    parts = split.count() // ROWS_PER_PARTITION + 1
    data = (E.assemble_features(enc, model_positions(), medians)
            .withColumn("label", F.col("price"))
            .repartition(parts, "listing_id").sortWithinPartitions("listing_id").checkpoint())
    counts = {r[0]: r[1] for r in data.groupBy("split").count().collect()}
    return Prepared(data, vocab, medians, counts.get("train", 0), counts.get("test", 0))


def model_tables(spark: SparkSession, prepared: Prepared, nodes: DataFrame, model_dir: str,
                 name: str, version: str) -> StoredVersion:
    """Write the version's signature with fill values, vocabulary and trees as
    the three model tables, and load them back as a stored version."""
    inputs = [(name, version, i, f, k, "string" if k == "categorical" else INPUT_TYPES[f],
               prepared.medians.get(f)) for i, (f, k) in enumerate(prepared.positions)]
    (spark.createDataFrame(inputs, "name string, version string, position int, feature string, "
                                   "kind string, input_type string, fill_value double")
     .write.mode("overwrite").parquet(os.path.join(model_dir, "model_inputs.parquet")))
    (prepared.vocab.select(F.lit(name).alias("name"), F.lit(version).alias("version"),
                           "feature", "value", "code")
     .write.mode("overwrite").parquet(os.path.join(model_dir, "model_vocab.parquet")))
    nodes.write.mode("overwrite").parquet(os.path.join(model_dir, "tree_nodes.parquet"))
    return load_version(spark, model_dir, name, version)


def append_run(spark: SparkSession, out: str, run_id: str, experiment: str, started: datetime,
               params: dict[str, str], metrics: dict[str, float]) -> None:
    """Append one finished run to the table of runs below `out`."""
    (spark.createDataFrame([(run_id, experiment, started, datetime.now(timezone.utc), params, metrics)],
                           "run_id string, experiment string, started_at timestamp, ended_at timestamp, "
                           "params map<string, string>, metrics map<string, double>")
     .write.mode("append").parquet(os.path.join(out, "runs")))


def train_gbt(spark: SparkSession, source_dir: str, params: B.BoostingParams = B.BoostingParams(),
              test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Fit boosted trees on the train split and predict the test split."""
    prepared = prepare(spark, source_dir, test_size, seed)
    data = prepared.data.select("listing_id", "split", "features", "label")
    model = B.fit_gbt(data.where(F.col("split") == "train"), [f for f, _ in prepared.positions], params)
    test = data.where(F.col("split") == "test")
    return B.predict_gbt(model, test).select("listing_id", "prediction")


def train_price_model(spark: SparkSession, source_dir: str,
                      params: B.BoostingParams = B.BoostingParams(), test_size: float = 0.2,
                      seed: int = 42, output_dir: str | None = None,
                      experiment: str = "used_car_price", version: str | None = None) -> DataFrame:
    """Train, measure, store the model and record the run.

    Writes under `output_dir`: `model/` (the three model tables and an
    input example), `runs/` (one appended run row), `reports/`
    (validation curve, importances, SHAP summary of a sample of test rows,
    residual profile and actual-versus-predicted grid).  The model tables carry
    `version`, by default the run's id.  Returns the run row: sizes and hold-out
    metrics rounded as logged.
    """
    out = output_dir or new_output_dir(spark, "train_price_model")
    run_id = uuid.uuid4().hex
    version = version or run_id
    started = datetime.now(timezone.utc)
    prepared = prepare(spark, source_dir, test_size, seed)
    data = prepared.data.select("listing_id", "split", "features", "label")
    model = B.fit_gbt(data.where(F.col("split") == "train"), [f for f, _ in prepared.positions], params)
    model_dir = os.path.join(out, "model")
    stored = model_tables(spark, prepared, model.node_table(spark, MODEL_NAME, version), model_dir, MODEL_NAME, version)
    (S.input_example(prepared.data.where(F.col("split") == "train")).select("listing_id", *FEATURES, "features")
     .write.mode("overwrite").parquet(os.path.join(model_dir, "input_example.parquet")))

    test = B.predict_gbt(model, data.where(F.col("split") == "test"), out_col="p") \
        .withColumn("y", F.col("label"))
    test_path = os.path.join(out, "reports", "test_predictions")
    test.select("listing_id", "y", "p").write.mode("overwrite").parquet(test_path)
    test = spark.read.parquet(test_path)
    metrics = M.round_metrics(M.regression_metrics(test)).collect()[0]

    reports = os.path.join(out, "reports")
    TR.rmse_by_round(data.where(F.col("split") == "test"), stored.model, "label") \
        .write.mode("overwrite").parquet(os.path.join(reports, "validation_curve"))
    I.gain_importance(spark.read.parquet(os.path.join(model_dir, "tree_nodes.parquet"))) \
        .write.mode("overwrite").parquet(os.path.join(reports, "importance"))
    # In one batch, as each batch works out the trees' values anew.
    summarised(S.sample_exact(data.where(F.col("split") == "test"), n=EXPLAINED_ROWS, seed=seed).coalesce(1), stored.model) \
        .write.mode("overwrite").parquet(os.path.join(reports, "shap_summary"))
    M.residual_profile(test).write.mode("overwrite").parquet(os.path.join(reports, "residual_profile"))
    M.actual_vs_predicted(test).write.mode("overwrite").parquet(os.path.join(reports, "actual_vs_predicted"))

    run = spark.createDataFrame(
        [(run_id, prepared.n_train, prepared.n_test, metrics["mae"], metrics["rmse"],
          metrics["r2"], metrics["mape"])],
        "run_id string, n_train bigint, n_test bigint, mae double, rmse double, r2 double, mape double")
    append_run(spark, out, run_id, experiment, started, {**params.as_strings(), **prepared.as_strings()},
               {k: metrics[k] for k in ("mae", "rmse", "r2", "mape")})
    return run


def score_raw(spark: SparkSession, raw: DataFrame, stored: StoredVersion) -> DataFrame:
    """Raw listing rows -> (listing_id, prediction) with the stored version:
    clean, fill from the stored fill values, encode with the stored vocabulary,
    assemble float32 vectors and walk the trees."""
    from valuator.plans.common import score_clean
    clean = L.clean_listings(raw)
    return score_clean(clean, stored, out_col="prediction").select("listing_id", "prediction")


def save_and_reload_model(spark: SparkSession, source_dir: str,
                          params: B.BoostingParams = B.BoostingParams(), test_size: float = 0.2,
                          seed: int = 42, output_dir: str | None = None) -> DataFrame:
    """Train, store the model tables, reload them, and score every current
    listing from its raw values with both the trained model and the reloaded
    version.  One row per listing with both predictions and whether they agree."""
    out = output_dir or new_output_dir(spark, "save_and_reload_model")
    prepared = prepare(spark, source_dir, test_size, seed)
    data = prepared.data.select("listing_id", "split", "features", "label")
    model = B.fit_gbt(data.where(F.col("split") == "train"), [f for f, _ in prepared.positions], params)
    model_dir = os.path.join(out, "model")
    model_tables(spark, prepared, model.node_table(spark, MODEL_NAME, "1"), model_dir, MODEL_NAME, "1")
    reloaded = load_version(spark, model_dir, MODEL_NAME, "1")

    raw = L.current_listings(raw_listings(spark, source_dir))
    # The trained model scores the vectors of the training preparation.
    clean = L.clean_listings(raw)
    enc = E.encode_ordinal(clean, prepared.vocab, CATEGORICAL)
    vec = E.assemble_features(enc, prepared.positions, prepared.medians)
    original = B.predict_gbt(model, vec, out_col="original").select("listing_id", "original")
    again = score_raw(spark, raw, reloaded).withColumnRenamed("prediction", "reloaded")
    tol = F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("original"))
    # Not by broadcast: one side's scoring would have to end within the broadcast's time limit.
    return (original.join(again.hint("merge"), "listing_id")
            .withColumn("same", F.abs(F.col("original") - F.col("reloaded")) <= tol))


def train_regularized_gbt(spark: SparkSession, source_dir: str,
                          params: R.RegularizedParams = R.RegularizedParams(),
                          test_size: float = 0.2, seed: int = 42,
                          version: str = "regularized") -> DataFrame:
    """Fit the regularised learner (L1/L2 leaf penalties, split penalty,
    per-tree column sampling) on the train split of the prepared listings and
    return its node table, the form every scorer and explainer here reads."""
    prepared = prepare(spark, source_dir, test_size, seed)
    train = prepared.data.where(F.col("split") == "train").select("listing_id", "features", "label")
    fitted = R.fit_regularized_gbt(train, [f for f, _ in prepared.positions], params)
    return fitted.node_table(spark, MODEL_NAME, version)
