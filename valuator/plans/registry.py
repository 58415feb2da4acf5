"""Queries over the run, version, alias and tag tables of the model registry.

Every query handles all model names and runs in one pass; the registry tables
are small and of fixed size, so these are cheap aggregates and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.operators import registry as R
from valuator.operators import runs as RU
from valuator.plans.common import table


def _t(spark, source_dir, name):
    return table(spark, source_dir, name)


def latest_version(spark: SparkSession, source_dir: str, status: str | None = None) -> DataFrame:
    """The highest registered version of every model name, comparing versions as
    integers."""
    return R.latest_version(_t(spark, source_dir, "model_versions"), status)


def version_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each registered version's stored r2 and mape (latest logged value wins), 0 and
    999 when missing."""
    return (R.version_metrics(_t(spark, source_dir, "model_versions"),
                              _t(spark, source_dir, "run_metrics"))
            .select("name", "version", "run_id", "r2", "mape", "mae", "rmse"))


def quality_gate(spark: SparkSession, source_dir: str, min_r2: float = 0.75,
                 max_mape: float = 60.0) -> DataFrame:
    """Pass or fail of every registered version against inclusive bounds on stored R
    squared and MAPE; NaN fails."""
    return R.quality_gate(_t(spark, source_dir, "model_versions"),
                          _t(spark, source_dir, "run_metrics"), min_r2, max_mape)


def alias_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The version behind each alias of each model after replaying alias changes in
    sequence order."""
    return R.alias_state(_t(spark, source_dir, "alias_events"))


def version_tag_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current tags of every model version, a later write of the same key overwriting an
    earlier one."""
    return R.version_tag_state(_t(spark, source_dir, "version_tags"))


def champion_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods during which each version held the champion alias, with its stored
    metrics."""
    return R.champion_history(_t(spark, source_dir, "alias_events"),
                              _t(spark, source_dir, "model_versions"),
                              _t(spark, source_dir, "run_metrics"))


def select_champion(spark: SparkSession, source_dir: str, min_r2: float = 0.75,
                    max_mape: float = 60.0) -> DataFrame:
    """Every model's champion after gating: the highest passing ready version, else the
    current champion."""
    return R.select_champion(_t(spark, source_dir, "model_versions"),
                             _t(spark, source_dir, "run_metrics"),
                             _t(spark, source_dir, "alias_events"), min_r2, max_mape)


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per training run with its parameters, final metrics and split sizes: the
    runs table the gate reads."""
    return RU.run_summary(_t(spark, source_dir, "model_runs"), _t(spark, source_dir, "run_params"),
                          _t(spark, source_dir, "run_metrics"))


def runs_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finished runs of each experiment ranked by stored hold-out RMSE, with their other
    metrics and key parameters."""
    return RU.runs_leaderboard(_t(spark, source_dir, "model_runs"),
                               _t(spark, source_dir, "run_metrics"),
                               _t(spark, source_dir, "run_params"))


def learning_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validation RMSE of every run per boosting round logged, later logs of the same
    step winning."""
    return RU.learning_curves(_t(spark, source_dir, "run_metrics"))


def run_hyperparameters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed table of every run's parameters, for comparing configurations across runs."""
    return RU.run_hyperparameters(_t(spark, source_dir, "run_params"))


def model_signature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared inputs ('feature type' in position order) and output per version."""
    inputs = _t(spark, source_dir, "model_inputs").dropDuplicates(["name", "version", "feature"])
    return (inputs.groupBy("name", "version")
            .agg(F.sort_array(F.collect_list(F.struct("position", "feature", "input_type"))).alias("_i"))
            .select("name", "version",
                    F.array_join(F.transform("_i", lambda x: F.concat_ws(" ", x["feature"], x["input_type"])),
                                 ", ").alias("inputs"),
                    F.lit("predicted_price double").alias("output"),
                    F.size("_i").alias("n_inputs")))
