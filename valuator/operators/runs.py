"""Training-run tables: summaries, leaderboards, curves and typed parameters.

Tables: model_runs(run_id, experiment, run_name, status, started_at, ended_at),
run_params(run_id, key, value) and run_metrics(run_id, key, value, step, logged_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuator.functions.numbers import parse_number
from valuator.functions.text import strip_ws
from valuator.operators.registry import latest_metric_values

INT_PARAMS = ("max_depth", "n_estimators", "train_size", "test_size")
FLOAT_PARAMS = ("learning_rate", "subsample", "colsample_bytree", "min_child_weight",
                "gamma", "reg_alpha", "reg_lambda")


def param_int(c):
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("long"))


def param_double(c):
    d = parse_number(c)
    return F.when(~F.isnan(d), d)


def _param_maps(params: DataFrame) -> DataFrame:
    # One map per run; a run's parameter list is bounded by the trainer's options.
    return (params.dropDuplicates(["run_id", "key"]).groupBy("run_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params")))


def run_summary(runs: DataFrame, params: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per run: parameter map, final metric map, last validation RMSE, split sizes."""
    pm = _param_maps(params)
    mm = (latest_metric_values(metrics).groupBy("run_id")
          .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics")))
    curve = (metrics.where(F.col("key") == "validation-rmse")
             .groupBy("run_id")
             .agg(F.max(F.struct("step", "logged_at", "value")).alias("_c"))
             .select("run_id", F.col("_c.value").alias("final_validation_rmse")))
    empty_s = F.create_map().cast("map<string,string>")
    empty_d = F.create_map().cast("map<string,double>")
    out = (runs.select("run_id", "experiment", "status")
           .join(pm, "run_id", "left").join(mm, "run_id", "left").join(curve, "run_id", "left"))
    return out.select(
        "run_id", "experiment", "status",
        F.coalesce("params", empty_s).alias("params"),
        F.coalesce("metrics", empty_d).alias("metrics"),
        "final_validation_rmse",
        param_int(F.col("params")["train_size"]).alias("n_train"),
        param_int(F.col("params")["test_size"]).alias("n_test"),
    )


def runs_leaderboard(runs: DataFrame, metrics: DataFrame, params: DataFrame) -> DataFrame:
    """Finished runs ranked by stored hold-out RMSE within each experiment."""
    keys = ("rmse", "mae", "r2", "mape")
    m = (latest_metric_values(metrics).where(F.col("key").isin(*keys))
         .groupBy("run_id").agg(*[
             F.max(F.when(F.col("key") == k, F.struct(F.col("value").alias("v")))).getField("v").alias(k)
             for k in keys]))
    p = (params.where(F.col("key").isin("max_depth", "learning_rate"))
         .groupBy("run_id").agg(
             F.max(F.when(F.col("key") == "max_depth", F.col("value"))).alias("max_depth"),
             F.max(F.when(F.col("key") == "learning_rate", F.col("value"))).alias("learning_rate")))
    fin = (runs.where(F.col("status") == "FINISHED").select("run_id", "experiment")
           .join(m, "run_id").where(F.col("rmse").isNotNull() & ~F.isnan("rmse"))
           .join(p, "run_id", "left"))
    w = Window.partitionBy("experiment").orderBy("rmse", "run_id")
    return fin.select("experiment", F.row_number().over(w).alias("rank"), "run_id",
                      "rmse", "mae", "r2", "mape", "max_depth", "learning_rate")


def learning_curves(metrics: DataFrame) -> DataFrame:
    """Validation RMSE per (run, step), latest write wins, with the step-to-step gain."""
    c = (metrics.where(F.col("key") == "validation-rmse")
         .groupBy("run_id", "step")
         .agg(F.max(F.struct("logged_at", "value")).alias("_v"))
         .select("run_id", "step", F.col("_v.value").alias("rmse")))
    w = Window.partitionBy("run_id").orderBy("step")
    return c.withColumn("improvement", F.lag("rmse").over(w) - F.col("rmse"))


def run_hyperparameters(params: DataFrame) -> DataFrame:
    """Typed parameter columns per run; null when absent or unparseable."""
    p = params.dropDuplicates(["run_id", "key"])
    aggs = [F.max(F.when(F.col("key") == k, F.col("value"))).alias(k)
            for k in INT_PARAMS + FLOAT_PARAMS]
    wide = p.groupBy("run_id").agg(*aggs)
    typed = wide.select(
        "run_id",
        param_int("max_depth").try_cast("int").alias("max_depth"),
        param_int("n_estimators").try_cast("int").alias("n_estimators"),
        param_int("train_size").alias("train_size"),
        param_int("test_size").alias("test_size"),
        *[param_double(k).alias(k) for k in FLOAT_PARAMS],
    )
    return typed.withColumn(
        "test_fraction",
        F.col("test_size") / (F.col("train_size") + F.col("test_size")))
