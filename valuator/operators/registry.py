"""Model registry queries over plain tables.

Tables: model_versions(name, version, run_id, status, source, created_at),
run_metrics(run_id, key, value, step, logged_at),
alias_events(seq, name, alias, version, action, changed_at) and
version_tags(seq, name, version, key, value, changed_at).
Version text is compared as an integer ('10' > '9').  Every query handles all
model names in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuator.functions.text import strip_ws

MISSING_R2 = 0.0
MISSING_MAPE = 999.0


def version_number(c="version"):
    """Integer value of version text, null when it is not an integer."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("decimal(38,0)"))


def distinct_versions(versions: DataFrame) -> DataFrame:
    return versions.dropDuplicates(["name", "version"])


def latest_metric_values(metrics: DataFrame, step: int | None = 0,
                         exclude=("validation-rmse",)) -> DataFrame:
    """(run_id, key, value): per key the row with the latest logged_at, ties to
    the larger value (NaN is the largest), restricted to one step."""
    m = metrics
    if step is not None:
        m = m.where(F.col("step") == step)
    if exclude:
        m = m.where(~F.col("key").isin(*exclude))
    return (m.groupBy("run_id", "key")
            .agg(F.max(F.struct("logged_at", "value")).alias("_m"))
            .select("run_id", "key", F.col("_m.value").alias("value")))


def run_metric_table(metrics: DataFrame, keys=("r2", "mape", "mae", "rmse")) -> DataFrame:
    """One row per run with the given step-0 metrics as columns."""
    latest = latest_metric_values(metrics).where(F.col("key").isin(*keys))
    return latest.groupBy("run_id").agg(*[
        F.max(F.when(F.col("key") == k, F.struct(F.col("value").alias("v")))).getField("v").alias(k)
        for k in keys
    ])


def latest_version(versions: DataFrame, status: str | None = None) -> DataFrame:
    """Per name, the version with the largest integer value (optionally of one status)."""
    v = distinct_versions(versions).withColumn("_num", version_number())
    v = v.where(F.col("_num").isNotNull())
    if status is not None:
        v = v.where(F.col("status") == status)
    return (v.groupBy("name")
            .agg(F.max(F.struct("_num", "version", "run_id", "status", "source", "created_at")).alias("_l"))
            .select("name", "_l.version", "_l.run_id", "_l.status", "_l.source", "_l.created_at"))


def version_metrics(versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each version's stored metrics; missing r2 is 0 and missing mape 999."""
    runs = run_metric_table(metrics)
    v = distinct_versions(versions).select("name", "version", "run_id", "status")
    joined = v.join(runs, "run_id", "left")
    return joined.select(
        "name", "version", "run_id",
        F.coalesce(F.col("r2"), F.lit(MISSING_R2)).alias("r2"),
        F.coalesce(F.col("mape"), F.lit(MISSING_MAPE)).alias("mape"),
        "mae", "rmse", "status",
    )


def gate_columns(min_r2: float, max_mape: float):
    r2, mape = F.col("r2"), F.col("mape")
    r2_ok = F.coalesce(~F.isnan(r2) & (r2 >= F.lit(float(min_r2))), F.lit(False))
    mape_ok = F.coalesce(~F.isnan(mape) & (mape <= F.lit(float(max_mape))), F.lit(False))
    ready = F.coalesce(F.col("status") == "READY", F.lit(False))
    return r2_ok, mape_ok, ready


def quality_gate(versions: DataFrame, metrics: DataFrame,
                 min_r2: float = 0.75, max_mape: float = 60.0) -> DataFrame:
    """Inclusive bounds on stored R2 and MAPE; NaN fails; the version must be READY."""
    vm = version_metrics(versions, metrics)
    r2_ok, mape_ok, ready = gate_columns(min_r2, max_mape)
    return vm.select("name", "version", "r2", "mape",
                     r2_ok.alias("r2_ok"), mape_ok.alias("mape_ok"), ready.alias("ready"),
                     (r2_ok & mape_ok & ready).alias("passed"))


def alias_state(events: DataFrame) -> DataFrame:
    """Replay alias events by seq; the last event of each (name, alias) decides."""
    last = (events.groupBy("name", "alias")
            .agg(F.max(F.struct("seq", "action", "version", "changed_at")).alias("_e")))
    return (last.where(F.col("_e.action") == "set")
            .select("name", "alias", "_e.version", "_e.seq", "_e.changed_at"))


def version_tag_state(tags: DataFrame) -> DataFrame:
    """Current tags: per (name, version, key) the write with the largest seq."""
    return (tags.groupBy("name", "version", "key")
            .agg(F.max(F.struct("seq", "value")).alias("_t"))
            .select("name", "version", "key", "_t.value", "_t.seq"))


def champion_history(events: DataFrame, versions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each period a version held the champion alias, with its stored metrics."""
    champ = events.where(F.col("alias") == "champion")
    w = Window.partitionBy("name").orderBy("seq")
    periods = (champ.withColumn("valid_to", F.lead("changed_at").over(w))
               .where(F.col("action") == "set")
               .select("name", "seq", "version", F.col("changed_at").alias("valid_from"), "valid_to"))
    vm = version_metrics(versions, metrics).select("name", "version", "r2", "mape")
    return (periods.join(vm, ["name", "version"], "left")
            .select("name", "seq", "version", "valid_from", "valid_to",
                    F.coalesce(F.col("r2"), F.lit(MISSING_R2)).alias("r2"),
                    F.coalesce(F.col("mape"), F.lit(MISSING_MAPE)).alias("mape")))


def current_champions(events: DataFrame) -> DataFrame:
    return (alias_state(events).where(F.col("alias") == "champion")
            .select("name", F.col("version").alias("champion")))


def gate_latest(versions: DataFrame, metrics: DataFrame,
                min_r2: float = 0.75, max_mape: float = 60.0) -> DataFrame:
    """The latest version of every name (any status) with its gate result."""
    latest = latest_version(versions).select("name", "version", "run_id", "status")
    runs = run_metric_table(metrics)
    g = latest.join(runs, "run_id", "left").select(
        "name", "version", "status",
        F.coalesce(F.col("r2"), F.lit(MISSING_R2)).alias("r2"),
        F.coalesce(F.col("mape"), F.lit(MISSING_MAPE)).alias("mape"))
    r2_ok, mape_ok, ready = gate_columns(min_r2, max_mape)
    return g.withColumn("passed", r2_ok & mape_ok & ready)


def select_champion(versions: DataFrame, metrics: DataFrame, events: DataFrame,
                    min_r2: float = 0.75, max_mape: float = 60.0) -> DataFrame:
    """The gated latest version when it passes, else the current champion."""
    g = gate_latest(versions, metrics, min_r2, max_mape)
    return (g.join(current_champions(events), "name", "left")
            .select("name", F.col("version").alias("latest"),
                    F.when(F.col("passed"), F.col("version")).otherwise(F.col("champion")).alias("champion"),
                    F.col("passed").alias("changed")))
