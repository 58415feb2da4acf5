"""Category vocabularies, ordinal encoding and float32 feature assembly.

A vocabulary is a table `(feature, value, code)`: each feature's distinct
cleaned values numbered from 0 in ascending code-point order.  Encoding is a
left join per feature; a value without a row gets -1.  Each join broadcasts the
vocabulary side only when its estimated size has been checked against a limit, and
otherwise falls back to a shuffle join (AQE splits skewed values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuator.sources.tables import shared_dir
from valuator.spec import CARS

# A feature's vocabulary is broadcast to every task when its estimated size
# (value bytes plus a fixed per-row overhead) is at most this many bytes.
BROADCAST_VOCAB_BYTES = 64 * 1024 * 1024
ROW_OVERHEAD_BYTES = 48


# Vocabularies of at most this many values per feature are numbered in one
# window partition per feature.  Larger ones are numbered by a range-partitioned
# rank, with at most about RANK_SLICE_VALUES values per task.
SINGLE_TASK_VOCAB = 1_000_000
RANK_SLICE_VALUES = 500_000


def fit_vocabulary(df: DataFrame, cols=CARS.categorical,
                   single_task_limit: int = SINGLE_TASK_VOCAB,
                   slice_values: int = RANK_SLICE_VALUES) -> DataFrame:
    """Number each column's distinct values in sorted order from 0.

    The distinct (feature, value) pairs are written once to the checkpoint
    folder; they are the vocabulary, never the input rows.  When every feature
    has at most `single_task_limit` values, a window partitioned by feature
    numbers them.  Otherwise the pairs are range-partitioned by
    (feature, value), each slice is numbered locally, and every slice adds the
    count of the same feature's values in the slices before it, so no task
    holds more than one slice however large a vocabulary grows.
    """
    shared_dir(df.sparkSession)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in cols
    ])).alias("x")).select("x.feature", "x.value").distinct() \
        .withColumn("_b", F.col("value").cast("binary")).checkpoint()
    # Binary order of UTF-8 equals code-point order.
    sizes = {r[0]: r[1] for r in long.groupBy("feature").count().collect()}
    if max(sizes.values(), default=0) <= single_task_limit:
        w = Window.partitionBy("feature").orderBy("_b")
        return long.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))
    n_slices = max(1, -(-sum(sizes.values()) // max(1, slice_values)))
    parts = (long.repartitionByRange(n_slices, "feature", "_b")
             .withColumn("_slice", F.spark_partition_id()).checkpoint())
    counts = sorted((r["_slice"], r["feature"], r["count"])
                    for r in parts.groupBy("_slice", "feature").count().collect())
    running, offsets = {}, []
    for slice_id, feature, n in counts:
        offsets.append((slice_id, feature, running.get(feature, 0)))
        running[feature] = running.get(feature, 0) + n
    # One row per (slice, feature): bounded by the slice count times the features.
    off = long.sparkSession.createDataFrame(offsets, "_slice int, feature string, _off bigint")
    w = Window.partitionBy("_slice", "feature").orderBy("_b")
    return (parts.join(F.broadcast(off), ["_slice", "feature"])
            .select("feature", "value",
                    (F.col("_off") + F.row_number().over(w) - 1).cast("int").alias("code")))


def vocab_sizes(vocab: DataFrame) -> dict:
    """Estimated bytes of each feature's vocabulary (one small aggregate)."""
    size = F.sum(F.octet_length("value") + F.lit(ROW_OVERHEAD_BYTES))
    return {r[0]: r[1] for r in vocab.groupBy("feature").agg(size.alias("bytes")).collect()}


def encode_ordinal(df: DataFrame, vocab: DataFrame, cols=CARS.categorical,
                   suffix: str = "_code", sizes: dict | None = None) -> DataFrame:
    """Add `<col><suffix>`: the vocabulary code of each value, -1 when unseen."""
    sizes = vocab_sizes(vocab) if sizes is None else sizes
    out = df
    for c in cols:
        v = (vocab.where(F.col("feature") == F.lit(c))
             .groupBy("value").agg(F.min("code").alias(f"_code_{c}"))
             .withColumnRenamed("value", f"_value_{c}"))
        if (sizes.get(c) or 0) <= BROADCAST_VOCAB_BYTES:
            v = F.broadcast(v)
        out = (out.join(v, out[c] == v[f"_value_{c}"], "left")
               .withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_code_{c}"), F.lit(-1)))
               .drop(f"_code_{c}", f"_value_{c}"))
    return out


def assemble_features(df: DataFrame, positions: list[tuple[str, str]],
                      fill: dict | None = None, suffix: str = "_code",
                      out_col: str = "features") -> DataFrame:
    """Build the float32 vector in position order.

    `positions` lists `(feature, kind)`; categoricals read `<feature><suffix>`,
    numerics read the column itself, filled from `fill` when missing.
    """
    fill = fill or {}
    elems = []
    for feat, kind in positions:
        if kind == "categorical":
            e = F.col(f"{feat}{suffix}")
        else:
            e = F.col(feat).cast("double")
            if fill.get(feat) is not None:
                e = F.coalesce(e, F.lit(float(fill[feat])))
        elems.append(e.cast("float"))
    return df.withColumn(out_col, F.array(*elems))


def feature_checks(df: DataFrame, positions: list[tuple[str, str]],
                   col: str = "features") -> DataFrame:
    """Per vector element: nulls, NaN, infinities and unseen (-1) codes."""
    aggs = []
    for i, (feat, kind) in enumerate(positions):
        x = F.col(col)[i]
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"inf{i}"),
            (F.count_if(x == F.lit(-1.0)) if kind == "categorical"
             else F.lit(0).cast("bigint")).alias(f"u{i}"),
        ]
    row = df.agg(*aggs)
    per = [F.struct(
        F.lit(i).alias("position"), F.lit(feat).alias("feature"),
        F.col(f"n{i}").alias("n_null"), F.col(f"nan{i}").alias("n_nan"),
        F.col(f"inf{i}").alias("n_inf"), F.col(f"u{i}").alias("n_unseen"),
        ((F.col(f"n{i}") + F.col(f"nan{i}") + F.col(f"inf{i}")) == 0).alias("ok"),
    ) for i, (feat, _) in enumerate(positions)]
    return row.select(F.explode(F.array(*per)).alias("r")).select("r.*")
