"""Comparing how a value is distributed in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_counts(counts: DataFrame, keys: list[str], value: str = "value", n: str = "n") -> DataFrame:
    """Add `below`: the sum of `n` over all lower values with the same keys.

    `counts` has one row per keys and value.  Rows are dealt out by ranges of keys and
    value; each range is summed on its own and starts from what the ranges before it
    hold, so a key with very many values is spread over many tasks.
    """
    spread = counts.repartitionByRange(*keys, value).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy(*keys, "range").agg(F.sum(n).alias("held")).select(
        *keys, "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*keys, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (spread.join(starts, [*keys, "range"])
            .withColumn("below", F.col("start") + F.coalesce(F.sum(n).over(within), F.lit(0))).drop("range", "start"))


def number_distance(groups: DataFrame, baseline: DataFrame, keys: list[str], feature: str = "feature") -> DataFrame:
    """Largest difference between the cumulative distributions of each group and of the baseline.

    `groups` (keys, feature, value, n) and `baseline` (feature, value, n) hold counts of
    each value.  A group's distribution only steps at its own values, so the difference is
    largest at one of them or just below it.  Groups without values, or with a baseline
    without any, have no row.
    """
    own = [*keys, feature]
    asked = (baseline.select(feature, "value", "n").unionByName(groups.select(feature, "value", F.lit(0).cast("long").alias("n")))
             .groupBy(feature, "value").agg(F.sum("n").alias("n")))
    base = running_counts(asked, [feature]).select(feature, "value", F.col("n").alias("base_n"), F.col("below").alias("base_below"))
    totals = groups.groupBy(*own).agg(F.sum("n").alias("total")).join(
        baseline.groupBy(feature).agg(F.sum("n").alias("base_total")), feature)
    below, base_below = F.col("below") / F.col("total"), F.col("base_below") / F.col("base_total")
    upto = (F.col("below") + F.col("n")) / F.col("total")
    base_upto = (F.col("base_below") + F.col("base_n")) / F.col("base_total")
    return (running_counts(groups, own).join(base, [feature, "value"]).join(totals, own)
            .groupBy(*own).agg(F.max(F.greatest(F.abs(below - base_below), F.abs(upto - base_upto))).alias("distance")))


def category_distance(groups: DataFrame, baseline: DataFrame, keys: list[str], feature: str = "feature") -> DataFrame:
    """Half the sum of differences between the shares that values have in each group and in the baseline.

    That is 1 less what both shares have in common, so only values of the group are looked up.
    """
    own = [*keys, feature]
    totals = groups.groupBy(*own).agg(F.sum("n").alias("total"))
    base = baseline.join(baseline.groupBy(feature).agg(F.sum("n").alias("base_total")), feature).select(
        feature, "value", (F.col("n") / F.col("base_total")).alias("base_share"))
    common = F.least(F.col("n") / F.col("total"), F.coalesce("base_share", F.lit(0.0)))
    return (groups.join(totals, own).join(base, [feature, "value"], "left")
            .groupBy(*own).agg(F.greatest(F.lit(0.0), 1 - F.sum(common)).alias("distance")))
