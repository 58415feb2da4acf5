"""Connected components of a graph given as pairs, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuator.llm.common import stored


def components(pairs: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns `node`, `root`.

    `pairs` holds two integer columns `a` and `b`.  Each round hangs every node's
    larger neighbours on the smallest one it knows (large star), then its smaller
    ones (small star), until nothing changes.  A round is two aggregations and two
    joins over pairs; no node's neighbours are gathered in one place.  Nodes that
    are their own root may be missing from the result.
    """
    stars = stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                   "links")
    before = None
    while True:
        stars = stored(_small_star(_large_star(stars)), "stars")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _lowest(stars: DataFrame) -> DataFrame:
    return stars.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))


def _large_star(stars: DataFrame) -> DataFrame:
    return (stars.join(_lowest(stars), F.col("b") == F.col("node"), "left")
            .select("a", F.coalesce("low", "b").alias("b")).distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    near = stars.join(_lowest(stars), F.col("a") == F.col("node"))
    return near.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                         F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("p")) \
        .select("p.a", "p.b").where("a > b").distinct()
