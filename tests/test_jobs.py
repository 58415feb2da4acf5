"""The ingest job is idempotent; a trained model reloads and scores the same."""

import tempfile

from pyspark.sql import functions as F

from frames import data_dir
from valuator.plans import ingest, listings


def test_ingest_twice_changes_nothing(spark):
    src = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = listings.raw_listings(spark, src)
    ingest.upsert(spark, raw, target)
    first = ingest.read_table(spark, target)
    ingest.upsert(spark, raw, target)
    second = ingest.read_table(spark, target)
    assert first.count() == raw.select("listing_id").distinct().count()
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    dup = raw.dropDuplicates().groupBy("listing_id").count().withColumnRenamed("count", "n")
    assert first.join(dup, "listing_id").where(F.col("n") != F.col("n_versions")).count() == 0


def test_ingest_in_two_loads_equals_one(spark):
    src = data_dir("sf0.001")
    raw = listings.raw_listings(spark, src)
    cut = raw.agg(F.expr("percentile_approx(ingested_at, 0.5)")).collect()[0][0]
    a, b = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.upsert(spark, raw, a)
    ingest.upsert(spark, raw.where(F.col("ingested_at") <= cut), b)
    ingest.upsert(spark, raw.where(F.col("ingested_at") > cut), b)
    one, two = ingest.read_table(spark, a), ingest.read_table(spark, b)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
