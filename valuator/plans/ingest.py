"""Incremental load of raw listings into the clean feature table.

The table lives in numbered snapshots under a target folder:
`snapshots/<n>/table` (one clean row per listing_id), `snapshots/<n>/seen`
(one row per distinct raw row ever loaded, by listing_id and a 128-bit row
hash) and `snapshots/<n>/load` (counts of the load).  A snapshot counts only
once its number is appended to `commits`, which is the last write of a load;
a load stopped half-way leaves an uncommitted snapshot that the next load
overwrites.  Loading the same rows again changes nothing, because both the
latest-row choice and the set of seen rows are idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.functions.numbers import is_unparseable, parse_int, parse_number
from valuator.operators import listings as L
from valuator.plans.common import raw_listings
from valuator.sources.tables import new_output_dir
from valuator.spec import CATEGORICAL

TABLE_COLUMNS = ["listing_id", *CATEGORICAL, "year", "car_age", "odometer", "price",
                 "price_missing", "posted_at", "ingested_at"]


def _row_hash(df: DataFrame) -> list:
    cols = [F.col(c) for c in df.columns]
    return [F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2"),
            F.crc32(F.to_json(F.struct(*cols)).cast("binary")).alias("_h3")]


def last_commit(spark: SparkSession, target: str) -> int | None:
    try:
        rows = spark.read.parquet(os.path.join(target, "commits")).agg(F.max("snapshot")).collect()
    except Exception as e:  # no commit has been written yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return None
        raise
    return rows[0][0]


def read_table(spark: SparkSession, target: str) -> DataFrame:
    n = last_commit(spark, target)
    if n is None:
        raise ValueError(f"no committed snapshot under {target}")
    return spark.read.parquet(os.path.join(target, "snapshots", str(n), "table"))


def upsert(spark: SparkSession, raw: DataFrame, target: str) -> int:
    """Merge raw listing rows into the table at `target`; returns the snapshot."""
    prev = last_commit(spark, target)
    snap = 0 if prev is None else prev + 1
    out = os.path.join(target, "snapshots", str(snap))

    seen_new = raw.select("listing_id", *_row_hash(raw))
    current_new = L.clean_listings(L.current_listings(raw)).select(*TABLE_COLUMNS)
    if prev is not None:
        base = os.path.join(target, "snapshots", str(prev))
        seen_new = seen_new.unionByName(spark.read.parquet(os.path.join(base, "seen")))
        current_new = current_new.unionByName(
            spark.read.parquet(os.path.join(base, "table")).select(*TABLE_COLUMNS))
    seen = seen_new.dropDuplicates(["listing_id", "_h1", "_h2", "_h3"])
    seen.write.mode("overwrite").parquet(os.path.join(out, "seen"))
    versions = (spark.read.parquet(os.path.join(out, "seen"))
                .groupBy("listing_id").agg(F.count(F.lit(1)).cast("int").alias("n_versions")))
    latest = L.current_listings(current_new)
    (latest.join(versions, "listing_id", "left")
     .select(*TABLE_COLUMNS, "n_versions")
     .write.mode("overwrite").parquet(os.path.join(out, "table")))

    year_bad = is_unparseable("year", parse_int("year"))
    odo_bad = is_unparseable("odometer", parse_number("odometer"))
    (raw.agg(F.count(F.lit(1)).alias("n_raw"),
             F.count_if(year_bad).alias("n_unparseable_year"),
             F.count_if(odo_bad).alias("n_unparseable_odometer"),
             F.count_if(year_bad | odo_bad).alias("n_rows_unparseable"))
     .withColumn("snapshot", F.lit(snap))
     .write.mode("overwrite").parquet(os.path.join(out, "load")))
    (spark.range(1).select(F.lit(snap).alias("snapshot"), F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(os.path.join(target, "commits")))
    return snap


def ingest_listings(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the listing table into a fresh (or the given) feature table and
    return the committed table."""
    target = target or new_output_dir(spark, "ingest_listings")
    upsert(spark, raw_listings(spark, source_dir), target)
    return read_table(spark, target)
