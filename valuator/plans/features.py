"""Queries that encode, assemble, split and sample the prepared data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.operators import encoding as E
from valuator.operators import listings as L
from valuator.operators import sampling as S
from valuator.operators.ranks import exact_medians
from valuator.plans.common import (
    assemble_for, clean_current, load_version, raw_listings, table,
)
from valuator.sources.tables import written_once
from valuator.spec import CATEGORICAL, DEFAULT_MODEL, DEFAULT_VERSION, FEATURES, NUMERIC


def labelled_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.labelled(clean_current(spark, source_dir))


def fit_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of each feature's cleaned values over labelled current listings."""
    return E.fit_vocabulary(labelled_clean(spark, source_dir), CATEGORICAL)


def encode_ordinal(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                   version: str = DEFAULT_VERSION) -> DataFrame:
    """Cleaned categories of current listings replaced by a stored version's codes (-1
    when the value is not in its vocabulary)."""
    stored = load_version(spark, source_dir, name, version)
    enc = E.encode_ordinal(clean_current(spark, source_dir), stored.vocab, CATEGORICAL,
                           sizes=stored.vocab_sizes)
    return enc.select("listing_id", *[f"{c}_code" for c in CATEGORICAL])


def assemble_features(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                      version: str = DEFAULT_VERSION) -> DataFrame:
    """Each current listing's float32 feature vector for a stored version: nine codes,
    then year, car_age and odometer filled from the version's fill values."""
    stored = load_version(spark, source_dir, name, version)
    asm = assemble_for(clean_current(spark, source_dir), stored)
    return asm.select("listing_id", "features", F.col("price").alias("label"))


def validate_features(spark: SparkSession, source_dir: str, name: str = DEFAULT_MODEL,
                      version: str = DEFAULT_VERSION) -> DataFrame:
    """Per vector position: nulls, NaN, infinities and unseen codes in a version's
    assembled vectors, checked before training or scoring."""
    stored = load_version(spark, source_dir, name, version)
    asm = assemble_for(clean_current(spark, source_dir), stored)
    return E.feature_checks(asm, stored.model.positions)


def unseen_category_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of current listings whose cleaned value is missing from each stored
    vocabulary.  Value counts are joined to the vocabulary on (feature, value):
    unseen = all - seen, so no version x value product is ever formed."""
    clean = clean_current(spark, source_dir)
    n = clean.count()
    counts = (clean.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORICAL
    ])).alias("x")).groupBy("x.feature", "x.value").agg(F.count(F.lit(1)).alias("cnt")))
    vocab = table(spark, source_dir, "model_vocab").dropDuplicates(["name", "version", "feature", "value"])
    seen = (vocab.join(counts, ["feature", "value"])
            .groupBy("name", "version", "feature").agg(F.sum("cnt").alias("n_seen")))
    combos = (vocab.select("name", "version").distinct()
              .select("name", "version", F.explode(F.array(*[F.lit(c) for c in CATEGORICAL])).alias("feature")))
    return (combos.join(seen, ["name", "version", "feature"], "left")
            .select("name", "version", "feature",
                    (F.lit(n) - F.coalesce("n_seen", F.lit(0))).cast("bigint").alias("n_unseen"))
            .withColumn("share", F.col("n_unseen") / F.lit(float(max(n, 1)))))


def split_labelled(spark: SparkSession, source_dir: str, test_size: float = 0.2,
                   seed: int = 42) -> DataFrame:
    return S.split_train_test(labelled_clean(spark, source_dir), "listing_id", test_size, seed)


def split_train_test(spark: SparkSession, source_dir: str, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded, exact-size train/test assignment of labelled current listings that does
    not depend on how the rows are partitioned."""
    return split_labelled(spark, source_dir, test_size, seed).select("listing_id", "split")


def sample_rows(spark: SparkSession, source_dir: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded sample of n test rows without replacement (a bounded top-n by salted
    hash), the explanation workload."""
    test = split_labelled(spark, source_dir, seed=seed).where(F.col("split") == "test")
    return S.sample_exact(test.select("listing_id"), "listing_id", n, seed)


def input_example(spark: SparkSession, source_dir: str, n: int = 5, seed: int = 42,
                  name: str = DEFAULT_MODEL, version: str = DEFAULT_VERSION) -> DataFrame:
    """Five train rows, cleaned (no imputation) and as the version's vectors."""
    train = split_labelled(spark, source_dir, seed=seed).where(F.col("split") == "train")
    picked = S.input_example(train, "listing_id", n, seed)
    stored = load_version(spark, source_dir, name, version)
    return assemble_for(picked, stored).select("listing_id", *FEATURES, "features")


def fit_on_train_only(spark: SparkSession, source_dir: str, test_size: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """Vectors whose medians and vocabulary come from the train split only."""
    labelled = written_once(labelled_clean(spark, source_dir), "labelled-listings")
    split = S.split_train_test(labelled, "listing_id", test_size, seed)
    train = split.where(F.col("split") == "train")
    med = exact_medians(train, list(NUMERIC))
    vocab = E.fit_vocabulary(train, CATEGORICAL)
    enc = E.encode_ordinal(split, vocab, CATEGORICAL)
    positions = [(c, "categorical") for c in CATEGORICAL] + [(c, "numeric") for c in NUMERIC]
    out = E.assemble_features(enc, positions, {c: med[c][0] for c in NUMERIC})
    return out.select("listing_id", "split", "features")


def dataset_shape(spark: SparkSession, source_dir: str, test_size: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Rows per scope (raw, current, labelled, train, test) and the feature count."""
    raw_n = raw_listings(spark, source_dir).count()
    clean = clean_current(spark, source_dir)
    cur_n = clean.count()
    split = S.split_train_test(L.labelled(clean), "listing_id", test_size, seed)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    lab_n = sum(counts.values())
    rows = [("raw", raw_n), ("current", cur_n), ("labelled", lab_n),
            ("train", counts.get("train", 0)), ("test", counts.get("test", 0))]
    return spark.createDataFrame([(s, int(n), len(FEATURES)) for s, n in rows],
                                 "scope string, n_rows bigint, n_features int")
