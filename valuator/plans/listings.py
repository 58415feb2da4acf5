"""Queries over the raw listing table: typing, cleaning, imputation, profiling."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.functions.text import clean_category
from valuator.operators import listings as L
from valuator.operators.comparables import recent_medians
from valuator.operators.ranks import exact_medians
from valuator.plans.common import clean_current, current, raw_listings
from valuator.spec import CATEGORICAL, NUMERIC, UNKNOWN


def cast_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """year/car_age/odometer/price of current listings as numbers, plus n_bad."""
    return (L.cast_numeric(current(spark, source_dir))
            .select("listing_id", "year", "car_age", "odometer", "price", "n_bad"))


def normalize_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine categories of current listings under the training rule."""
    return L.normalize_categories(current(spark, source_dir)).select("listing_id", *CATEGORICAL)


def normalize_categories_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings under the smoke-test scoring rule (no sentinel mapping,
    missing numbers as 0)."""
    return (L.normalize_for_scoring(current(spark, source_dir))
            .select("listing_id", *CATEGORICAL, *NUMERIC))


def _typed_numerics(spark, source_dir) -> DataFrame:
    return L.cast_numeric(current(spark, source_dir)).select(*NUMERIC)


def impute_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median per numeric feature, with how many values it would fill."""
    nums = _typed_numerics(spark, source_dir).persist()
    try:
        total = nums.count()
        med = exact_medians(nums, list(NUMERIC))
    finally:
        nums.unpersist()
    rows = []
    for c in NUMERIC:
        m, n = med[c]
        if m is None:
            raise ValueError(f"column {c} has no values to take a median of")
        rows.append((c, float(m), int(n), int(total - n)))
    return spark.createDataFrame(rows, "feature string, median double, n_present bigint, n_filled bigint")


def impute_median_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per numeric feature from a mergeable quantile sketch."""
    nums = _typed_numerics(spark, source_dir)
    long = nums.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in NUMERIC
    ])).alias("x")).select("x.*")
    return (long.groupBy("feature")
            .agg(F.percentile_approx("v", 0.5, accuracy).alias("median_approx"),
                 F.count("v").alias("n_present")))


def labelled_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current listings with a usable price label."""
    return L.labelled(L.cast_numeric(current(spark, source_dir))).select("listing_id", "price")


def listing_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: nulls, sentinel spellings, padded and upper-case text and
    unparseable numbers, to see which cleaning rules the data needs."""
    return L.quality_report(raw_listings(spark, source_dir))


def dedupe_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listing_id: raw rows, exact repeats and superseded versions, and which row
    the latest-version upsert keeps."""
    return L.dedupe_report(raw_listings(spark, source_dir))


def late_listings(spark: SparkSession, source_dir: str, max_delay_days: float = 7.0) -> DataFrame:
    """Listings ingested long after they were posted, which an incremental load keyed on
    posting time would miss."""
    return L.late_arrivals(raw_listings(spark, source_dir), max_delay_days * 24.0)


def vocabulary_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct cleaned values per feature, over all and over labelled current
    listings, with the most frequent value and its share."""
    clean = clean_current(spark, source_dir)
    long = clean.select(
        (~F.col("price_missing")).alias("_lab"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                            for c in CATEGORICAL])).alias("x"))
    per_value = long.groupBy("x.feature", "x.value").agg(
        F.count(F.lit(1)).alias("cnt"), F.max("_lab").alias("lab"))
    n_rows = clean.count()
    return per_value.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if("lab").alias("n_labelled"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value"))).alias("_top"),
    ).select("feature", "n_all", "n_labelled", F.col("_top.value").alias("top_value"),
             (-F.col("_top.neg") / F.lit(float(max(n_rows, 1)))).alias("top_share"))


def approx_distinct_values(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct cleaned values per brand and feature over
    all raw rows; sketches merge map-side, so a dominant brand costs no more."""
    raw = L.normalize_categories(raw_listings(spark, source_dir))
    others = [c for c in CATEGORICAL if c != "manufacturer"]
    agg = raw.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.approx_count_distinct(c, rsd).alias(c) for c in others])
    return agg.select("manufacturer", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_distinct_approx")) for c in others
    ])).alias("x")).select("manufacturer", "x.feature", "x.n_distinct_approx", "n_rows")


def listing_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder prices (0 to 9) and absurd ones (above 10^8) per manufacturer: how many
    there are, what they do to the mean price, and which share of all squared distance
    from the overall mean they hold, the error that training tries hardest to reduce."""
    rows = L.labelled(current(spark, source_dir)).select(clean_category("manufacturer").alias("manufacturer"), "price")
    mean, squares = rows.agg(F.avg("price"), F.var_pop("price") * F.count("price")).first()
    price = F.col("price")
    placeholder, extreme = price.between(0, 9), price > 1e8
    distance = F.pow(price - F.lit(mean), 2)
    return rows.groupBy("manufacturer").agg(
        F.count("*").alias("n_labelled"), F.count_if(placeholder).alias("n_placeholder"), F.count_if(extreme).alias("n_extreme"),
        F.avg("price").alias("mean_price"), F.avg(F.when(~(placeholder | extreme), price)).alias("mean_price_kept"),
        F.try_divide(F.sum(F.when(placeholder | extreme, distance).otherwise(0.0)), F.lit(squares)).alias("squared_error_share"))


def comparable_prices(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Market price of each current listing: the median price of the same make and model,
    at most a year apart, posted in the `days` before it.

    Cars are dealt out by make, model, year and period of `days`; each offer is a
    comparable in its own period and the next one, for its own year and those beside it.
    So even the most traded model is spread over many tasks.
    """
    micros = days * 86_400_000_000
    cars = L.clean_listings(current(spark, source_dir)).withColumns(
        {"at": F.unix_micros("posted_at"), "year": F.col("year").cast("long")})
    known = (F.col("manufacturer") != UNKNOWN) & (F.col("model") != UNKNOWN) & F.col("year").isNotNull()
    keys = ["manufacturer", "model", "year", "period"]
    period = F.floor(F.col("at") / F.lit(micros))
    asked = cars.where(known).withColumn("period", period).select(*keys, "at", "listing_id", F.lit(None).cast("double").alias("offer"))
    near = F.array(*[F.struct((F.col("year") + y).alias("year"), (period + later).alias("period")) for y in (-1, 0, 1) for later in (0, 1)])
    offers = L.labelled(cars.where(known)).select(F.inline(near), "manufacturer", "model", "at", F.col("price").alias("offer")).select(
        *keys, "at", F.lit(None).cast("long").alias("listing_id"), "offer")
    valued = (asked.unionByName(offers).repartition(*keys).sortWithinPartitions(*keys, "at")
              .mapInArrow(partial(recent_medians, span=micros), "listing_id long, n_comparables long, market_price double"))
    return (current(spark, source_dir).select("listing_id", "price")
            .join(valued, "listing_id", "left")
            .select("listing_id", "price", F.coalesce("n_comparables", F.lit(0)).alias("n_comparables"), "market_price"))
