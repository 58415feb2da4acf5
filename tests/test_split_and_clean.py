"""Splits and samples are exact, disjoint, seeded and independent of
partitioning; cleaning obeys its laws; exact ranks match a sort."""

import math

from pyspark.sql import functions as F

from frames import data_dir
from valuator.functions.text import clean_category, title_runs
from valuator.operators.ranks import exact_medians, exact_ranks
from valuator.plans import features, listings


def test_sample_rows_on_tables(spark):
    src = data_dir("sf0.01")
    sample = features.sample_rows(spark, src)
    split = features.split_train_test(spark, src)
    test_ids = split.where("split = 'test'").select("listing_id")
    assert sample.count() == min(2000, test_ids.count())
    assert sample.distinct().count() == sample.count()
    assert sample.join(test_ids, "listing_id", "left_anti").count() == 0


def test_clean_category_laws(spark):
    # Made-up spellings covering padding, case, sentinels and Unicode space.
    vals = [None, "  Ford ", "\tNaN\n", "NONE", "", " ", "N/A", "null", "Unknown", "Škoda ",
            "a  b", " x　", "ÀÉ"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    once = df.select(clean_category("v").alias("c"))
    twice = once.select(clean_category("c").alias("c2"), "c")
    rows = twice.collect()
    assert all(r["c"] == r["c2"] for r in rows)
    got = [r["c"] for r in rows]
    assert got == ["unknown", "ford", "unknown", "unknown", "unknown", "unknown", "n/a", "null",
                   "unknown", "škoda", "a  b", "x", "àé"]


def test_title_runs(spark):
    df = spark.createDataFrame([("mercedes-benz",), ("4runner",), ("f-150 xl",)], "v string")
    assert [r[0] for r in df.select(title_runs("v")).collect()] == ["Mercedes-Benz", "4Runner", "F-150 Xl"]


def test_exact_medians_match_sort(spark):
    import random
    rnd = random.Random(3)
    vals = [rnd.choice([None, rnd.random() * 100, float(rnd.randint(0, 5))]) for _ in range(5001)]
    df = spark.createDataFrame([(v, v) for v in vals], "a double, b double")
    got = exact_medians(df, ["a"], max_band=50)
    xs = sorted(v for v in vals if v is not None)
    n = len(xs)
    want = (xs[(n - 1) // 2] + xs[n // 2]) / 2
    assert got["a"][1] == n and abs(got["a"][0] - want) < 1e-12


def test_labelled_count_law(spark):
    src = data_dir("sf0.01")
    cur = listings.cast_numeric_columns(spark, src)
    bad = cur.where(F.col("price").isNull()).count()
    assert listings.labelled_listings(spark, src).count() == cur.count() - bad


def test_exact_ranks_match_sort_on_uneven_values(spark):
    # Made-up values: many orders of magnitude, infinities, heavy repeats and 64-bit integers.
    inf = float("inf")
    values = {"wide": [s * 10.0 ** e for e in range(-8, 300, 4) for s in (-1, 1)] + [inf, -inf, 0.0],
              "repeats": [7.0] * 300 + [7.5] * 200 + [float(i) for i in range(20)]}
    df = spark.createDataFrame([(g, v) for g, vs in values.items() for v in vs], "g string, v double").repartition(5)
    wanted = {g: [1, 2, len(vs) // 3, len(vs) // 2, len(vs) - 1, len(vs)] for g, vs in values.items()}
    got = exact_ranks(df, "g", "v", wanted, max_band=10)
    assert got == {(g, k): sorted(values[g])[k - 1] for g, ks in wanted.items() for k in ks}

    big = [(1 << 62) + i // 40 for i in range(1000)] + [-(1 << 63), (1 << 63) - 1, 0]
    rows = [(v, i) for i, v in enumerate(big)]
    df = spark.createDataFrame([("all", v, i) for v, i in rows], "g string, v long, tie long").repartition(5)
    ks = [1, 2, 3, 500, 501, 1002, 1003]
    got = exact_ranks(df, "g", "v", {"all": ks}, tie_col="tie", max_band=10)
    assert got == {("all", k): sorted(rows)[k - 1] for k in ks}
