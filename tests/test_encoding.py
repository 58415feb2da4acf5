"""Vocabulary numbering: the single-task and the range-partitioned paths agree."""

import random

from pyspark.sql import functions as F

from valuator.operators import encoding as E


def test_range_partitioned_codes_equal_single_task_codes(spark):
    rnd = random.Random(7)
    # Made-up category values: one feature with many values, one hot value, odd text.
    rows = []
    for i in range(3000):
        rows.append((f"m{rnd.randrange(900):04d}" if i % 3 else "hot", rnd.choice(["a", "b", "B", "é", ""])))
    rows += [("Zeta", "ü"), ("éclair", "a"), ("  pad", "b")]
    df = spark.createDataFrame(rows, "model string, fuel string").repartition(5)
    one = E.fit_vocabulary(df, ["model", "fuel"])
    many = E.fit_vocabulary(df, ["model", "fuel"], single_task_limit=0, slice_values=37)
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in many.collect())
    assert a == b
    for feature in ("model", "fuel"):
        got = [r["value"] for r in many.where(F.col("feature") == feature).orderBy("code").collect()]
        assert got == sorted(got, key=lambda v: v.encode("utf-8"))
        codes = [r["code"] for r in many.where(F.col("feature") == feature).collect()]
        assert sorted(codes) == list(range(len(codes)))
