"""Raw listing table -> current, cleaned, typed rows, and profiles of its dirt.

A listing can arrive several times: exact repeats of a row and later versions
(same listing_id, later ingested_at).  The current row of a listing is the one
with the latest ingested_at; ties between distinct rows are broken by the
remaining columns so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuator.functions.numbers import (
    clean_double, finite, is_unparseable, parse_number, truncate_int,
)
from valuator.functions.text import (
    clean_category, clean_category_scoring, has_edge_space, strip_ws,
)
from valuator.spec import CARS, SENTINEL_SPELLINGS, FeatureSpec


def current_listings(raw: DataFrame, key: str = "listing_id",
                     order: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the latest `order` value.

    A max over a struct led by `order` is a partial (map-side) aggregate, so a
    hot key is combined inside each task before the shuffle.
    """
    others = [c for c in raw.columns if c not in (key, order)]
    picked = raw.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_r"))
    return picked.select(key, *[F.col("_r")[c].alias(c) for c in raw.columns if c != key])


def cast_numeric(df: DataFrame) -> DataFrame:
    """year -> int (truncated), odometer -> double, price NaN -> null, car_age kept.

    Adds `n_bad`: year and odometer values that were text but did not parse.
    Each text is parsed once into a staging column and the int, the range
    checks and the flags read that column, so no parse is repeated per row.
    """
    staged = df.withColumns({"_year_d": parse_number("year"), "_odo_d": parse_number("odometer")})
    staged = staged.withColumn("_year_i", truncate_int("_year_d"))
    n_bad = (is_unparseable("year", "_year_i").cast("int")
             + is_unparseable("odometer", "_odo_d").cast("int"))
    return staged.withColumns({
        "year": F.col("_year_i"),
        "car_age": F.col("car_age").try_cast("int"),
        "odometer": F.col("_odo_d"),
        "price": clean_double("price"),
        "n_bad": n_bad,
    }).drop("_year_d", "_odo_d", "_year_i")


def normalize_categories(df: DataFrame, spec: FeatureSpec = CARS) -> DataFrame:
    """Clean every categorical column with the training rule."""
    return df.withColumns({c: clean_category(c) for c in spec.categorical})


def normalize_for_scoring(df: DataFrame, spec: FeatureSpec = CARS) -> DataFrame:
    """Smoke-test scoring rule: categories stripped and lower-cased without
    sentinel mapping; numerics parsed as double with missing values as 0."""
    cats = {c: clean_category_scoring(c) for c in spec.categorical}
    nums = {c: F.coalesce(parse_number(c), F.lit(0.0)) for c in spec.numeric}
    return df.withColumns({**cats, **nums})


def clean_listings(df: DataFrame, spec: FeatureSpec = CARS) -> DataFrame:
    """Training rule for categories plus typed numerics and `price_missing`."""
    out = cast_numeric(normalize_categories(df, spec))
    return out.withColumn("price_missing", F.col("price").isNull())


def labelled(df: DataFrame, target: str = "price") -> DataFrame:
    """Rows with a usable label: neither null nor NaN (zero and extremes kept)."""
    y = F.col(target)
    return df.where(y.isNotNull() & ~F.isnan(y))


def quality_report(raw: DataFrame, spec: FeatureSpec = CARS) -> DataFrame:
    """Per column: nulls, sentinel spellings, padding, upper case, unparseable."""
    text_cols = [c for c in raw.columns
                 if c not in (spec.key, "posted_at", "ingested_at")]
    string_cols = {f.name for f in raw.schema.fields
                   if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in text_cols:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__null"))
        if c in string_cols:
            norm = F.lower(strip_ws(col))
            aggs += [
                F.count_if(norm.isin(*SENTINEL_SPELLINGS)).alias(f"{c}__sentinel"),
                F.count_if(has_edge_space(col)).alias(f"{c}__padded"),
                F.count_if(col.rlike(r"\p{Lu}")).alias(f"{c}__upper"),
            ]
        if c in ("year", "odometer"):
            aggs.append(F.count_if(col.isNotNull() & ~F.coalesce(finite(parse_number(c)), F.lit(False)))
                        .alias(f"{c}__unparseable"))
        elif c == spec.target:
            aggs.append(F.count_if(F.isnan(col)).alias(f"{c}__unparseable"))
    row = raw.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    per_col = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            (F.col(f"{c}__sentinel") if c in string_cols else zero).alias("n_sentinel"),
            (F.col(f"{c}__padded") if c in string_cols else zero).alias("n_padded"),
            (F.col(f"{c}__upper") if c in string_cols else zero).alias("n_upper"),
            (F.col(f"{c}__unparseable") if c in ("year", "odometer", spec.target)
             else zero).alias("n_unparseable"),
        ) for c in text_cols
    ]
    return row.select(F.explode(F.array(*per_col)).alias("r")).select("r.*")


def dedupe_report(raw: DataFrame, key: str = "listing_id") -> DataFrame:
    """Per listing with more than one raw row: repeats, versions and price change.

    Among rows ingested at one time, prices are those of the row that `current_listings` keeps.
    Each level combines rows inside the tasks first, so a listing with very many
    copies reaches the next one as a few counts.
    """
    others = [c for c in raw.columns if c not in (key, "ingested_at")]
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_mult"))
    at_time = rows.groupBy(key, "ingested_at").agg(
        F.count(F.lit(1)).alias("_n_at"),
        F.sum("_mult").alias("_raw_at"),
        F.max(F.struct(*others)).getField("price").alias("_p"),
    )
    per_key = at_time.groupBy(key).agg(
        F.sum("_raw_at").alias("n_rows"),
        F.sum("_n_at").alias("n_distinct"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("kept_ingested_at"),
        F.max(F.struct("ingested_at", "_n_at", "_p")).alias("_last"),
        F.min(F.struct("ingested_at", "_p")).alias("_first"),
    )
    last_p, first_p = F.col("_last._p"), F.col("_first._p")
    ok = last_p.isNotNull() & first_p.isNotNull() & ~F.isnan(last_p) & ~F.isnan(first_p)
    return (per_key.where(F.col("n_rows") > 1)
            .select(
                key,
                F.col("n_rows").cast("int").alias("n_rows"),
                F.col("n_distinct").cast("int").alias("n_distinct"),
                "first_ingested_at", "kept_ingested_at",
                F.when(ok, last_p - first_p).alias("price_change"),
                (F.col("_last._n_at") > 1).alias("tie"),
            ))


def late_arrivals(raw: DataFrame, max_delay_hours: float = 7 * 24.0,
                  key: str = "listing_id") -> DataFrame:
    """Distinct raw rows whose ingestion lagged posting by more than the limit."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("posted_at")) / F.lit(3.6e9)
    return (raw.select(key, "posted_at", "ingested_at", delay.alias("delay_hours"))
            .where(F.col("delay_hours") > F.lit(float(max_delay_hours)))
            .dropDuplicates())
