"""Scoring requests: `{"dataframe_split": {"columns": [...], "data": [[...], ...]}}`.

Payloads are parsed once into Spark's VARIANT type, checked in a fixed order,
and valid ones are exploded to one typed row per data row, with values bound by
column name.  A bad request becomes an error row and never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuator.functions.numbers import parse_number, truncate_long
from valuator.spec import CATEGORICAL, FEATURES, NUMERIC

ERROR_ORDER = ("malformed_json", "bad_shape", "duplicate_column", "missing_column", "row_length")
_END = "end of payload"
_NUMERIC_VARIANT = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redeliveries are exact copies), with the number of
    raw copies seen."""
    cols = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id")
            .agg(*[F.first(c).alias(c) for c in cols], F.count(F.lit(1)).alias("n_copies")))


def with_validation(requests: DataFrame, features=FEATURES) -> DataFrame:
    """Add `_v` (parsed payload), `_cols`, `_data` and `error` (null when valid)."""
    # The parser ignores what follows a complete value, so the payload is parsed as
    # the first of two list elements: only a whole payload leaves the second in place.
    both = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(f',"{_END}"]')))
    whole = F.expr(f"try_variant_get(_both, '$[1]', 'string') = '{_END}'")
    v = F.when(whole, F.expr("try_variant_get(_both, '$[0]', 'variant')"))
    texts = F.from_json("payload", "dataframe_split struct<data array<array<string>>>")
    cols_v = F.expr("try_variant_get(_v, '$.dataframe_split.columns', 'array<variant>')")
    data_v = F.expr("try_variant_get(_v, '$.dataframe_split.data', 'array<variant>')")
    df = (requests.withColumn("_both", both).withColumn("_v", v).drop("_both")
          .withColumns({"_cols_v": cols_v, "_data_v": data_v, "_texts": texts["dataframe_split"]["data"]}))
    shape_ok = (F.col("_cols_v").isNotNull() & F.col("_data_v").isNotNull()
                & F.forall("_cols_v", lambda x: F.schema_of_variant(x) == "STRING")
                & F.forall("_data_v", lambda r: F.schema_of_variant(r).startswith("ARRAY")))
    cols = F.expr("try_variant_get(_v, '$.dataframe_split.columns', 'array<string>')")
    data = F.expr("try_variant_get(_v, '$.dataframe_split.data', 'array<array<variant>>')")
    df = df.withColumns({"_cols": F.when(shape_ok, cols), "_data": F.when(shape_ok, data)})
    missing = ~F.forall(F.array(*[F.lit(f) for f in features]),
                        lambda f: F.array_contains(F.col("_cols"), f))
    error = (F.when(F.col("_v").isNull(), F.lit("malformed_json"))
             .when(~shape_ok, F.lit("bad_shape"))
             .when(F.size(F.array_distinct("_cols")) != F.size("_cols"), F.lit("duplicate_column"))
             .when(missing, F.lit("missing_column"))
             .when(F.exists("_data", lambda r: F.size(r) != F.size(F.col("_cols"))), F.lit("row_length")))
    return df.withColumn("error", error).drop("_cols_v", "_data_v")


def with_outcome(validated: DataFrame, outcome: Column, *columns: str) -> DataFrame:
    """`columns` of the requests whose `error` meets the condition `outcome`.

    This explodes a list of one element or none.  The optimizer would push a filter below
    the parse, which then ran again wherever its result is used, even for each data row.
    """
    return validated.select(*columns, F.explode(F.when(outcome, F.array(F.lit(True)))).alias("_met")).drop("_met")


def _value(name: str) -> Column:
    """The variant value bound to column `name` in the current data row."""
    return F.element_at(F.col("_row"), F.array_position(F.col("_cols"), F.lit(name)).cast("int"))


def _is_numeric_variant(x: Column) -> Column:
    return F.schema_of_variant(x).rlike(_NUMERIC_VARIANT)


def explode_rows(valid: DataFrame, keep=("request_id", "endpoint", "sent_at")) -> DataFrame:
    """One row per data row of each valid request, with `row_index` from 0.

    Requests with an error explode a null list and yield no rows.  This is a
    projection, not a filter, so the optimizer has nothing to push below the
    payload parse and each payload is parsed once.
    """
    keep = [c for c in keep if c in valid.columns]
    data = F.col("_data")
    if "error" in valid.columns:
        data = F.when(F.col("error").isNull(), data)
    return valid.select(*keep, "_cols", "_texts", F.posexplode(data).alias("row_index", "_row")).withColumn(
        "_texts", F.get("_texts", F.col("row_index")))


def _staged(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Each feature's raw variant value and its JSON kind as columns, looked up
    once per data row; the typed values are derived from these columns."""
    vals = {f"_raw_{c}": _value(c) for c in FEATURES}
    texts = {f"_text_{c}": F.element_at(F.col("_texts"), F.array_position(F.col("_cols"), F.lit(c)).cast("int"))
             for c in CATEGORICAL}
    staged = rows.select(*keep, "row_index", *[v.alias(k) for k, v in (vals | texts).items()])
    return staged.withColumns({f"_kind_{c}": F.schema_of_variant(F.col(f"_raw_{c}")) for c in FEATURES})


def _text(c: str) -> Column:
    """The text sent for a category; a value that is no string is kept as written."""
    x, kind = F.col(f"_raw_{c}"), F.col(f"_kind_{c}")
    return (F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string"))
            .when(kind == "STRING", x.cast("string"))
            .otherwise(F.coalesce(F.col(f"_text_{c}"), F.to_json(x))))


def _number(c: str) -> Column:
    x, kind = F.col(f"_raw_{c}"), F.col(f"_kind_{c}")
    return (F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("double"))
            .when(kind.rlike(_NUMERIC_VARIANT), F.try_variant_get(x, "$", "double"))
            .when(kind == "STRING", parse_number(x.cast("string"))))


def bind_features(rows: DataFrame, keep=("request_id", "endpoint", "sent_at")) -> DataFrame:
    """Typed features bound by name: categories as text, year/car_age truncated to
    bigint, odometer as double."""
    keep = [c for c in keep if c in rows.columns]
    staged = _staged(rows, keep)
    numbers = staged.select(*keep, "row_index", *[_text(c).alias(c) for c in CATEGORICAL],
                            *[_number(c).alias(c) for c in NUMERIC])
    return numbers.select(*keep, F.col("row_index").cast("int").alias("row_index"), *CATEGORICAL,
                          truncate_long("year").alias("year"), truncate_long("car_age").alias("car_age"),
                          "odometer")


def bind_for_scoring(rows: DataFrame, keep=("request_id", "endpoint", "sent_at")) -> DataFrame:
    """Features for scoring: categories as text; numbers as double, year truncated."""
    keep = [c for c in keep if c in rows.columns]
    staged = _staged(rows, keep)
    numbers = staged.select(*keep, "row_index", *[_text(c).alias(c) for c in CATEGORICAL],
                            *[_number(c).alias(c) for c in NUMERIC])
    year = F.col("year")
    truncated = year - year % F.lit(1.0)
    return numbers.select(*keep, F.col("row_index").cast("int").alias("row_index"), *CATEGORICAL,
                          F.when(F.abs(year) == F.lit(float("inf")), year).otherwise(truncated).alias("year"),
                          "car_age", "odometer")


def signature_problems(rows: DataFrame, inputs: list[tuple[str, str]]) -> DataFrame:
    """Per decoded row, the features whose raw value breaks the signature.

    `inputs` lists `(feature, input_type)` in position order.  A value is a
    problem when null, or, for bigint and double inputs, when it is neither a
    JSON number nor a string holding a number.
    """
    checks = []
    for feat, typ in inputs:
        x = _value(feat)
        bad = x.isNull() | F.is_variant_null(x)
        if typ in ("bigint", "double", "int", "long", "float"):
            bad = bad | ~(_is_numeric_variant(x)
                          | ((F.schema_of_variant(x) == "STRING")
                             & parse_number(x.cast("string")).isNotNull()))
        checks.append(F.when(bad, F.lit(feat)))
    errors = F.array_compact(F.array(*checks))
    return rows.select("request_id", F.col("row_index").cast("int").alias("row_index"),
                       errors.alias("errors"), (F.size(errors) == 0).alias("ok"))
