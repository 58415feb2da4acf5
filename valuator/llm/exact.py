"""Exact duplicates by distributed most-significant-digit radix partitioning.

Texts are split into groups by their first bytes, the groups by the next bytes,
and so on, until a group is one document or its texts have ended.  Texts in a
group that ended are equal byte for byte, so no digest decides anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import SPACE, stored, text_of
from valuator.sources.tables import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digit: int = 256, growth: int = 16) -> DataFrame:
    """Group documents whose texts are equal once white space is normalised.

    Every run of ASCII white space counts as one space; a null text is empty.
    The first digit has `digit` bytes, each further one `growth` times as many,
    so even a text of a gigabyte takes seven steps.  Returns one row per input row:
    `doc_id`, `text` digest `text_sha256` (for the reader; it takes no part in the
    grouping), `keep_id` (smallest id of the group), `group_size` and `kept`.
    A row without an id joins its group but is kept only if no row there has one;
    repeated rows with one id all count.  Other columns are ignored.
    """
    whole = F.regexp_replace(text_of(text_col), SPACE, " ")
    rows = docs.select(F.col(id_col).alias("doc_id"), whole.alias("whole")).select(
        "doc_id", F.sha2("whole", 256).alias("text_sha256"), F.lit(0).cast("long").alias("label"),
        F.col("whole").cast("binary").alias("rest"))
    settled = []
    while True:
        level = _split(rows, digit)
        settled.append(level.where(F.col("rest").isNull()))
        rows = level.where(F.col("rest").isNotNull()).select("doc_id", "text_sha256", "label", "rest")
        if rows.isEmpty():
            break
        digit = min(digit * growth, 1 << 30)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out.select("doc_id", "keep_id", "group_size",
                      F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _split(rows: DataFrame, digit: int) -> DataFrame:
    """Split every group by its next `digit` bytes; `rest` stays null where a row is settled."""
    head = rows.withColumn("head", F.substring("rest", 1, digit)).withColumn("rest", F.expr(f"substring(rest, {digit + 1})"))
    groups = stored(head.groupBy("label", "head")
                    .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
                    .where("n > 1")
                    .withColumn("next", F.monotonically_increasing_id()), "radix-groups")
    goes_on = F.col("n").isNotNull() & (F.length("head") == digit)
    return stored(head.join(groups, ["label", "head"], "left").select(
        "doc_id", "text_sha256", F.col("next").alias("label"),
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.when(goes_on, F.col("rest")).alias("rest")), "radix-rows")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))
