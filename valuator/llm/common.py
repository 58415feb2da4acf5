"""What the text operators share: word patterns and tables written between steps."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuator.sources.tables import new_output_dir

#: A word is a run without ASCII white space; the same class splits bytes with bytes.split().
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"


def text_of(column: str = "text") -> Column:
    """The text of a row, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written below the shared folder and read again.

    This ends its lineage, so that a lost executor costs no earlier step.
    """
    path = new_output_dir(df.sparkSession, f"llm-{job}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """`df`, stored, with a unique number for each row in `column`; equal rows get different ones."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "numbered-rows")


def kept_by_worker(box: dict[str, Any], make: type) -> Any:
    """`make(box["from"])`, made once per Python worker.

    `box` is the value of a broadcast variable: a worker keeps it, and what is put into
    it, from task to task.
    """
    if "made" not in box:
        box["made"] = make(box["from"])
    return box["made"]


def most_frequent(counts: DataFrame, most: int, column: str = "n") -> Column:
    """A condition on the rows of `counts`: the highest numbers in `column`, `most` rows at most.

    Counts are grouped by size, a quarter of an octave each, so the driver gets under 300
    rows.  What the condition picks may be broadcast; the rest, by definition spread over
    many rare values, can be joined without a hot key.
    """
    size = F.floor(F.log2(column) * 4)
    room, floor = most, 1 << 31
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        floor = row["size"]
    return size >= floor
