"""Passages that repeat across documents, cut out but for their first copy.

A passage is a run of whole lines with at least `MIN_WORDS` words.  A rolling hash over the
hashes of neighbouring lines cuts texts into chunks: each window of that many words has a
boundary where the hash is smallest.  That depends on the window's own lines only, so a
passage has the same boundaries wherever it stands, and at least one.  Around boundaries
that repeat, runs of lines are compared byte by byte and extended line by line to both
sides, which covers a passage to its edges.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.llm.common import stored, text_of
from valuator.sources.tables import read_table

#: Shorter repeated runs stay: they meet by chance.
MIN_WORDS = 50
#: Tables up to this size, as measured, go to every executor; larger ones are shuffled.
BROADCAST_BYTES = 64 << 20
_ROLL = 0x9E3779B97F4A7C15
_RUN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                     T.StructField("digest", T.BinaryType()), T.StructField("lines", T.BinaryType())])
_CUT = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed", T.IntegerType())])


def worded_lines(data: bytes) -> list[tuple[int, int, int]]:
    """Start, end and number of words of each line that has any."""
    lines, at = [], 0
    for line in data.split(b"\n"):
        words = len(line.split())
        if words:
            lines.append((at, at + len(line), words))
        at += len(line) + 1
    return lines


def shortest_runs(lines: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """First and last line of each run that is a passage but would be none without either."""
    runs, first, words = [], 0, 0
    for last, (_, _, n) in enumerate(lines):
        words += n
        while words - lines[first][2] >= MIN_WORDS:
            words -= lines[first][2]
            first += 1
        if words >= MIN_WORDS > words - n:
            runs.append((first, last))
    return runs


def boundaries(data: bytes, lines: list[tuple[int, int, int]], runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """For each of the shortest runs, the line that its boundary follows and the rolling hash there.

    The hash spans two lines; a run of a single line has its boundary at that line's end.
    """
    line = [xxhash.xxh64_intdigest(data[a:b]) for a, b, _ in lines]
    rolling = [(a * _ROLL + b) % (1 << 64) for a, b in zip(line, line[1:])]
    found = []
    for first, last in runs:
        at = min(range(first, last), key=rolling.__getitem__, default=first)
        found.append((at, (rolling[at] if last > first else line[at]) - (1 << 63)))
    return found


def extended_runs(runs: list[tuple[int, int]], number: int, n_lines: int) -> list[tuple[int, int]]:
    """A shortest run, and it with more lines on one side, up to where the next one takes over.

    Every line of a passage lies in such a run that is within the passage.
    """
    first, last = runs[number]
    before = runs[number - 1][0] if number else -1
    after = runs[number + 1][1] if number + 1 < len(runs) else n_lines
    return [(i, last) for i in range(before + 1, first)] + [(first, j) for j in range(last, after)]


def without_spans(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """`data` without the lines in `spans` (start and end of whole lines), and how many stretches went."""
    kept, at, removed = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not removed:
            removed += 1
            if start > at:
                kept.append(data[at:start - 1])
        at = max(at, end + 1)
    if at <= len(data):
        kept.append(data[at:])
    rest = b"\n".join(kept)
    return rest if rest.strip() else b"", removed


@F.pandas_udf(T.ArrayType(T.LongType()))
def _boundaries(texts: pd.Series) -> pd.Series:
    def of(data):
        lines = worded_lines(data)
        return [at_hash for _, at_hash in dict.fromkeys(boundaries(data, lines, shortest_runs(lines)))]
    return texts.map(of)


@F.pandas_udf(T.ArrayType(_RUN))
def _runs_around(texts: pd.Series, repeated: pd.Series) -> pd.Series:
    def of(data, wanted):
        lines, wanted = worded_lines(data), set(wanted.tolist())
        runs = shortest_runs(lines)
        near = [i for i, (_, at_hash) in enumerate(boundaries(data, lines, runs)) if at_hash in wanted]
        spans = [(lines[a][0], lines[b][1]) for i in near for a, b in extended_runs(runs, i, len(lines))]
        return [(start, end, xxhash.xxh3_128_digest(data[start:end]), data[start:end]) for start, end in spans]
    return pd.Series([of(t, w) for t, w in zip(texts, repeated)], dtype="object")


@F.pandas_udf(_CUT)
def _without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    cut = [without_spans(t, list(zip(a.tolist(), b.tolist()))) for t, a, b in zip(texts, starts, ends)]
    return pd.DataFrame({"text": [t.decode() for t, _ in cut], "removed": [n for _, n in cut]})


def _small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Let every executor have `df`, a stored table, if its rows take few bytes together."""
    size = df.agg(F.sum(row_bytes + 32)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What to remove: `key` of the text and `spans`, the byte offsets of runs of its lines.

    Boundaries that more than one place has tell which runs may repeat; the bytes of their
    lines decide: a digest stands for one run only once all runs with it have proved equal.
    (Should different runs ever share one, they stay.)  The copy in the smallest document
    id, and there the first, stays.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text")).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("data"))
    cuts = stored(texts.select("key", F.posexplode(_boundaries("data")).alias("number", "hash")), "boundaries")
    place = F.col("key").bitwiseXOR(F.col("number").cast("long"))
    often = stored(cuts.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                   .where("a != b").select("hash"), "repeated-boundaries")
    suspects = stored(cuts.join(_small(often, F.lit(8)), "hash").groupBy("key").agg(F.collect_set("hash").alias("hashes")),
                      "suspects")
    found = stored(texts.join(_small(suspects, 8 * F.size("hashes")), "key")
                   .select("doc_id", "key", F.explode(_runs_around("data", "hashes")).alias("r"))
                   .select("doc_id", "key", "r.*"), "runs")
    place = F.struct("doc_id", "key", "start")
    same = found.groupBy("digest", "lines").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(same.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("different"))
                   .where("n > 1 AND different = 1").select("digest", "first"), "first-runs")
    return (found.join(_small(first, F.lit(64)), "digest").where(~place.eqNullSafe(F.col("first")))
            .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with all columns, where a repeated passage is left only in its first place.

    Adds `removed_passages`, the number of stretches cut out; `n_chars`, if there is one,
    follows the text.  A document made of repeated passages alone ends with an empty text.
    Null texts stay null.  Rows that repeat an id and its text count as one document and are
    cut alike.
    """
    gone = _small(stored(repeated_passages(docs, id_col, text_col), "repeated-passages"), 16 * F.size("spans")).select(
        F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    rows = docs.join(gone, F.xxhash64(id_col, text_of(text_col)) == F.col("_key"), "left")
    cut = (rows.where(F.col("_spans").isNotNull())
           .withColumn("_cut", _without(F.col(text_col).cast("binary"), "_spans.start", "_spans.end"))
           .withColumn(text_col, F.col("_cut.text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return rows.where(F.col("_spans").isNull()).select(*docs.columns, F.lit(0).alias("removed_passages")).unionByName(
        cut.select(*docs.columns, F.col("_cut.removed").alias("removed_passages")))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's text without passages that stand in an earlier document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "text", "removed_passages")
