"""Mixing sources to target weights by Sainte-Lague apportionment of equal blocks.

The mix is a number of equal blocks of words.  Blocks go to sources by highest
quotients, and a source's blocks to its shards in the same way, so each shard has
an integer quota.  A shard then takes its quota from its documents in seeded order.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.llm.common import WORD, numbered, stored, text_of
from valuator.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 32
SHARD_WORDS = 250_000
MAX_SHARDS = 4096
SEED = 42


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   max_repeats: int = MAX_REPEATS) -> list[float]:
    """Split `total` words by weight; no source gets over `max_repeats` times its size.

    What a full source cannot take is shared by weight among the others, until none
    is above its limit.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = Fraction(total)
    while open_:
        rate = left / sum(Fraction(weights[i]) for i in open_)
        full = {i for i in open_ if rate * Fraction(weights[i]) >= max_repeats * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = float(rate * Fraction(weights[i]))
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= max_repeats * sizes[i]
        open_ -= full
    return targets


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Sainte-Lague: give each seat to the highest quotient votes / (2 * seats so far + 1).

    Ties go to the earlier party.  Seats that any order of awards would give are
    set at once, so the work does not grow with the number of seats.
    """
    total, n = sum(map(Fraction, votes)), len(votes)
    if not total or seats <= 0:
        return [0] * n
    safe = seats - n
    got = [math.floor(Fraction(v) * safe / total + Fraction(1, 2)) if safe > 0 else 0 for v in votes]
    queue = [(-Fraction(v) / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes, got)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(got)):
        _, i = queue[0]
        got[i] += 1
        heapq.heapreplace(queue, (-Fraction(votes[i]) / (2 * got[i] + 1), i))
    return got


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
            block_words: int = BLOCK_WORDS, seed: int = SEED, row_col: str | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Sources in code point order, null last, have the `weights` in turn, and the mix
    has `share` times all words.  Returns `doc_id`, `source`, `size`, `source_size`,
    `target` (of the source) and `taken` (repeats counted), one row per input row.
    A document is taken whole or not at all in each pass over its shard, but for the
    one where the quota ends.  Texts without words take part with size 0.  Equal
    seeds give equal mixes; rows that repeat an id are separate documents, taken in
    order of size, then of a hash of the text.  `row_col` names a unique number of each row,
    which the result then has as `row`.  Only one row per source and per shard (`MAX_SHARDS`
    and one more per source at most) reaches the driver.
    """
    row = [F.col(row_col).alias("row")] if row_col else []
    sizes = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                               F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"),
                               F.xxhash64(text_of(text_col)).alias("text_hash"), *row), "sizes")
    totals = sorted(((r.source, r.size) for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    spark, everything = docs.sparkSession, sum(n for _, n in totals)
    targets = source_targets([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))],
                             share * everything, max_repeats)
    blocks = apportion(targets, round(sum(targets) / block_words))
    plan = [(i, s, n, t, min(math.ceil(n / SHARD_WORDS), math.ceil(MAX_SHARDS * n / max(1, everything))) or 1)
            for i, ((s, n), t) in enumerate(zip(totals, targets))]
    sources = spark.createDataFrame(plan, "number int, name string, source_size long, target double, shards int")
    place = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("place", place).withColumn("shard", F.pmod("place", "shards").cast("int")))
    held: dict[int, list[tuple[int, int]]] = {}
    for r in dealt.groupBy("number", "shard").agg(F.sum("size").alias("size")).orderBy("number", "shard").collect():
        held.setdefault(r.number, []).append((r.shard, r.size))
    quotas = [(number, shard, size, quota * block_words) for number, shards in held.items()
              for (shard, size), quota in zip(shards, apportion([n for _, n in shards], blocks[number]))]
    quota = spark.createDataFrame(quotas, "number int, shard int, shard_size long, quota long")
    order = Window.partitionBy("number", "shard").orderBy(F.xxhash64("place"), "doc_id", "size", "text_hash")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (dealt.join(F.broadcast(quota), ["number", "shard"]).withColumn("before", before)
            .select("doc_id", "source", "size", "source_size", "target", _taken(max_repeats).alias("taken"),
                    *["row"] * len(row)))


def _taken(max_repeats: int) -> Column:
    """Whole passes over the shard, then the documents that the rest of the quota reaches."""
    words = F.least(F.col("quota"), F.col("shard_size") * max_repeats)
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = words - passes * F.col("shard_size")
    return (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - F.col("before")))).cast("long")


@F.pandas_udf(T.StringType())
def first_words(texts: pd.Series, counts: pd.Series) -> pd.Series:
    """The start of each text up to the end of its word number `counts`; null for null."""
    return pd.Series([None if t is None else _cut(t, n) for t, n in zip(texts, counts)], dtype="object")


def _cut(text: str, count: int) -> str:
    """Split on the white space that ends words only, keeping what lies before the cut as it is."""
    data = text.encode()
    rest = data.split(None, count)
    return (data if len(rest) <= count else data[:len(data) - len(rest[-1])].rstrip(b" \t\n\r\x0b\x0c")).decode()


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of `docs`, once for each time that a document is taken.

    The last time may take only the first words of a text; `n_chars`, if there is such
    a column, follows.  All columns are kept.  Rows that repeat an id, or have none, are
    documents of their own; those that the mix does not take are left out.
    """
    every = numbered(docs, "_mix_row")
    taken = mixture(every, row_col="_mix_row", **options).where("taken > 0").select(
        F.col("row").alias("_mix_row"), F.col("size").alias("_mix_size"), F.col("taken").alias("_mix_taken"))
    times = F.expr("transform(sequence(0L, (_mix_taken - 1) div _mix_size), "
                   "i -> least(_mix_size, _mix_taken - i * _mix_size))")
    text_col = options.get("text_col", "text")
    # One join serves whole and cut texts, so the texts are shuffled once; only those to cut go to Python.
    cut = F.col("_mix_words") < F.col("_mix_size")
    rows = (every.join(taken, "_mix_row").withColumn("_mix_words", F.explode(times))
            .withColumn("_mix_start", first_words(F.when(cut, F.col(text_col)), "_mix_words"))
            .withColumn(text_col, F.when(cut, F.col("_mix_start")).otherwise(F.col(text_col))))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(cut, F.length("_mix_start").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return rows.select(*docs.columns)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that the mix takes from each document."""
    return mixture(read_table(spark, source_dir, "documents")).drop("source")
