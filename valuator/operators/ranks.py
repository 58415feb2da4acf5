"""Exact order statistics by counting, without a sort or a growing buffer.

Each pass cuts the band of values that holds a wanted rank into about a thousand
slices and counts the rows of each slice, which Spark combines before the shuffle.
The slice with the rank is the next band.  Once a band has few rows, or one value,
it is brought back to pick the exact value.  Neither the passes' results nor the
last band grow with the row count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

#: Rows of a band that the driver may hold.
MAX_BAND = 50_000
SLICES = 1000
#: Bits of a number that are still open after each pass over arrays.
OPEN_BITS = 51, 38, 25, 12, 0


class Band(NamedTuple):
    """All rows of a group with values from `low` to `high`, and how many rows lie below."""

    group: object
    low: float
    high: float
    below: int
    rows: int


def exact_ranks(df: DataFrame, group_col: str, value_col: str,
                wanted: dict, tie_col: str | None = None,
                max_band: int = MAX_BAND) -> dict:
    """Values of the given 1-based ranks per group, ignoring null values.

    `wanted` maps a group to the list of ranks it needs.  Rows are ordered by
    value and, when `tie_col` is given, by that column; both are numbers other
    than NaN.  Returns a dict `(group, rank) -> value` or, with `tie_col`,
    `(group, rank) -> (value, tie)`.
    """
    wanted = {g: sorted(set(ks)) for g, ks in wanted.items() if ks}
    if not wanted:
        return {}
    # Every pass scans these columns; keep them (on disk when large) instead of recomputing upstream.
    rows = df.where(F.col(value_col).isNotNull() & F.col(group_col).isin(list(wanted))).select(
        F.col(group_col).alias("g"), F.col(value_col).alias("v"),
        (F.col(tie_col) if tie_col else F.lit(0)).alias("tie")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _select_ranks(rows, wanted, tie_col is not None, max_band)
    finally:
        rows.unpersist()


def _select_ranks(rows: DataFrame, wanted: dict, ties: bool, max_band: int) -> dict:
    whole = {r.g: Band(r.g, r.low, r.high, 0, r.n) for r in rows.groupBy("g").agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).collect()}
    at = {}
    for g, ks in wanted.items():
        for k in ks:
            if g not in whole or not 1 <= k <= whole[g].rows:
                raise ValueError(f"rank {k} outside 1..{whole[g].rows if g in whole else 0} for group {g!r}")
            at[g, k] = whole[g]
    while wide := sorted({b for b in at.values() if b.rows > max_band and b.low != b.high}, key=str):
        slices = _slices(rows, wide)
        at = {(g, k): next(s for s in slices[b] if k <= s.below + s.rows) if b in slices else b
              for (g, k), b in at.items()}
    out = {}
    held = {b for b in at.values() if b.low != b.high or ties and b.rows <= max_band}
    found = _band_rows(rows, sorted(held, key=str))
    for (g, k), b in at.items():
        rank = k - b.below
        if b in held:
            for value, tie, n in found[b]:
                rank -= n
                if rank <= 0:
                    break
        else:
            value = b.low
            tie = ties and exact_ranks(rows.where((F.col("g") == F.lit(g)) & (F.col("v") == F.lit(value))),
                                       "g", "tie", {g: [rank]}, max_band=max_band)[g, rank]
        out[g, k] = (value, tie) if ties else value
    return out


def _band_of(bands: list[Band]) -> Column:
    """The number of the band that a row lies in, or null; bands do not overlap."""
    return F.coalesce(*[F.when((F.col("g") == F.lit(b.group)) & F.col("v").between(F.lit(b.low), F.lit(b.high)), i)
                        for i, b in enumerate(bands)])


def _slices(rows: DataFrame, bands: list[Band]) -> dict[Band, list[Band]]:
    """Each band's non-empty slices, in order.  The lowest and highest value never share one."""
    slice_of = F.coalesce(*[F.when(F.col("band") == i, _slice(b.low, b.high)) for i, b in enumerate(bands)])
    counted = (rows.withColumn("band", _band_of(bands)).where("band IS NOT NULL")
               .groupBy("band", slice_of.alias("slice"))
               .agg(F.min("v").alias("low"), F.max("v").alias("high"), F.count(F.lit(1)).alias("n")).collect())
    out: dict[Band, list[Band]] = {b: [] for b in bands}
    for r in sorted(counted, key=lambda r: (r.band, r.slice)):
        b, before = bands[r.band], out[bands[r.band]]
        out[b].append(Band(b.group, r.low, r.high, before[-1].below + before[-1].rows if before else b.below, r.n))
    return out


def _slice(low: float, high: float) -> Column:
    """Slices of equal width, or of equal ratio where a band spans several orders of magnitude."""
    v = F.col("v")
    if 0 < low <= high <= 4 * low or 4 * high <= low <= high < 0 or high - low <= SLICES:
        return F.floor((v - F.lit(low)).cast("double") / F.lit(float(high - low)) * SLICES)
    size = F.least(F.log1p(F.abs(v.cast("double"))), F.lit(800.0))
    ends = [math.copysign(min(math.log1p(abs(x)), 800.0), x) for x in (low, high)]
    return F.floor((F.when(v < 0, -size).otherwise(size) - ends[0]) / (ends[1] - ends[0]) * SLICES)


def _band_rows(rows: DataFrame, bands: list[Band]) -> dict[Band, list[tuple]]:
    """(value, tie, rows) of each band, sorted."""
    out: dict[Band, list[tuple]] = {b: [] for b in bands}
    if bands:
        for r in (rows.withColumn("band", _band_of(bands)).where("band IS NOT NULL")
                  .groupBy("band", "v", "tie").agg(F.count(F.lit(1)).alias("n")).collect()):
            out[bands[r.band]].append((r.v, r.tie, r.n))
    return {b: sorted(found) for b, found in out.items()}


def exact_medians(df: DataFrame, cols: list[str], max_band: int = MAX_BAND) -> dict:
    """Exact median (mean of the two middle values for an even count) of each
    column, nulls ignored.  Returns `col -> (median, n_present)`; the median is
    None for an all-null column."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("g"), F.col(c).cast("double").alias("v")) for c in cols
    ])).alias("x")).select("x.g", "x.v")
    counts = {r[0]: r[1] for r in long.groupBy("g").agg(F.count("v")).collect()}
    wanted = {}
    for c in cols:
        n = counts.get(c, 0)
        if n:
            wanted[c] = [(n + 1) // 2, n // 2 + 1]
    vals = exact_ranks(long, "g", "v", wanted, max_band=max_band)
    out = {}
    for c in cols:
        n = counts.get(c, 0)
        if not n:
            out[c] = (None, 0)
            continue
        a, b = vals[(c, (n + 1) // 2)], vals[(c, n // 2 + 1)]
        out[c] = ((a + b) / 2.0 if a != b else float(a), n)
    return out


def exact_array_ranks(df: DataFrame, column: str, wanted: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """Values of the given 1-based ranks at positions of `column`, an array of doubles other than NaN.

    All arrays have the same length.  The result is `(position, rank) -> value`.  A number's bits,
    sorted as `_sortable` does, are found from the highest down: each pass over the arrays counts
    the next bits of the numbers that begin like a wanted one.
    """
    at = {(i, k): (0, k) for i, ks in wanted.items() for k in ks}
    known = 64
    for left in OPEN_BITS if at else ():
        bands = sorted({(i, bits) for (i, _), (bits, _) in at.items()})
        counts = _next_bits(df, column, bands, known, left)
        for (i, k), (bits, rank) in at.items():
            upto = counts[bands.index((i, bits))].cumsum()
            if not 1 <= rank <= upto[-1]:
                raise ValueError(f"rank {k} outside 1..{upto[-1]} at position {i}")
            found = int(np.searchsorted(upto, rank))
            at[i, k] = (bits << known - left) + found, rank - int(upto[found - 1] if found else 0)
        known = left
    return {key: _from_sortable(bits) for key, (bits, _) in at.items()}


def _next_bits(df: DataFrame, column: str, bands: list[tuple[int, int]], known: int, left: int) -> np.ndarray:
    """[band, next bits]: how many numbers of each band, a position and all bits above the lowest `known`, go on so."""
    shape = len(bands), 1 << known - left

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                keys = _sortable(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1).T)
                for counts, (i, bits) in zip(total, bands):
                    inside = keys[i] if known == 64 else keys[i][keys[i] >> known == bits]
                    counts += np.bincount((inside >> left & shape[1] - 1).astype(np.int64), minlength=shape[1])
        band, bits = np.nonzero(total)
        yield pa.record_batch([band, bits, total[band, bits]], names=["band", "bits", "n"])

    found = df.select(column).mapInArrow(count, "band long, bits long, n long").groupBy("band", "bits").agg(
        F.sum("n").alias("n")).toArrow()
    out = np.zeros(shape, np.int64)
    out[found["band"].to_numpy(), found["bits"].to_numpy()] = found["n"].to_numpy()
    return out


def _sortable(x: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the order of the doubles `x`; both zeros are equal."""
    bits = np.ascontiguousarray(x + 0.0).view(np.uint64)
    return np.where(bits >> 63, ~bits, bits | 1 << 63)


def _from_sortable(number: int) -> float:
    bits = number ^ (1 << 63 if number >> 63 else (1 << 64) - 1)
    return float(np.array(bits, np.uint64).view(np.float64))
