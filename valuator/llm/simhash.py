"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint maps to the number of set bits in each of its 32 two-bit segments.
The Manhattan distance of two such vectors never exceeds the number of bits in
which the fingerprints differ.  So a range join under that distance, cell by cell
of a grid over the vectors, finds every pair within the limit; the exact bit
distance then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import numbered, stored, text_of
from valuator.llm.components import components
from valuator.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
EVEN_BITS = 0x5555555555555555
#: A grid cell is compared in one go up to this many fingerprints, and in blocks beyond it.
CELL_ROWS = 20_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half the shingle hashes set it.

    Letters A-Z are lower-cased first.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i:i + 65536].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and the 64-bit fingerprint `print` (as a signed long) of every row."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), of(text_of(text_col).cast("binary")).alias("print"))


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs `a`, `b` of ids that connect what fingerprints within `max_bits` connect.

    `prints` has one row per distinct fingerprint `print`, with an `id`.  The 32
    segments are dealt to `max_bits + k` blocks; a pair within the limit agrees on
    all counts of at least k blocks, so it shares a cell of the grid that some choice
    of k blocks spans.  More fingerprints get more blocks, which keeps cells small
    and changes no result.  A cell gives one pair per fingerprint at most, however
    many of its fingerprints are near each other.
    """
    n = prints.count()
    same = next((k for k in range(2, 9) if n / 2 ** (48 * k / (max_bits + k)) <= 256), 9)
    masks = _grid_masks(max_bits + same, same)
    cells = prints.withColumn("counts", _segment_counts("print")).select(
        "id", "print", F.explode(F.array(*[
            F.struct(F.lit(i).alias("grid"), F.col("counts").bitwiseAND(F.lit(m)).alias("cell"))
            for i, m in enumerate(masks)])).alias("at")).select("id", "print", "at.grid", "at.cell")
    full = (cells.groupBy("grid", "cell").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > CELL_ROWS)
            .withColumn("parts", F.ceil(F.col("rows") / (CELL_ROWS // 2)).cast("int")))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    blocks = (cells.join(full, ["grid", "cell"], "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("grid", "cell", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"),
                      "id", "print"))
    key = ["grid", "cell", "p", "q"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _linked_cells(batches, max_bits)

    return (blocks.repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(compare, "a long, b long").distinct())


def _segment_counts(column: str) -> Column:
    """The number of set bits in each two-bit segment, in that segment's place: 0 as 00, 1 as 01, 2 as 11.

    Written so, two vectors of counts differ in as many bits as their Manhattan distance.
    """
    even, odd = F.col(column).bitwiseAND(F.lit(EVEN_BITS)), F.shiftrightunsigned(column, 1).bitwiseAND(F.lit(EVEN_BITS))
    return F.shiftleft(even.bitwiseAND(odd), 1).bitwiseOR(even.bitwiseOR(odd))


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The same for an array of fingerprints."""
    even, odd = prints & np.uint64(EVEN_BITS), prints >> np.uint64(1) & np.uint64(EVEN_BITS)
    return (even & odd) << np.uint64(1) | even | odd


def _grid_masks(blocks: int, same: int) -> list[int]:
    """Bit masks (signed) of every choice of `same` out of `blocks` blocks of segments."""
    edges = [round(32 * i / blocks) for i in range(blocks + 1)]
    of = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(of, same))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _linked_cells(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each cell; rows come sorted by cell."""
    held = None
    for batch in batches:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(6)])
        held = rows if held is None else np.concatenate((held, rows), axis=1)
        new = np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(axis=0)) + 1
        if len(new):
            yield _links(held[:, :new[-1]], new[:-1], max_bits)
            held = held[:, new[-1]:]
    if held is not None:
        yield _links(held, np.flatnonzero((held[:4, 1:] != held[:4, :-1]).any(axis=0)) + 1, max_bits)


def _links(rows: np.ndarray, cuts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    starts = np.concatenate(([0], cuts))
    ends = np.concatenate((cuts, [rows.shape[1]]))
    shared = ends - starts > 1
    found: list[tuple[int, int]] = []
    for a, b in zip(starts[shared].tolist(), ends[shared].tolist()):
        found += cell_links(rows[4, a:b], rows[5, a:b].view(np.uint64), max_bits)
    a, b = zip(*found) if found else ((), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def cell_links(ids: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """One pair per fingerprint that some other one in the cell reaches.

    Walks each component outward.  Of the fingerprints whose counts lie within the
    Manhattan distance, the exact bit distance picks those that link.  One that was
    reached is not compared again, so a dense cluster costs little more than one pass.
    """
    found, counts = [], segment_counts(prints)
    while len(prints) > 1:
        root, reached = int(ids[0]), [(prints[0], counts[0])]
        ids, prints, counts = ids[1:], prints[1:], counts[1:]
        while reached and len(prints):
            at, at_counts = reached.pop()
            near = np.flatnonzero(np.bitwise_count(counts ^ at_counts) <= max_bits)
            near = near[np.bitwise_count(prints[near] ^ at) <= max_bits]
            if len(near):
                found += [(root, i) for i in ids[near].tolist()]
                reached.extend(zip(prints[near], counts[near]))
                ids, prints, counts = (np.delete(x, near) for x in (ids, prints, counts))
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row with its fingerprint and the smallest id linked to it.

    Returns `doc_id`, `fingerprint` (16 hex digits) and `component_id`.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Rows with one id
    count as one node of each of their fingerprints; a row without an id takes the
    component of its fingerprint.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    known = distinct.where("id IS NOT NULL")
    roots = components(near_links(known, max_bits))
    labels = distinct.join(roots, F.col("id") == F.col("node"), "left").select(
        "print", F.coalesce("root", "id").alias("component_id"))
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near duplicates, with all columns: the one with the smallest id.

    Rows without an id are grouped by their texts like any other, and stay only if no row
    of their group has an id.  Of rows that repeat an id, one stays.
    """
    rows = numbered(docs, "_row")
    slim = rows.select("_row", F.struct(F.col(id_col).isNull(), F.col(id_col), F.xxhash64(text_of(text_col)), "_row")
                       .alias("place"), text_of(text_col).alias("text"))
    prints = stored(fingerprints(slim, "place", "text", shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(near_links(distinct.select(F.col("print").alias("id"), "print"), max_bits))
    kept = (distinct.join(roots, F.col("print") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "print")).agg(F.min("first").alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
