"""Rank all documents for many queries at once, computing what queries share only once.

Queries that have terms in common would add up the same scores again and again.  The
terms that the same queries hold are therefore summed into one partial score first, then
pairs of partial scores that several queries need, and so on.  This gives a graph of sums
that ends in the queries; every batch of documents runs through it once.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuator.llm.common import numbered, stored, text_of
from valuator.sources.tables import read_table

#: Query text that is ranked in one pass over the documents' terms.
BLOCK_BYTES = 1 << 20
#: Cells of partial scores (sums times documents) that a task holds at once.
CELLS = 4_000_000
#: ASCII letters and digits and all bytes of other characters make up terms; A-Z count as a-z.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


# ---------------------------------------------------------------- the graph of sums

def shared_sums(queries: list[Counter]) -> tuple[list[tuple[int, ...]], list[tuple], list[list[int]]]:
    """Plan the sums for `queries`, each with the times that it holds a term.

    Returns the leaves, (term, times); the sums in order, each a tuple of earlier places
    (leaves come first); and for each query the places that it adds up.  A leaf or sum is
    part of a query in one place only.
    """
    holders = defaultdict(set)
    for i, query in enumerate(queries):
        for leaf in query.items():
            holders[leaf].add(i)
    leaves = sorted(holders)
    alike = defaultdict(list)
    for place, leaf in enumerate(leaves):
        alike[frozenset(holders[leaf])].append(place)
    sums: list[tuple[int, ...]] = []
    users: dict[int, set[int]] = {}
    for who, places in alike.items():
        if len(places) > 1:
            sums.append(tuple(places))
        users[places[0] if len(places) == 1 else len(leaves) + len(sums) - 1] = set(who)

    parts = defaultdict(set)
    for place, who in users.items():
        for i in who:
            parts[i].add(place)
    both = Counter(pair for held in parts.values() for pair in combinations(sorted(p for p in held if len(users[p]) > 1), 2))
    heap = [(-n, pair) for pair, n in both.items() if n > 1]
    heapq.heapify(heap)
    while heap:
        n, (a, b) = heapq.heappop(heap)
        who = users[a] & users[b]
        if len(who) < 2:
            continue
        if len(who) < -n:
            heapq.heappush(heap, (-len(who), (a, b)))
            continue
        made = len(leaves) + len(sums)
        sums.append((a, b))
        users[made] = who
        users[a], users[b] = users[a] - who, users[b] - who
        near = Counter()
        for i in who:
            parts[i] -= {a, b}
            near.update(parts[i])
            parts[i].add(made)
        for other, times in near.items():
            if times > 1:
                heapq.heappush(heap, (-times, (other, made)))
    return leaves, sums, [sorted(parts[i]) for i in range(len(queries))]


# ---------------------------------------------------------------- documents

def _postings(rows: DataFrame, terms: list[bytes]) -> DataFrame:
    """How many terms each text has, and which of `terms` how often."""
    shared = rows.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(terms)})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, sizes, found, times, ends = batch.slice(at, 500), [], [], [], [0]
                for text in part.column("text").cast(pa.large_binary()):
                    words = terms_of(text.as_py())
                    held = Counter(map(number, words))
                    held.pop(None, None)
                    sizes.append(len(words))
                    found += held
                    times += held.values()
                    ends.append(len(found))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
                yield pa.record_batch([part.column("doc_id"), pa.array(sizes, pa.int64()), *lists],
                                      names=["doc_id", "size", "terms", "times"])

    return stored(rows.mapInArrow(find, "doc_id long, size long, terms array<int>, times array<int>"), "postings")


class Ranking:
    """The best documents so far for each query."""

    def __init__(self, queries: int, most: int):
        self.most, self.floor = most, np.ones(queries, np.int64)
        self.rows = np.zeros((4, 0), np.int64)      # query, score, whether the id is null, id

    def add(self, scores: np.ndarray, nameless: np.ndarray, ids: np.ndarray) -> None:
        """`scores` has a row for each query; a score of the floor may still win by its id."""
        query, doc = np.nonzero(scores >= self.floor[:, None])
        rows = np.concatenate([self.rows, [query, scores[query, doc], nameless[doc], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort((rows[3], rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.most]
        last = rows[:, rank == self.most - 1]
        self.floor[last[0]] = last[1]


def _best(postings: DataFrame, plan: tuple, weights: np.ndarray, n: int, total: int, most: int) -> DataFrame:
    """Each task's best documents for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((plan, weights))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (leaves, sums, queries), weights = shared.value
        using = defaultdict(list)
        for place, (term, times) in enumerate(leaves):
            using[term].append((place, times))
        best = Ranking(len(queries), most)
        step = CELLS // (len(leaves) + len(sums) + len(queries) + 1) + 1
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                held = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(batch.num_rows), held)
                term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                length = 75 + 25 * batch.column("size").to_numpy() * n // total
                score = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
                order = np.argsort(term, kind="stable")
                found, first = np.unique(term[order], return_index=True)
                partial: dict[int, np.ndarray] = {}
                for t, mine in zip(found.tolist(), np.split(order, first[1:])):
                    sum_of_term = np.zeros(batch.num_rows, np.int64)
                    sum_of_term[doc[mine]] = score[mine]
                    for place, count in using[t]:
                        partial[place] = sum_of_term * count
                for place, parts in enumerate(sums, len(leaves)):
                    if here := [partial[p] for p in parts if p in partial]:
                        partial[place] = sum(here)
                scores = np.zeros((len(queries), batch.num_rows), np.int64)
                for row, parts in zip(scores, queries):
                    for p in parts:
                        if p in partial:
                            row += partial[p]
                ids = batch.column("doc_id")
                best.add(scores, ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy())
        query, score, nameless, ids = best.rows
        yield pa.record_batch([query, pa.array(ids, mask=nameless > 0), score], names=["query", "doc_id", "score"])

    return postings.mapInArrow(rank, "query long, doc_id long, score long")


def _ranked(rows: DataFrame, queries: list[Counter], most: int) -> DataFrame:
    """`query` (its place in the list), `rank`, `doc_id` and `score`."""
    terms = sorted({t for q in queries for t in q})
    number = {t: i for i, t in enumerate(terms)}
    postings = _postings(rows, terms)
    n, total = postings.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    plan = shared_sums([Counter({number[t]: k for t, k in q.items()}) for q in queries])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (_best(postings, plan, weights, n, total, most)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def ranked(docs: DataFrame, queries: DataFrame, most: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The `most` best documents for each row of `queries`: `item_id`, `rank`, `doc_id`, `score`.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as
    a-z, in whole texts.  Scores are whole numbers: each term of the query, repeats
    included, adds its weight (rarer is higher) times its saturated frequency in the
    document, less in long ones.  Equal scores rank by ascending `doc_id`, null last.
    Queries or documents without terms, null texts included, are in no result; repeated
    rows of either are ranked each; other columns are ignored.

    The queries pass the driver in blocks of about BLOCK_BYTES, or one long query.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"))
    items = numbered(queries.select(F.col(item_col).alias("item_id"), text_of(item_text_col).alias("text")), "item")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        best = _ranked(rows, [Counter(terms_of(q.text.encode())) for q in held], most)
        names = docs.sparkSession.createDataFrame([(i, q["item"]) for i, q in enumerate(held)], "query long, item long")
        found.append(best.join(F.broadcast(names), "query"))
    return reduce(DataFrame.unionByName, found).join(items.drop("text"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, to find leaked benchmark texts."""
    return ranked(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
