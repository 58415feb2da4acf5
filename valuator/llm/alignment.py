"""How the tokens of two tokenizers correspond, over a whole collection.

Both tokenizers cut the same bytes.  Places where both end a token divide a text into
groups; the tokens of a group are linked.  Most groups are one token on either side with
the same bytes: those need no pairs, as a vector over the vocabulary counts them.  Only
the pairs of other groups are shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import kept_by_worker, most_frequent, stored, text_of
from valuator.sources.tables import read_table

RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before merging, as its publisher states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that a task tokenizes at once, or one long text; pairs that it adds up before it hands them on.
SLICE_CHARS, PENDING = 1_000_000, 4_000_000
#: Pairs whose counts are broadcast; those of rarer ones are joined.
FREQUENT_PAIRS = 1_000_000


class TokenPair:
    """Both tokenizers, and the bytes of their tokens."""

    def __init__(self, files: tuple[bytes, bytes]):
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, files[0].splitlines())}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        known = {t: i for i, t in reversed(list(enumerate(self.b_bytes)))}
        known |= {t: i for i, t in enumerate(self.b_bytes) if not self.b.is_byte(i)}
        #: For each token of A the token of B with the same bytes, or -1.
        self.same = np.array([known.get(t, -1) for t in self.a_bytes])
        #: Each token's number with what may follow it: within its side, or at the side's end.
        self.words = [f"{i}{after}" for size, ends in ((self.a_size, ",|"), (self.b_size, ",;"))
                      for after in ends for i in range(len(size))]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The tokens of each text under A and B; none where either does not spell it."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode(texts, num_threads=1) if texts else []
        for i, text in enumerate(texts):
            want = b" " + text.encode()
            if not text or any(b"".join(map(side.__getitem__, ids)) != want
                               for side, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(x) for x in lists], np.int64)
    return np.fromiter(chain.from_iterable(lists), np.int64, int(size.sum())), size


def aligned(pair: TokenPair, texts: list[str]) -> dict[str, list | np.ndarray]:
    """Groups and links of each text.

    All texts are aligned in one go: both tokenizers end a token where a text ends, so no
    group crosses from one text to the next.
    """
    (a, n_a), (b, n_b) = map(_flat, pair.encode(texts))
    a_end, b_end = np.cumsum(pair.a_size[a]), np.cumsum(pair.b_size[b])
    ends = a_end[np.append(b_end, -1)[np.searchsorted(b_end, a_end)] == a_end]
    a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
    in_a, in_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
    text = np.repeat(np.arange(len(texts)), n_a)
    group_text = text[np.cumsum(in_a) - 1]

    # The groups as text: A's tokens, then B's, each with its separator.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, np.cumsum(in_b))[a_group]] = a + len(pair.a_size) * (np.diff(a_group, append=-1) != 0)
    order[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = (
        b + 2 * len(pair.a_size) + len(pair.b_size) * (np.diff(b_group, append=-1) != 0))
    cut = np.append(0, np.cumsum(n_a + n_b))
    written = list(map(pair.words.__getitem__, order.tolist()))
    digests = [hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if i < j else "" for i, j in zip(cut, cut[1:])]

    # One token on either side with the same bytes: the token of A says it all.
    first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    plain = (in_a == 1) & (in_b == 1)
    plain[plain] = pair.same[a[first_a[plain]]] == b[first_b[plain]]
    # In other groups each kind of token of A meets each kind of B, as often as both occur.
    width = len(pair.b_size)
    kinds_a, times_a = np.unique(a_group[~plain[a_group]] << 32 | a[~plain[a_group]], return_counts=True)
    kinds_b, times_b = np.unique(b_group[~plain[b_group]] << 32 | b[~plain[b_group]], return_counts=True)
    begin, end = (np.searchsorted(kinds_b >> 32, kinds_a >> 32, side=s) for s in ("left", "right"))
    meets = end - begin
    mine = np.repeat(np.arange(len(kinds_a)), meets)
    other = np.arange(len(mine)) - np.repeat(np.cumsum(meets) - meets, meets) + begin[mine]
    links = (kinds_a[mine] & 0xFFFFFFFF) * width + (kinds_b[other] & 0xFFFFFFFF)
    token = a[first_a[plain]]
    keys = np.concatenate([token * width + pair.same[token], links])
    where = np.concatenate([group_text[plain], group_text[kinds_a[mine] >> 32]])
    times = np.concatenate([np.ones(len(token), np.int64), times_a[mine] * times_b[other]])
    place = where * (len(pair.a_size) * width) + keys
    by_pair = np.argsort(place, kind="stable")
    first = np.flatnonzero(np.diff(place[by_pair], prepend=-1))
    keys, where = keys[by_pair][first], where[by_pair][first]
    times = np.add.reduceat(times[by_pair], first) if len(first) else times
    return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(group_text, minlength=len(texts)), "digest": digests,
            "text": where, "a": keys // width, "b": keys % width, "times": times}


LINKS = "a array<int>, b array<int>, times array<long>"


def _linked(rows: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """Each row with its counts, digest and distinct links."""
    shared = rows.sparkSession.sparkContext.broadcast({"from": files})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, i = np.cumsum(batch.column("size").to_numpy()), 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + SLICE_CHARS, side="right")))
                part = batch.slice(i, j - i)
                found = aligned(kept_by_worker(shared.value, TokenPair), part.column("text").to_pylist())
                ends = pa.array(np.searchsorted(found["text"], np.arange(j - i + 1)), pa.int32())
                yield pa.record_batch(
                    [part.column("row"), part.column("doc_id"), *(pa.array(found[c], pa.int64()) for c in ("n_a", "n_b", "n_groups")),
                     pa.array(found["digest"], pa.string()),
                     *(pa.ListArray.from_arrays(ends, pa.array(found[c], t))
                       for c, t in (("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())))],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "a", "b", "times"])
                i = j

    return stored(rows.mapInArrow(
        align, f"row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, {LINKS}"), "token-links")


def pair_counts(linked: DataFrame, same: np.ndarray) -> DataFrame:
    """`a`, `b` and `n`, the number of rows that link them.

    A task counts links between tokens with the same bytes in a vector over the
    vocabulary, and hands it on once; other pairs it adds up in parts.
    """
    shared = linked.sparkSession.sparkContext.broadcast(same)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, pending = np.zeros(len(shared.value), np.int64), []

        def handed(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([a.astype(np.int32), b.astype(np.int32), n], names=["a", "b", "n"])

        def add_up() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(pending), return_counts=True)
            pending.clear()
            return handed(pairs >> 32, pairs & 0xFFFFFFFF, n)

        for batch in batches:
            a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in "ab")
            alike = shared.value[a] == b
            plain += np.bincount(a[alike], minlength=len(plain))
            pending.append(a[~alike] << 32 | b[~alike])
            if sum(map(len, pending)) >= PENDING:
                yield add_up()
        if pending:
            yield add_up()
        token = np.flatnonzero(plain)
        yield handed(token, shared.value[token], plain[token])

    return stored(linked.select("a", "b").mapInArrow(count, "a int, b int, n long")
                  .groupBy("a", "b").agg(F.sum("n").alias("n")), "pair-counts")


def _weighed(linked: DataFrame, counts: DataFrame, tokens: int) -> DataFrame:
    """`row`, `n_best` and `count_sum`, from the counts of each row's links."""
    best = np.zeros(tokens, np.int64)
    for a, n in counts.groupBy("a").agg(F.max("n")).collect():
        best[a] = n
    frequent = most_frequent(counts, FREQUENT_PAIRS)
    table = counts.where(frequent).select((F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "n").toArrow()
    order = np.argsort(table["pair"].to_numpy())
    shared = linked.sparkSession.sparkContext.broadcast((table["pair"].to_numpy()[order], table["n"].to_numpy()[order], best))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            a, b, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("a", "b", "times"))
            row = np.repeat(np.arange(batch.num_rows), batch.column("a").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, a << 32 | b), max(len(pairs) - 1, 0))
            here = pairs[at] == a << 32 | b if len(pairs) else np.zeros(len(a), bool)
            count, most = n[at[here]], best[a[here]]
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row[here], times[here] * (count == most))
            np.add.at(sums[1], row[here], times[here] * count)
            ends = pa.array(np.append(0, np.cumsum(np.bincount(row[~here], minlength=batch.num_rows))), pa.int32())
            others = pa.StructArray.from_arrays(
                [pa.array(a[~here], pa.int32()), pa.array(b[~here], pa.int32()), pa.array(times[~here]), pa.array(best[a[~here]])],
                names=["a", "b", "times", "most"])
            yield pa.record_batch([batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(ends, others)],
                                  names=["row", "n_best", "count_sum", "others"])

    looked_up = stored(linked.select("row", "a", "b", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, others array<struct<a: int, b: int, times: long, most: long>>"), "link-counts")
    rare = looked_up.select("row", F.inline("others")).join(counts.where(~frequent), ["a", "b"]).select(
        "row", F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("n")).alias("count_sum"))
    return looked_up.drop("others").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def read_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both tokenizers' files in `folder`, by default the one that TOKENIZER_DIR names."""
    found = []
    for name in (RANKS_FILE, PIECES_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return found[0], found[1]


def token_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Align every whole text; returns the rows and the table of pair counts (`a`, `b`, `n`).

    Rows: `doc_id`, tokens `n_a` and `n_b`, `n_groups`, `n_links` (pairs of token
    occurrences in one group), `n_best` (links to a partner that no other of A's token
    beats in documents), `count_sum` (documents that hold the pair, summed over links) and
    `groups_sha256`.  Texts that are null, empty or not spelled in full by both tokenizers
    have no tokens.  Repeated rows count each; other columns are ignored.
    """
    files = read_files(folder)
    pair = TokenPair(files)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                       text_of(text_col).alias("text")).withColumn("size", F.length("text").cast("long"))
    linked = _linked(rows, files)
    counts = pair_counts(linked, pair.same)
    links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    out = (linked.select("row", "doc_id", "n_a", "n_b", "n_groups", links.alias("n_links"), "groups_sha256")
           .join(_weighed(linked, counts, len(pair.same)), "row")
           .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
    return out, counts


def document_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of all documents under two vocabularies correspond."""
    return token_links(read_table(spark, source_dir, "documents"))[0]
