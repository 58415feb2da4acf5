"""Token counts under a unigram vocabulary, without producing the tokens.

Distinct words form a trie, and the unigram forward score of every prefix is computed
once, however many words share it.  All prefixes of one length are computed together, as
arrays.  The probabilities of the pieces are fitted to all documents beforehand, by
expectation maximisation over the same trie.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import kept_by_worker, stored, text_of
from valuator.llm.tokenization import PRE_TOKEN, byte_symbols, read_definition
from valuator.sources.tables import read_table

#: Parts of texts whose count a worker remembers; a full table starts anew.
REMEMBERED = 1_000_000
#: Texts that are held in parts at once.
BATCH_ROWS = 2500
#: Words that share one trie.
TRIE_WORDS = 50_000
#: A space beside other white space: there, how a text splits depends on more than one word.
WIDE_SPACE = re.compile(r" (?:\s|\Z)|[^\S ] ")
#: Times that the probabilities are fitted to the documents.
ROUNDS = 2
#: Expected counts are added up in this fraction, as integers, so that their order changes nothing.
UNIT = 1 << 16


def piece_costs(definition: str) -> dict[bytes, float]:
    """Negative log probability of each byte-level piece before any text is seen.

    Public vocabularies list pieces by falling frequency and give no probabilities, so
    by Zipf's law the piece numbered r starts with one proportional to 1 / (r + 1).
    """
    vocab, byte = json.loads(definition)["model"]["vocab"], byte_symbols()
    pieces = {bytes(byte[c] for c in t): i for t, i in vocab.items() if all(c in byte for c in t)}
    norm = math.log(sum(1 / (i + 1) for i in pieces.values()))
    return {t: math.log(i + 1) + norm for t, i in pieces.items()}


class Splitter:
    """Cuts texts into words, by way of parts that are cheap to find and repeat often."""

    def __init__(self):
        self.words = regex.compile(PRE_TOKEN).findall

    def parts(self, text: str) -> list[str]:
        """The text cut before single spaces.  The words of all parts are those of the text."""
        if WIDE_SPACE.search(text):
            return self.words(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (`word`, `n`) stands in all of `texts`, one column of text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter()
        for batch in batches:
            parts, found = Counter(), Counter()
            for text in batch.column(0):
                parts.update(splitter.parts(text.as_py()))
            for part, n in parts.items():
                for word in splitter.words(part):
                    found[word] += n
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    found = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return stored(found.sortWithinPartitions("word"), "word-counts")


class Pieces:
    """Numbered pieces with their costs, and a trie of them read backwards: one walk back
    from a place finds every piece that ends there."""

    def __init__(self, costs: dict[bytes, float]):
        self.names, self.cost = list(costs), np.array(list(costs.values()))
        steps: dict[int, int] = {}
        ends = [-1]
        for number, name in enumerate(self.names):
            state = 0
            for byte in reversed(name):
                state = steps.setdefault(state << 8 | byte, len(ends))
                if state == len(ends):
                    ends.append(-1)
            ends[state] = number
        self.ends = np.array(ends)
        self.steps, self.states = np.array(sorted(steps.items()), np.int64).reshape(-1, 2).T.copy()

    def back(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The state after one more byte to the left; -1 if no piece has it."""
        step = state << 8 | byte
        at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
        return np.where(self.steps[at] == step, self.states[at], -1)


def _common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


class WordTrie:
    """The trie of sorted words with an arc for each place of a piece in it.

    Node 0 is the root, and longer prefixes have higher numbers; `levels` holds the first node of
    each length.  Arcs `first[i]` to `first[i + 1]` end in node i, each a `piece` that begins
    behind node `start`.  All single bytes must be pieces.
    """

    def __init__(self, words: list[bytes], pieces: Pieces):
        tails, shared, above, fresh, ends = [], [], [], [], []
        # New nodes on the path of the word before: length of the prefix above them, and the first of them.
        path, before, size = [(-1, 0)], b"", 1
        for word in words:
            same = _common_prefix(before, word)
            while path[-1][0] >= same:
                path.pop()
            length, node = path[-1]
            above.append(node + same - length - 1)
            shared.append(same)
            fresh.append(size)
            tails.append(word[same:])
            if len(word) > same:
                path.append((same, size))
                size += len(word) - same
            ends.append(size - 1 if len(word) > same else above[-1])
            before = word
        added = np.array([len(t) for t in tails])
        depth, parent = np.zeros(size, np.int64), np.arange(-1, size - 1)
        depth[1:] = np.arange(1, size) - np.repeat(np.array(fresh) - shared - 1, added)
        parent[np.array(fresh)[added > 0]] = np.array(above)[added > 0]
        by_depth = np.argsort(depth, kind="stable")
        number = np.empty(size, np.int64)
        number[by_depth] = np.arange(size)
        self.depth, self.ends = depth[by_depth], number[ends]
        self.parent = number[np.maximum(parent[by_depth], 0)]
        self.levels = np.searchsorted(self.depth, np.arange(1, self.depth[-1] + 2)).tolist()
        self._add_arcs(np.frombuffer(b"\0" + b"".join(tails), np.uint8)[by_depth].astype(np.int64), pieces)

    def _add_arcs(self, byte: np.ndarray, pieces: Pieces) -> None:
        end = at = np.arange(1, len(byte))
        state, found = np.zeros(len(end), np.int64), [np.zeros((3, 0), np.int64)]
        while len(end):
            state = pieces.back(state, byte[at])
            goes_on = state >= 0
            end, at, state = end[goes_on], self.parent[at[goes_on]], state[goes_on]
            piece = pieces.ends[state]
            found.append(np.stack([end, at, piece])[:, piece >= 0])
            end, at, state = end[at > 0], at[at > 0], state[at > 0]
        arcs = np.concatenate(found, axis=1)
        end, self.start, self.piece = arcs[:, np.argsort(arcs[0], kind="stable")]
        self.first = np.searchsorted(end, np.arange(len(byte) + 1))

    def _levels(self) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Per length of prefix: its nodes, the arcs into them, where each node's arcs begin, and how many it has."""
        for low, high in pairwise(self.levels):
            begin = self.first[low:high + 1]
            yield slice(low, high), slice(begin[0], begin[-1]), begin[:-1] - begin[0], np.diff(begin)

    def piece_counts(self, cost: np.ndarray) -> np.ndarray:
        """Pieces in the likeliest segmentation of each word, the shortest of equals."""
        score, count = np.zeros(len(self.depth)), np.zeros(len(self.depth), np.int64)
        for nodes, arcs, begin, n in self._levels():
            start = self.start[arcs]
            through = score[start] + cost[self.piece[arcs]]
            score[nodes] = np.minimum.reduceat(through, begin)
            longer = np.where(through == np.repeat(score[nodes], n), count[start] + 1, np.iinfo(np.int64).max)
            count[nodes] = np.minimum.reduceat(longer, begin)
        return count[self.ends]

    def expected(self, times: np.ndarray, cost: np.ndarray) -> np.ndarray:
        """How often each piece is expected, in units of 1 / UNIT, if each word stands there so many `times`.

        Every segmentation counts by its probability.  An arc's share of the probability of the
        prefix that it ends is the same for all words; what reaches a prefix is followed back
        word by word, so that rounding does not depend on the words that share the trie.
        """
        score, share = np.zeros(len(self.depth)), np.zeros(len(self.start))
        for nodes, arcs, begin, n in self._levels():
            through = score[self.start[arcs]] - cost[self.piece[arcs]]
            top = np.maximum.reduceat(through, begin)
            score[nodes] = top + np.log(np.add.reduceat(np.exp(through - np.repeat(top, n)), begin))
            share[arcs] = np.exp(through - np.repeat(score[nodes], n))
        length = self.depth[self.ends]
        place, node = np.cumsum(length + 1) - 1, self.ends
        mass = np.zeros(place[-1] + 1)
        mass[place] = times
        pieces, amounts = [np.zeros(0, np.int64)], [np.zeros(0)]
        while len(node := node[inside := node > 0]):
            place = place[inside]
            begin, n = self.first[node], self.first[node + 1] - self.first[node]
            arc = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            flow = np.repeat(mass[place], n) * share[arc]
            mass[np.repeat(place - self.depth[node], n) + self.depth[self.start[arc]]] += flow
            pieces.append(self.piece[arc])
            amounts.append(np.rint(flow * UNIT))
            node, place = self.parent[node], place - 1
        return np.bincount(np.concatenate(pieces), np.concatenate(amounts), len(cost)).astype(np.int64)


def expected_pieces(words: Iterable[tuple[bytes, int]], pieces: Pieces) -> np.ndarray:
    """How often each piece is expected in distinct `words` with their counts, in units of 1 / UNIT."""
    words, total = sorted(words), np.zeros(len(pieces.names), np.int64)
    for i in range(0, len(words), TRIE_WORDS):
        some, times = zip(*words[i:i + TRIE_WORDS])
        total += WordTrie(some, pieces).expected(np.array(times, float), pieces.cost)
    return total


def fitted_costs(words: DataFrame, costs: dict[bytes, float]) -> dict[bytes, float]:
    """The costs after one more round of expectation maximisation over `words`, a table of `word_counts`.

    Each piece counts once more than expected, so that all stay possible.  The driver gets one
    number per piece of the vocabulary.
    """
    shared = words.sparkSession.sparkContext.broadcast({"from": costs})

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept_by_worker(shared.value, Pieces)
        total = sum(expected_pieces(((w.as_py().encode(), n.as_py()) for w, n in zip(*batch.columns)), pieces) for batch in batches)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(np.atleast_1d(total)[found])], names=["piece", "n"])

    sums = words.select("word", "n").mapInArrow(expect, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    counts = {r.piece: r.n / UNIT for r in sums}
    total = math.log(math.fsum(counts.values()) + len(costs))
    return {piece: total - math.log(counts.get(i, 0) + 1) for i, piece in enumerate(costs)}


def trie_counts(words: Iterable[bytes], pieces: Pieces) -> dict[bytes, int]:
    """Pieces in the likeliest segmentation of each distinct word (the shortest of equals)."""
    words, out = sorted(set(words)), {}
    for i in range(0, len(words), TRIE_WORDS):
        some = words[i:i + TRIE_WORDS]
        out.update(zip(some, WordTrie(some, pieces).piece_counts(pieces.cost).tolist()))
    return out


class WordCounter:
    """Counts texts batch by batch, remembering their parts from one batch to the next."""

    def __init__(self, costs: dict[bytes, float]):
        self.pieces, self.splitter = Pieces(costs), Splitter()
        self.known: dict[str, int] = {}

    def count(self, texts: pd.Series) -> pd.Series:
        split = [self.splitter.parts(t) for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = set().union(*split)
        words = {part: [w.encode() for w in self.splitter.words(part)] for part in new}
        counts = trie_counts((w for some in words.values() for w in some), self.pieces)
        self.known |= {part: sum(map(counts.__getitem__, some)) for part, some in words.items()}
        return pd.Series([sum(map(self.known.__getitem__, parts)) for parts in split], dtype="int64")


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path: str | None = None,
                 rounds: int = ROUNDS) -> DataFrame:
    """`doc_id`, `n_chars` and `n_tokens` of every whole text under a unigram model of all texts.

    `path` names a byte-level tokenizer definition whose pieces are used, by default the
    one in the folder TOKENIZER_DIR; their
    probabilities are fitted to `docs` in `rounds` rounds.  A null or empty text has no tokens.
    Rows that repeat are counted each; other columns are ignored.
    """
    costs, words = piece_costs(read_definition(path)), word_counts(docs.select(text_of(text_col)))
    for _ in range(rounds):
        costs = fitted_costs(words, costs)
    counter = docs.sparkSession.sparkContext.broadcast({"from": costs})

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counted = kept_by_worker(counter.value, WordCounter).count
        return pd.concat([texts.iloc[:0].astype("int64"), *(counted(texts.iloc[i:i + BATCH_ROWS]) for i in range(0, len(texts), BATCH_ROWS))])

    return docs.select(F.col(id_col).alias("doc_id"), F.length(text_of(text_col)).cast("long").alias("n_chars"),
                       count(text_of(text_col)).alias("n_tokens"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unigram token count of every document, to budget training tokens."""
    return token_counts(read_table(spark, source_dir, "documents"))
