"""Language-model scores from a log-frequency Bloom filter of word and word-pair counts.

A count c is rounded down to a level, half an octave each, and the filter holds the
n-gram once for each level up to its own.  Asking for level 1, 2, 3 and so on until one
is missing gives the count back; a wrong answer is off by one level in all but a few
cases in a thousand.  The score of a word v after u is

    (count(u v) + WEIGHT * p(v)) / (count(u) + WEIGHT),    p(v) = (count(v) + 1) / (N + V + 1)

Counting, building and asking all run in tasks.  Words are numbers of 64 bits there,
hashed for a whole batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import BLANKS, kept_by_worker, most_frequent, numbered, stored, text_of
from valuator.sources.tables import read_table

#: How much the single word counts beside the pair: as many sightings of the word before it.
WEIGHT = 2000.0
#: Bits that each level of an n-gram sets, for 1 wrong answer in 2 ** BITS.
BITS = 8
#: Text whose n-grams make up one block of the filter.
BLOCK_BYTES = 8 << 20
#: Size of the filter parts that are broadcast one after another; documents are read once for each.
PART_BYTES = 128 << 20
#: Words whose exact counts are broadcast; those of rarer words are joined.
FREQUENT_WORDS = 1_000_000
#: Text that is hashed at once, and n-grams that a task adds up before it hands them on.
SLICE_BYTES, PENDING = 1 << 20, 3_000_000

U = np.uint64
STEP = U(0x9E3779B97F4A7C15)
#: Follows the last word of each text, and stands before the first.
END = U(0x5851F42D4C957F2D)
#: Smallest count of each level from 1 on, and the count that a level stands for.
FLOORS = np.unique(np.floor(2 ** (np.arange(126) / 2)).astype(np.int64))
COUNTS = np.concatenate([[0.0], np.sqrt(1.0 * FLOORS * (np.append(FLOORS[1:], 2.0 * FLOORS[-1]) - 1))])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    for _ in range(2):
        x = (x ^ (x >> U(32))) * U(0xD6E8FEB86659FD93)
    return x ^ (x >> U(32))


# ---------------------------------------------------------------- words

class WordHashes:
    """Hashes the words of many texts at once: a polynomial over a random number for each byte.

    Prefix sums give every word's polynomial without a loop over words.  A-Z count as a-z.
    """

    def __init__(self):
        self.letter = mixed(np.arange(1, 257, dtype=U) * STEP)
        self.letter[65:91] = self.letter[97:123]
        self.in_word = np.ones(256, bool)
        self.in_word[list(BLANKS.encode())] = False
        self.up = self.down = np.ones(1, U)

    def _powers(self, n: int) -> None:
        if n > len(self.up):
            back = U(pow(int(STEP), -1, 1 << 64))
            self.up, self.down = (np.multiply.accumulate(np.append(U(1), np.full(n, r, U))) for r in (STEP, back))

    def _hashes(self, data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        out, i = np.empty(len(first), U), 0
        while i < len(first):
            begin = first[i]
            j = max(i + 1, int(np.searchsorted(last, begin + SLICE_BYTES)))
            part = data[begin:last[j - 1] + 1]
            self._powers(len(part))
            sums = np.zeros(len(part) + 1, U)
            np.cumsum(self.letter[part] * self.up[:len(part)], out=sums[1:])
            a, b = first[i:j] - begin, last[i:j] - begin
            out[i:j] = mixed((sums[b + 1] - sums[a]) * self.down[a])
            i = j
        return out

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words of each text and its END, one text after another; and how many each text has."""
        texts = texts.cast(pa.large_binary())
        _, ends, data = texts.buffers()
        ends = np.frombuffer(ends, np.int64)[texts.offset:][:len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
        ends = ends - ends[0]
        inside = self.in_word[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[ends] = True
        first = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
        last = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False)))
        text = np.searchsorted(ends, first, side="right") - 1
        tokens = np.full(len(first) + len(texts), END)
        tokens[np.arange(len(first)) + text] = self._hashes(data, first, last)
        return tokens, np.bincount(text, minlength=len(texts)) + 1


def pairs(tokens: np.ndarray) -> np.ndarray:
    """Each token together with the one before it."""
    return mixed(np.append(END, tokens[:-1]) * U(3) + tokens)


def _slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with few bytes of text, or one long text."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(size, (size[i - 1] if i else 0) + SLICE_BYTES, side="right")))
            yield batch.slice(i, j - i)
            i = j


# ---------------------------------------------------------------- the filter

def _block_of(keys: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks share the range of keys evenly, in order."""
    return ((keys >> U(32)) * U(blocks)) >> U(32)


def _places(keys: np.ndarray, level: int, size: np.ndarray | U) -> Iterator[np.ndarray]:
    """The bits that stand for a level of each key, within its block of `size` bits."""
    at = mixed(keys + U(level * int(STEP) % (1 << 64)))
    step = mixed(at) | U(1)
    for _ in range(BITS):
        yield ((at >> U(32)) * size) >> U(32)
        at = at + step


def _block_bits(keys: np.ndarray, counts: np.ndarray) -> bytes:
    levels = np.searchsorted(FLOORS, counts, side="right")
    bits = np.zeros((int(levels.sum() * BITS / np.log(2)) // 8 + 8) * 8, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        for place in _places(keys, level, U(len(bits))):
            bits[place] = True
    return np.packbits(bits).tobytes()


class CountFilter:
    """Some blocks of the filter, as (all blocks, bytes of each held block, their bits); n-grams of others have level 0."""

    def __init__(self, part: tuple[int, dict[int, int], bytes]):
        self.blocks, held, bits = part
        self.bits = np.frombuffer(bits, np.uint8)
        self.start, self.size = np.zeros(self.blocks, U), np.zeros(self.blocks, U)
        end = 0
        for block, size in held.items():
            self.start[block], self.size[block] = end * 8, size * 8
            end += size

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, by asking for one level after another."""
        keys, back = np.unique(keys, return_inverse=True)
        found, block = np.zeros(len(keys), np.uint8), _block_of(keys, self.blocks)
        alive = np.flatnonzero(self.size[block] > 0)
        for level in range(1, len(FLOORS) + 1):
            start, size = self.start[block[alive]], self.size[block[alive]]
            held = np.ones(len(alive), bool)
            for i, place in enumerate(_places(keys[alive], level, size)):
                place = place + start
                held &= (self.bits[place >> U(3)] << (place & U(7)).astype(np.uint8)) & 128 > 0
            alive = alive[held]
            if not len(alive):
                break
            found[alive] = level
        return found[back]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def counted(texts: DataFrame) -> tuple[DataFrame, int]:
    """Count the words and word pairs of the column `text`; a row for each block of the filter.

    Columns: `block`, its `bits`, and its words with their exact counts, `words` of
    struct<word, n>.  Tasks add up what they read before they hand it on, and blocks
    share the n-grams evenly, so no block has a hot key.  Also returns the number of blocks.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, pending = WordHashes(), []

        def add_up() -> pa.RecordBatch:
            tokens = np.concatenate(pending)
            pending.clear()
            found = [np.unique(keys, return_counts=True) for keys in (tokens, pairs(tokens))]
            cuts = [np.searchsorted(_block_of(keys, blocks), np.arange(blocks + 1)) for keys, _ in found]
            rows = [[keys[a:b].tobytes() for (keys, _), cut in zip(found, cuts) for a, b in [cut[i:i + 2]]]
                    + [n[a:b].astype(np.uint32).tobytes() for (_, n), cut in zip(found, cuts) for a, b in [cut[i:i + 2]]]
                    for i in range(blocks)]
            kept = [i for i, row in enumerate(rows) if any(row)]
            return pa.record_batch([pa.array(kept, pa.int32()),
                                    *(pa.array([rows[i][k] for i in kept], pa.binary()) for k in range(4))],
                                   names=["block", "words", "pairs", "word_n", "pair_n"])

        for part in _slices(batches):
            pending.append(hashes.tokens(part.column("text"))[0])
            if sum(map(len, pending)) >= PENDING:
                yield add_up()
        if pending:
            yield add_up()

    def build(rows: pa.Table) -> pa.Table:
        def read(keys: str, counts: str) -> tuple[np.ndarray, np.ndarray]:
            return _summed(np.frombuffer(b"".join(rows[keys].to_pylist()), U),
                           np.frombuffer(b"".join(rows[counts].to_pylist()), np.uint32).astype(np.int64))

        words, n = read("words", "word_n")
        bits = _block_bits(*map(np.concatenate, zip((words, n), read("pairs", "pair_n"))))
        each = pa.StructArray.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])
        return pa.table({"block": rows["block"][:1], "bits": pa.array([bits], pa.binary()),
                         "words": pa.ListArray.from_arrays(pa.array([0, len(each)], pa.int32()), each)})

    parts = texts.select("text").mapInArrow(count, "block int, words binary, pairs binary, word_n binary, pair_n binary")
    built = parts.groupBy("block").applyInArrow(build, "block int, bits binary, words array<struct<word: long, n: long>>")
    return stored(built, "ngram-counts"), blocks


# ---------------------------------------------------------------- scores

def _levels(rows: DataFrame, filters: DataFrame, blocks: int) -> DataFrame:
    """`row` and `levels` of its words, then of its pairs, a byte each: a row for each part of the filter."""
    parts, room = [[]], PART_BYTES
    for block, size in filters.select("block", F.octet_length("bits")).collect():
        if size > room and parts[-1]:
            parts, room = [*parts, []], PART_BYTES
        parts[-1].append(block)
        room -= size
    found = []
    for held in parts:
        table = filters.where(F.col("block").isin(held)).select("block", "bits").toArrow()
        sizes = dict(zip(table["block"].to_pylist(), pc.binary_length(table["bits"]).to_pylist()))
        shared = rows.sparkSession.sparkContext.broadcast(
            {"from": (blocks, sizes, b"".join(x.as_buffer() for x in table["bits"]))})
        del table

        def ask(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            hashes, counts = WordHashes(), kept_by_worker(shared.value, CountFilter)
            for batch in _slices(batches):
                tokens, n = hashes.tokens(batch.column("text"))
                single, double = (counts.levels(keys).tobytes() for keys in (tokens, pairs(tokens)))
                ends = np.append(0, np.cumsum(n))
                levels = [single[a:b] + double[a:b] for a, b in zip(ends, ends[1:])]
                yield pa.record_batch([batch.column("row"), pa.array(levels, pa.binary())], names=["row", "levels"])

        answers = stored(rows.select("row", "text").mapInArrow(ask, "row long, levels binary"), "ngram-levels")
        shared.destroy()
        found.append(answers)
    return reduce(DataFrame.unionByName, found)


def _model_scores(levels: DataFrame, n: int, v: int) -> DataFrame:
    """`row` and its `score`, from the levels that the parts of the filter gave."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for parts in batch.column("levels"):
                found = np.maximum.reduce([np.frombuffer(x.as_buffer(), np.uint8) for x in parts.values])
                word, pair = COUNTS[found].reshape(2, -1)
                single = (word + 1) / (n + v + 1)
                scores.append(np.log10((pair + WEIGHT * single) / (np.roll(word, 1) + WEIGHT)).sum())
            yield pa.record_batch([batch.column("row"), pa.array(scores, pa.float64())], names=["row", "score"])

    return levels.groupBy("row").agg(F.collect_list("levels").alias("levels")).mapInArrow(score, "row long, score double")


def _word_scores(rows: DataFrame, counts: DataFrame, n: int, v: int) -> DataFrame:
    """`row`, `n_tokens`, `n_known` and `base_score`, by exact word counts.

    Frequent words are looked up in a broadcast table of bounded size; the others leave
    the task once per text and are joined.
    """
    frequent = most_frequent(counts, FREQUENT_WORDS)
    table = counts.where(frequent).select("word", "n").toArrow()
    order = np.argsort(table["word"].to_numpy())
    shared = rows.sparkSession.sparkContext.broadcast(
        (table["word"].to_numpy()[order], table["n"].to_numpy()[order]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (words, known) = WordHashes(), shared.value
        for batch in _slices(batches):
            tokens, size = hashes.tokens(batch.column("text"))
            tokens, text = tokens.view(np.int64), np.repeat(np.arange(len(size)), size)
            at = np.searchsorted(words, tokens)
            at[at == len(words)] = 0
            here = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
            base = np.bincount(text[here], np.log10((known[at[here]] + 1) / (n + v + 1)), len(size))
            ends = np.append(0, np.cumsum(np.bincount(text[~here], minlength=len(size))))
            yield pa.record_batch(
                [batch.column("row"), pa.array(size), pa.array(np.bincount(text[here], minlength=len(size))), pa.array(base, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[~here]))],
                names=["row", "n_tokens", "n_known", "base_score", "others"])

    looked_up = stored(rows.select("row", "text").mapInArrow(
        look_up, "row long, n_tokens long, n_known long, base_score double, others array<long>"), "word-scores")
    times = F.col("times")
    rare = (looked_up.select("row", F.explode("others").alias("word")).groupBy("word", "row").agg(F.count("*").alias("times"))
            .join(counts.where(~frequent), "word", "left")
            .select("row", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("n") > 0, times).otherwise(0).alias("n_known"),
                    (times * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(n + v + 1)))).alias("base_score")))
    return looked_up.drop("others").unionByName(rare).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score")])


def scored(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text by a model of the words in the rows that `training` picks.

    Tokens are the words between ASCII white space, A-Z as a-z, and one end for each text.
    Returns a row for each row of `docs`: `doc_id`, `held_out` (not picked), `n_tokens`,
    `n_known` (tokens that training rows have), `train_tokens` (all of theirs),
    `base_score` (log10 probability by exact word counts alone) and `score` (by the filter,
    with the word before each).  Null and empty texts have one token, the end.  Repeated
    rows, with or without an id, are learned from and scored each; other columns are ignored.
    Without training rows every text scores 0.
    """
    rows = numbered(docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"),
                                (~F.coalesce(training, F.lit(False))).alias("held_out")), "row")
    filters, blocks = counted(rows.where("NOT held_out"))
    counts = filters.select(F.inline("words"))
    v, n = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    return (rows.drop("text").join(_word_scores(rows, counts, n, v), "row")
            .join(_model_scores(_levels(rows, filters, blocks), n, v), "row")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents by a model of six sevenths of them; the rest is held out."""
    rest = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return scored(read_table(spark, source_dir, "documents"), rest != 2)
