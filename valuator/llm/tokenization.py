"""Byte-pair encoding and decoding by a deterministic automaton.

The automaton reads token labels and accepts exactly the sequences that the merge
rules produce.  It starts as one state with an arc for each byte.  Each merge of u
and v adds a gadget: the state behind u is copied without its arc v, and wherever u
could be read, an arc labelled uv now leads to where v led.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import kept_by_worker, text_of
from valuator.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
#: How byte-level tokenizers split a text before merging: English endings, then runs of
#: letters, of numbers or of other signs, each with one space before it, then white space.
PRE_TOKEN = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words and decided arcs that a worker remembers; a full table starts anew.
REMEMBERED = 250_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """The automaton of a list of merges over numbered tokens.

    Copied states are not stored arc by arc: a state remembers which state it was
    copied from and when, and each merge the one arc that it removed.  `follows` reads
    an arc through these copies and keeps the answer in the transition table.
    """

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.ids = {t: i for t, i in ids.items() if len(t) == 1}
        self.born: dict[int, int] = dict.fromkeys(self.ids.values(), 0)
        self.parts: dict[int, tuple[int, int]] = {}
        self.removed: dict[tuple[int, int], int] = {}
        self.table: dict[int, bool] = {}
        for time, (u, v) in enumerate(merges, 1):
            self._add_gadget(ids[u], ids[v], ids[u + v], u + v, time)
        self.length = {i: len(t) for t, i in self.ids.items()}
        self.heads: dict[bytes, int] = {}
        for head in sorted({t[:i] for t in self.ids for i in range(1, len(t) + 1)}):
            self.heads[head] = self.ids[head] if head in self.ids else self.heads[head[:-1]]
        self.shorter = {i: self.heads.get(t[:-1], -1) for t, i in self.ids.items()}

    def _add_gadget(self, u: int, v: int, joined: int, label: bytes, time: int) -> None:
        if joined in self.born:
            raise ValueError(f"two merges make {label!r}")
        if self._arc(u, v):
            self.born[joined], self.parts[joined], self.ids[label] = time, (u, v), joined
        self.removed[u, v] = time

    def _arc(self, x: int, y: int) -> bool:
        """Whether label y may follow label x, by the gadgets added so far."""
        limit = len(self.removed) + 2
        while True:
            if self.removed.get((x, y), limit) < limit:
                return False
            if self.born[x] > self.born[y]:
                limit, x = self.born[x], self.parts[x][1]
            elif self.born[y]:
                limit, y = self.born[y] + 1, self.parts[y][0]
            else:
                return True

    def follows(self, x: int, y: int) -> bool:
        """`_arc`, kept in the transition table."""
        if len(self.table) >= REMEMBERED:
            self.table.clear()
        known = self.table[x << 32 | y] = self._arc(x, y)
        return known

    def encode(self, word: bytes) -> list[int]:
        """The labels on the automaton's only path that spells `word`.

        Tries the longest label first and steps back where no arc leads on.  Only one path
        reaches any place in the word, so a place that led nowhere is not tried again.
        """
        heads, table, length, end = self.heads.get, self.table.get, self.length, len(word)
        path: list[int] = []
        dead, at, state, token = set(), 0, -1, -1
        while at < end:
            if token < 0:
                stop = at + 1
                longer = heads(word[at:stop])
                while longer is not None:
                    token = longer
                    stop += 1
                    longer = heads(word[at:stop]) if stop <= end else None
            while token >= 0:
                if state < 0 or (arc := table(state << 32 | token)) or arc is None and self.follows(state, token):
                    if at + length[token] not in dead:
                        break
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += length[token]
                state, token = token, -1
            else:
                while token < 0:
                    dead.add(at)
                    last = path.pop()
                    at -= length[last]
                    token = self.shorter[last]
                state = path[-1] if path else -1
        return path


def _vocabulary(spec: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Numbers of the byte-level tokens, and of the added (special) ones."""
    byte = byte_symbols()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}, added


class Encoder:
    """Encodes whole texts as packed token numbers (unsigned 32-bit, little-endian)."""

    def __init__(self, definition: str):
        spec, byte = json.loads(definition), byte_symbols()
        ids, added = _vocabulary(spec)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.automaton = MergeAutomaton(ids, [tuple(bytes(byte[c] for c in t) for t in m) for m in pairs])
        self.added = {t: i.to_bytes(4, "little") for t, i in added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")").split
        self.words = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, bytes] = {}
        self.blank: dict[str, bytes] = {}

    def _unit(self, unit: str) -> bytes:
        """Encode words that no table knows yet."""
        if len(self.known) + len(self.blank) >= REMEMBERED:
            self.known.clear()
            self.blank.clear()
        words = self.words(unit)
        if len(words) > 1:
            packed = b"".join([self.known.get(w) or self.blank.get(w) or self._unit(w) for w in words])
        else:
            tokens = self.automaton.encode(unit.encode())
            packed = struct.pack(f"<{len(tokens)}I", *tokens)
        (self.blank if unit.isspace() else self.known)[unit] = packed
        return packed

    def _pieces(self, text: str) -> list[bytes]:
        """Encoded parts of a text, which is cut before every single space.

        Words end there at the latest.  Only longer white space splits in a way that depends
        on what follows it; a part that is all white space shows that the text has some.
        """
        first, *others = text.split(" ")
        units = [first, *map(" ".__add__, others)]
        packed = list(map(self.known.get, units))
        if None in packed:
            if any(u.isspace() for p, u in zip(packed, units) if p is None):
                return [self.known.get(w) or self.blank.get(w) or self._unit(w) for w in self.words(text)]
            packed = [self._unit(u) if p is None else p for p, u in zip(packed, units)]
        return packed

    def encode(self, text: str) -> bytes:
        out: list[bytes] = []
        for piece in self.split_added(text) if self.added else [text]:
            out += [self.added[piece]] if piece in self.added else self._pieces(piece)
        return b"".join(out)


class Decoder:
    """Turns packed token numbers into the text that their labels spell."""

    def __init__(self, definition: str):
        ids, added = _vocabulary(json.loads(definition))
        self.label = ({i: t for t, i in ids.items()} | {i: t.encode() for t, i in added.items()}).__getitem__

    def decode(self, packed: bytes) -> str:
        """Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.label, memoryview(packed).cast("I"))).decode("utf-8", "replace")


def read_definition(path: str | None = None) -> str:
    """The tokenizer definition at `path`, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def _in_slices(batches: Iterator[pd.Series], apply: Callable, rows: int = 500) -> Iterator[pd.Series]:
    """Hand results on every few rows, so that a worker never holds those of a whole batch."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i:i + rows].map(apply)


def encoded(docs: DataFrame, text_col: str = "text", out: str = "ids", path: str | None = None) -> DataFrame:
    """Add the token numbers of each whole text as binary (unsigned 32-bit, little-endian).

    `path` names a byte-level tokenizer definition, by default the one in the folder
    TOKENIZER_DIR.  The driver reads it; each worker compiles it once and remembers the words
    that it has encoded.  Special tokens that a
    text spells out become those tokens, and none are added.  A null text is empty.
    """
    encoder = docs.sparkSession.sparkContext.broadcast({"from": read_definition(path)})

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _in_slices(batches, kept_by_worker(encoder.value, Encoder).encode)

    return docs.withColumn(out, encode(text_of(text_col)))


def decoded(rows: DataFrame, ids_col: str = "ids", out: str = "decoded", path: str | None = None) -> DataFrame:
    """Add the text that packed token numbers spell, special tokens included."""
    decoder = rows.sparkSession.sparkContext.broadcast({"from": read_definition(path)})

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _in_slices(batches, kept_by_worker(decoder.value, Decoder).decode)

    return rows.withColumn(out, decode(F.coalesce(F.col(ids_col), F.lit(b""))))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode every text of `docs`; token count and digests of both results."""
    rows = decoded(encoded(docs.select("doc_id", "text")))
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(read_table(spark, source_dir, "documents"))
