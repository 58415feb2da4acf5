"""Toxicity of documents: a learned lexicon, matched in spite of misspellings.

Labelled documents give stems that toxic texts use far more than others.  The stems form
a trie; its intersection with Levenshtein automata is one automaton that reads a word
letter by letter and tells which stem it starts with, give or take an edit.  Matches
count less where their surroundings show a quotation.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.common import kept_by_worker, stored, text_of
from valuator.sources.tables import read_table

#: Labelled documents of each class that the lexicon and the weights are learned from, at most.
SAMPLE_ROWS = 4000
THRESHOLD = 0.7
STEM_LETTERS = (4, 16)
MIN_TOXIC = 6
MIN_WEIGHT = 2.0
#: Stems of so many letters may have an edit.
FUZZY_LETTERS = 5
#: Hits in a window of so many words support each other.
WINDOW_WORDS = 30
REMEMBERED = 500_000
TOKEN = re.compile(r"[^\W_]+|[\"«»“”„\n]")
OPENS, CLOSES = frozenset("\"«“„"), frozenset("\"»”\n")


class StemAutomaton:
    """Reads a word and finds the stem that it starts with, within one edit.

    A state is a set of trie nodes with the edits spent to reach them.  States and
    their arcs are made when first needed and kept in a table.
    """

    def __init__(self, stems: Sequence[str]):
        self.children: list[dict[str, int]] = [{}]
        self.stem: list[int] = [-1]
        self.edits: list[int] = [1]
        for number, stem in enumerate(stems):
            node = 0
            for letter in stem:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.stem.append(-1)
                node = self.children[node][letter]
            self.stem[node] = number
        self.allowed = [0] * len(self.children)
        self._allow([len(s) for s in stems])
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.arcs: list[dict[str, int]] = []
        self.found: list[tuple[int, int] | None] = []
        self.start = self._state({0: 0})

    def _allow(self, lengths: list[int]) -> None:
        """A node allows an edit if some stem below it is long enough."""
        for node in range(len(self.children) - 1, -1, -1):
            own = self.stem[node] >= 0 and lengths[self.stem[node]] >= FUZZY_LETTERS
            self.allowed[node] = int(own or any(self.allowed[c] for c in self.children[node].values()))
        self.long = [n >= FUZZY_LETTERS for n in lengths]

    def _state(self, nodes: dict[int, int]) -> int:
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in self.children[node].values():
                    if self.allowed[child]:
                        nodes.setdefault(child, 1)
        key = frozenset(nodes.items())
        if key not in self.states:
            ends = [(e, self.stem[n]) for n, e in nodes.items() if self.stem[n] >= 0 and (not e or self.long[self.stem[n]])]
            self.states[key] = len(self.arcs)
            self.members.append(key)
            self.arcs.append({})
            self.found.append(min(ends) if ends else None)
        return self.states[key]

    def _arc(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.members[state]:
            steps = [(self.children[node].get(letter), edits)]
            if not edits:
                steps += [(node, 1)] if self.allowed[node] else []
                steps += [(c, 1) for c in self.children[node].values() if self.allowed[c]]
            for to, cost in steps:
                if to is not None and cost < nodes.get(to, 2):
                    nodes[to] = cost
        to = self.arcs[state][letter] = self._state(nodes) if nodes else -1
        return to

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, number of the stem) for the best stem at the start of `word`."""
        state, best = self.start, None
        for letter in word:
            to = self.arcs[state].get(letter)
            state = self._arc(state, letter) if to is None else to
            if state < 0:
                break
            found = self.found[state]
            if found and (best is None or found[0] <= best[0]):
                best = found
        return best


class Hits(NamedTuple):
    """What a text holds of each stem, exact and misspelled, in and out of quotations."""

    terms: list[int]
    quoted: list[bool]
    place: list[int]


class Matcher:
    """Finds stems in texts; words stay known from one text to the next."""

    def __init__(self, stems: Sequence[str]):
        self.automaton = StemAutomaton(stems)
        self.known: dict[str, int] = {}

    def _term(self, word: str) -> int:
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        found = self.automaton.match(word)
        term = self.known[word] = -1 if found is None else 2 * found[1] + found[0]
        return term

    def hits(self, text: str) -> Hits:
        """Terms are numbered 2 * stem, and one more if misspelled."""
        tokens = TOKEN.findall(text.lower())
        terms = [self._term(w) if t is None else t for w, t in zip(tokens, map(self.known.get, tokens))]
        places = [i for i, t in enumerate(terms) if t >= 0]
        if not places:
            return Hits([], [], [])
        inside, marks = False, []
        for token in tokens[:places[-1] + 1]:
            if inside and token in CLOSES:
                inside = False
            elif token in OPENS:
                inside = True
            marks.append(inside)
        return Hits([terms[i] for i in places], [marks[i] for i in places], places)


def features(hits: Hits, weights: Sequence[float]) -> tuple[float, float, float]:
    """Evidence outside quotations, inside them, and in the densest window of words."""
    worth = [weights[t] for t in hits.terms]
    plain = sum(w for w, q in zip(worth, hits.quoted) if not q)
    densest = open_ = first = 0
    for i, place in enumerate(hits.place):
        open_ += worth[i] * (not hits.quoted[i])
        while hits.place[first] <= place - WINDOW_WORDS:
            open_ -= worth[first] * (not hits.quoted[first])
            first += 1
        densest = max(densest, open_)
    return math.log1p(max(0.0, plain)), math.log1p(max(0.0, sum(worth) - plain)), math.log1p(max(0.0, densest))


def log_odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def choose_stems(counts: Iterable[tuple[str, int, int]], n_toxic: int, n_clean: int) -> list[str]:
    """Stems that speak for toxicity: the longest that hold what their first letters hold.

    `counts` has (stem, uses in toxic documents, uses in others), closed under taking
    shorter stems.  A stem is passed over if one longer letter keeps nearly all of its uses,
    and what begins with a chosen stem is covered by it.
    """
    uses = {s: (t, c) for s, t, c in counts}
    longer: dict[str, int] = {}
    for stem, (toxic, _) in uses.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic)
    chosen: set[str] = set()
    for stem in sorted(uses, key=lambda s: (len(s), s)):
        toxic, clean = uses[stem]
        if (toxic >= MIN_TOXIC and log_odds(toxic, clean, n_toxic, n_clean) >= MIN_WEIGHT
                and longer.get(stem, 0) < 0.9 * toxic and not any(stem[:i] in chosen for i in range(1, len(stem)))):
            chosen.add(stem)
    return sorted(chosen)


def term_weights(uses: np.ndarray, n_toxic: int, n_clean: int) -> list[float]:
    """Log odds of each term; `uses` has its documents among the clean and the toxic ones.

    A misspelling too rare to judge has half the weight of its stem.
    """
    weights = [max(0.0, log_odds(t, c, n_toxic, n_clean)) for c, t in uses.T]
    for i in range(1, len(weights), 2):
        if uses[:, i].sum() < 3:
            weights[i] = weights[i - 1] / 2
    return weights


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant first, by Newton's method."""
    x = np.column_stack((np.ones(len(x)), x))
    penalty, w = ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return w


class ToxicityModel(NamedTuple):
    stems: list[str]
    weights: list[float]
    logistic: list[float]


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn stems and weights from `labels` (`doc_id`, `toxic`) of `docs`.

    At most `sample_rows` documents of each class are used, chosen by hash; the driver
    gets only stem counts and hits of these.  Unlabelled rows are left out.  Without
    examples of both classes the model has no stems.
    """
    known = stored(labels.where("toxic IN (0, 1)").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic")),
                   "toxicity-labels")
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("of"), "of").limit(sample_rows) for c in (0, 1)]
    rows = stored(docs.select("doc_id", text_of().alias("text")).join(
        F.broadcast(picked[0].unionByName(picked[1])), F.col("doc_id") == F.col("of")).select("toxic", "text"), "toxicity-sample")
    n_clean, n_toxic = (rows.where(F.col("toxic") == c).count() for c in (0, 1))
    rate = math.log((n_toxic + 0.5) / (n_clean + 0.5))
    if not n_toxic or not n_clean:
        return ToxicityModel([], [], [rate, 0.0, 0.0, 0.0])
    words = (rows.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    low, high = STEM_LETTERS
    stems = (words.where(F.length("word") >= low)
             .select("t", "c", F.expr(f"explode(transform(sequence({low}, least(length(word), {high})), "
                                      "n -> substring(word, 1, n)))").alias("stem"))
             .groupBy("stem").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where(F.col("t") >= MIN_TOXIC))
    chosen = choose_stems(((r.stem, r.t, r.c) for r in stems.collect()), n_toxic, n_clean)
    seen = [(r.toxic, Hits(*r.hits)) for r in rows.select("toxic", _hits(rows, chosen)("text").alias("hits")).collect()]
    uses = np.zeros((2, 2 * len(chosen)))
    for toxic, hits in seen:
        for term in set(hits.terms):
            uses[toxic, term] += 1
    weights = term_weights(uses, n_toxic, n_clean)
    x = np.array([features(h, weights) for _, h in seen])
    return ToxicityModel(chosen, weights, fit_logistic(x, np.array([t for t, _ in seen], float)).tolist())


def _hits(df: DataFrame, stems: list[str]):
    matcher = df.sparkSession.sparkContext.broadcast({"from": stems})

    @F.pandas_udf("terms array<int>, quoted array<boolean>, place array<int>")
    def hits(texts: pd.Series) -> pd.DataFrame:
        find = kept_by_worker(matcher.value, Matcher).hits
        return pd.DataFrame([find(t) for t in texts], columns=list(Hits._fields))

    return hits


def scored(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """`doc_id`, `score` (0 to 1) and `predicted` of every whole text; a null text is empty."""
    matcher = docs.sparkSession.sparkContext.broadcast({"from": model.stems})
    constant, *slopes = model.logistic

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        find = kept_by_worker(matcher.value, Matcher).hits
        z = (constant + sum(a * b for a, b in zip(slopes, features(find(t), model.weights))) for t in texts)
        return pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, v)))) for v in z], dtype="float64")

    return docs.select("doc_id", score(text_of()).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def held_out():
    """A third of the documents, by checksum of the id, takes no part in learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    rows = scored(docs, train(docs, labels.where(~held_out())))
    return rows.select("doc_id", held_out().alias("held_out"), "score", "predicted")
