"""Word counts and scores of the language model against plain Python."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from valuator.llm import language


def _words(text):
    return (text or "").encode().lower().split()


def test_hashes_tell_words_apart_and_join_their_cases():
    texts = ["Ab  aB\tc", "", " \n", "ab c\x0bd é É 中 x" + "y" * 70_000, "a b", "ab", "y" * 70_000]
    tokens, sizes = language.WordHashes().tokens(pa.array(["skipped", *texts]).slice(1))
    assert sizes.tolist() == [len(_words(t)) + 1 for t in texts]
    want = [w for t in texts for w in [*_words(t), None]]
    assert len(set(zip(want, tokens.tolist()))) == len(set(want)) == len(set(tokens.tolist()))


def test_filter_gives_counts_back():
    rng = np.random.default_rng(1)
    keys = language.mixed(np.arange(1, 20_001, dtype=np.uint64))
    counts = rng.geometric(0.3, 20_000) ** 3
    bits = language._block_bits(keys[:10_000], counts[:10_000])
    part = language.CountFilter((1, {0: len(bits)}, bits))
    want = np.searchsorted(language.FLOORS, counts, side="right")
    want[10_000:] = 0
    found = part.levels(keys)
    assert (found >= want).all() and (found == want).mean() > 0.99


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in two word lists that never mix."""
    rng = random.Random(3)
    lists = [[f"{s}{i}" for i in range(50)] for s in "ab"]
    return [" ".join(rng.choices(lists[i % 2], k=rng.randint(5, 80))) for i in range(400)] + ["", None, "a1 new words", "A1 b2"]


def test_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(language, "FREQUENT_WORDS", 20)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r for r in language.scored(docs, F.col("doc_id") % 4 != 1).collect()}
    tokens = [[*_words(t), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 != 1 for w in t)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for i, t in enumerate(tokens):
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 4 == 1, len(t), sum(w in counts for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t))
    held = [r for r in found.values() if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_parts_of_the_filter_give_the_same_scores(spark, texts, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(language, "BLOCK_BYTES", 10_000)
    whole = language.scored(docs, F.col("doc_id") >= 0).collect()
    monkeypatch.setattr(language, "PART_BYTES", 3_000)
    assert sorted(language.scored(docs, F.col("doc_id") >= 0).collect()) == sorted(whole)


def test_without_training_rows_every_text_scores_nothing(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.n_known, r.base_score, r.score) for r in language.scored(docs, F.lit(False)).collect()} == {(0, 0.0, 0.0)}
