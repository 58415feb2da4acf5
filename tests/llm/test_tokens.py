import math
import os
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from valuator.llm import counts
from valuator.llm.counts import piece_costs, trie_counts
from valuator.llm.tokenization import TOKENIZER_FILE, Decoder, Encoder, MergeAutomaton, read_definition

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
ENCODER, DECODER = Encoder(read_definition()), Decoder(read_definition())


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aabtThe's \n\t\x1c\x85 é中²Ⅷ_0#🙂"), max_size=40) | st.text(max_size=20))
def test_encodes_and_decodes_like_the_library(text):
    for t in (text, f"{text}<|endoftext|> {text}"):
        ids = LIBRARY.encode(t, add_special_tokens=False).ids
        assert np.frombuffer(ENCODER.encode(t), "<u4").tolist() == ids
        assert DECODER.decode(ENCODER.encode(t)) == LIBRARY.decode(ids, skip_special_tokens=False)


def _merge(word, merges):
    """Byte-pair encoding as defined: the earliest merge first, from the left."""
    parts = [bytes([b]) for b in word]
    for u, v in merges:
        i = 0
        while i < len(parts) - 1:
            if (parts[i], parts[i + 1]) == (u, v):
                parts[i:i + 2] = [u + v]
            i += 1
    return parts


def test_automaton_follows_every_merge_list():
    merges = [(b"a", b"a"), (b"b", b"a"), (b"aa", b"b"), (b"aa", b"aa"), (b"ba", b"ba"), (b"a", b"ba"), (b"b", b"aab")]
    tokens = [b"a", b"b"] + [u + v for u, v in merges]
    automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
    for n in range(1, 11):
        for letters in product(b"ab", repeat=n):
            word = bytes(letters)
            assert [tokens[i] for i in automaton.encode(word)] == _merge(word, merges), word


def test_trie_counts_match_a_search_over_all_segmentations():
    costs = {b"a": 3.0, b"b": 3.5, b"ab": 4.0, b"ba": 5.0, b"aab": 6.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(best(word[len(p):]), c) for p, c in costs.items() if word.startswith(p)]
        return min((s + c, n + 1) for (s, n), c in options)

    words = [bytes(w) for n in range(9) for w in product(b"ab", repeat=n)]
    assert trie_counts(words, counts.Pieces(costs)) == {w: best(w)[1] for w in words}


def test_piece_costs_are_a_distribution():
    assert math.isclose(sum(math.exp(-c) for c in piece_costs(read_definition()).values()), 1.0)


def _segmentations(word, pieces):
    if not word:
        yield ()
    for end in range(1, len(word) + 1):
        if word[:end] in pieces:
            yield from ((word[:end], *rest) for rest in _segmentations(word[end:], pieces))


def test_expected_pieces_match_all_segmentations():
    rng = random.Random(8)
    pieces = {bytes([c]) for c in b"abc"} | {bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(20)}
    costs = {p: rng.uniform(1, 6) for p in sorted(pieces)}
    words = sorted({bytes(rng.choices(b"abc", k=rng.randint(1, 9))): rng.randint(1, 9) for _ in range(60)}.items())
    want = dict.fromkeys(costs, 0.0)
    for word, n in words:
        ways = {s: math.exp(-sum(costs[p] for p in s)) for s in _segmentations(word, pieces)}
        for way, chance in ways.items():
            for piece in way:
                want[piece] += n * chance / sum(ways.values())
    got = counts.expected_pieces(words, counts.Pieces(costs)).tolist()
    assert {p: n / counts.UNIT for p, n in zip(costs, got)} == pytest.approx(want, abs=0.01)
    assert got == counts.expected_pieces(reversed(words), counts.Pieces(costs)).tolist()
    # Words may be fitted in any groups.
    apart = sum(counts.expected_pieces(words[i::3], counts.Pieces(costs)) for i in range(3))
    assert got == apart.tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aab's \n\t\x1c\x85 é2_"), max_size=30))
def test_parts_have_the_words_of_the_text(text):
    splitter = counts.Splitter()
    assert [w for part in splitter.parts(text) for w in splitter.words(part)] == splitter.words(text)


def test_fitting_makes_the_documents_likelier(spark):
    costs = {bytes([c]): 3.0 for c in b" abcd"} | {b"ab": 3.0, b"cd": 3.0, b"bc": 3.0}
    words = counts.word_counts(spark.createDataFrame([("ab ab ab abcd",), ("",), ("abcd ab",)], "text string"))
    assert {r.word: r.n for r in words.collect()} == {"ab": 1, " ab": 3, " abcd": 1, "abcd": 1}
    fitted = counts.fitted_costs(words, costs)
    assert sum(math.exp(-c) for c in fitted.values()) == pytest.approx(1)
    assert fitted[b"ab"] < fitted[b"cd"] < fitted[b"bc"] and fitted == counts.fitted_costs(words.repartition(3), costs)
