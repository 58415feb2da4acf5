"""Ranking against a search that scores every document for every query in plain Python."""

import math
import random
import re
from collections import Counter

from valuator.llm.search import ranked, shared_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _brute_force(docs, queries, most):
    held = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    having = Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            length = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length)) for t in _terms(text))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, rank, None if nameless else i, -score)
                for rank, (score, nameless, i) in enumerate(sorted(scores)[:most], 1)]
    return out


def test_ranks_like_a_search_over_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["É", "中文", "Ab", "aB", "x-y", "it's", "\x7f", "²"]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(7, docs[7][1]), (None, docs[7][1]), (None, None), (400, ""), (401, "--")]
    queries = [(i, text(rng.randint(1, 15))) for i in range(30)] + [(3, docs[7][1]), (3, docs[7][1]), (None, "w1 w1 W2"), (90, None), (91, "absent")]
    found = ranked(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                   spark.createDataFrame(queries, "item_id long, text string"), most=10)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_brute_force(docs, queries, 10), key=str)


def test_shared_terms_are_added_up_once():
    rng = random.Random(2)
    queries = [Counter(rng.choice(range(25)) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    leaves, sums, parts = shared_sums(queries)
    value = {term: rng.randint(1, 1000) for term in range(25)}
    at = [value[term] * times for term, times in leaves]
    for places in sums:
        at.append(sum(at[p] for p in places))
    assert [sum(at[p] for p in held) for held in parts] == [sum(value[t] * n for t, n in q.items()) for q in queries]
    additions = sum(len(x) - 1 for x in [*sums, *parts] if x)
    assert additions < 0.9 * sum(len(q) - 1 for q in queries if q)
