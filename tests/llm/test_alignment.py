"""Token links against a walk over each text, token by token."""

import hashlib
from collections import Counter

from valuator.llm import alignment

TEXTS = ["The quick brown fox isn't here", "  two  blanks\n\n and 12345 numbers", "naïve café 中文 🙂🙂", None, "", " ",
         "The quick brown fox isn't here", "a▁b", "<s>|<|endoftext|>", "x" * 5000, "\x00\x01\ttab", "ononthe therouou eranenes" * 20]


def _groups(a, b):
    """Cut both lists of (token, bytes) where their bytes end together."""
    out, i, j = [], 0, 0
    while i < len(a):
        first, second, ends = [], [], [0, 0]
        while not first or ends[0] != ends[1]:
            if ends[0] <= ends[1]:
                first.append(a[i][0])
                ends[0] += len(a[i][1])
                i += 1
            else:
                second.append(b[j][0])
                ends[1] += len(b[j][1])
                j += 1
        out.append((first, second))
    return out


def test_links_match_a_walk_over_the_tokens(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 30)
    pair = alignment.TokenPair(alignment.read_files())
    rows, counts = [], Counter()
    for text in TEXTS:
        a, b = ([(i, side[i]) for i in ids[0]] for side, ids in zip((pair.a_bytes, pair.b_bytes), pair.encode([text or ""])))
        groups = _groups(a, b)
        links = Counter((x, y) for one, other in groups for x in one for y in other)
        counts.update(links.keys())
        rows.append((len(a), len(b), groups, links))
    assert [bool(r[0]) for r in rows] == [bool(t) and t != "a▁b" for t in TEXTS]
    best = {x: max(n for (z, _), n in counts.items() if z == x) for x, _ in counts}
    want = [(i, a, b, len(groups), sum(links.values()), sum(n for k, n in links.items() if counts[k] == best[k[0]]),
             sum(n * counts[k] for k, n in links.items()),
             groups and hashlib.sha256(";".join("|".join(",".join(map(str, x)) for x in g) for g in groups).encode()).hexdigest() or "")
            for i, (a, b, groups, links) in enumerate(rows)]
    found, pairs = alignment.token_links(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == want
    assert {(r.a, r.b): r.n for r in pairs.collect()} == counts
