import random
from collections import defaultdict

import numpy as np

from valuator.llm import exact, passages, simhash
from valuator.llm.components import components

WORDS = "red blue green stone river field cloud winter summer house".split()


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_exact_groups_match_brute_force(spark):
    rng = random.Random(1)
    base = [_sentence(rng, n) for n in (3, 80, 400, 400, 3000)]
    texts = [t[:cut] for t in base for cut in (10, 255, 256, 257, 4352, 10**6)] * 2 + ["a  b", "a\tb", "a b"]
    rows = exact.exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[" ".join(t.split(" ")) if "  " not in t and "\t" not in t else "a b"].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def _roots(prints, max_bits):
    """Components by comparing all pairs."""
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_links_within_the_limit_are_complete(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 40)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(60)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5)))
                     for c in centres for _ in range(rng.choice((1, 2, 8)))} | {0, 2**64 - 1, 15}
                    | {7 << 40 ^ (1 << b) ^ (1 << a) for a in range(14) for b in range(14)})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(i, p) for i, p in enumerate(signed)], "id long, print long")
    found = {r.node: r.root for r in components(simhash.near_links(df)).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == _roots(prints, 4)


def test_fingerprint_of_short_texts():
    import xxhash

    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One  TWO") == xxhash.xxh64_intdigest(b"one two", 42)


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 200)], "a long, b long")
    found = {r.node: r.root for r in components(pairs).collect()}
    assert all(found[i] == 1 for i in range(2, 61)) and found[200] == 100


def _without_repeats(texts):
    """Each text without the lines of every run of 50 or more words that also stands earlier."""
    seen, out = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                run = tuple(lines[a:b + 1])
                if lines[a] and lines[b] and len(" ".join(run).split()) >= 50:
                    if run in seen:
                        gone |= set(range(a, b + 1))
                    seen.add(run)
        rest = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out.append(rest if rest.strip() else "")
    return out


def test_shared_passages_of_few_short_lines_stay_only_in_their_first_document(spark):
    rng = random.Random(3)
    texts = []
    for n in (1, 2, 3, 4, 5, 14):
        for words in (50, 60, 90):
            cuts = [0, *sorted(rng.sample(range(1, words), n - 1)), words]
            passage = "\n".join(_sentence(rng, b - a) for a, b in zip(cuts, cuts[1:]))
            for _ in range(3):
                above, below = ("\n".join(_sentence(rng, 9) for _ in range(4)) for _ in range(2))
                texts.append(f"{above}\n{passage}\n{below}")
    texts.append(texts[0])
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.text, r.removed_passages) for r in passages.without_repeated_passages(df).collect()}
    assert [out[i][0] for i in range(len(texts))] == _without_repeats(texts)
    assert [out[i][1] for i in range(len(texts))] == [int(i % 3 > 0) for i in range(len(texts) - 1)] + [1]
    assert all(len(out[i][0].split("\n")) == 8 for i in range(len(texts) - 1) if i % 3)


def test_a_long_shared_passage_stays_only_in_its_first_document(spark):
    rng = random.Random(3)
    passage = "\n".join(_sentence(rng, 12) for _ in range(14))
    single = _sentence(rng, 60)
    own = ["\n".join(_sentence(rng, 9) for _ in range(5)) for _ in range(6)]
    texts = [f"{own[2 * i]}\n{passage}\n{single}\n{own[2 * i + 1]}" for i in range(3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in passages.without_repeated_passages(df).collect()}
    assert out == {0: texts[0], 1: f"{own[2]}\n{own[3]}", 2: f"{own[4]}\n{own[5]}"}


def test_overlapping_and_blank_lines_match_a_brute_force_search(spark):
    rng = random.Random(4)
    pool = [_sentence(rng, n) for n in (1, 4, 12, 20, 30, 49, 50, 70)] + ["", ""]
    texts = ["\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9))) for _ in range(120)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    out = {r.doc_id: r for r in passages.without_repeated_passages(df).collect()}
    want = _without_repeats(texts)
    assert all(out[i].text == (want[i] if out[i].removed_passages else texts[i]) for i in range(len(texts)))
    assert all(out[i].removed_passages or want[i].strip() == texts[i].strip() for i in range(len(texts)))


def test_counts_differ_in_as_many_bits_as_their_manhattan_distance():
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(50)] + [0, 2**64 - 1]
    codes = simhash.segment_counts(np.array(prints, dtype=np.uint64)).tolist()
    counts = [[(p >> 2 * i & 3).bit_count() for i in range(32)] for p in prints]
    for a, x, p in zip(codes, counts, prints):
        for b, y, q in zip(codes, counts, prints):
            assert (a ^ b).bit_count() == sum(abs(i - j) for i, j in zip(x, y)) <= (p ^ q).bit_count()


def test_a_passage_has_the_same_boundaries_wherever_it_stands():
    rng = random.Random(6)
    for words in (1, 7, 30, 60):
        passage = "\n".join(_sentence(rng, words) for _ in range(1 + 50 // words))
        found = []
        for _ in range(20):
            text = f"{_sentence(rng, 9)}\n{passage}\n{_sentence(rng, rng.randint(1, 70))}".encode()
            lines = passages.worded_lines(text)
            found.append({h for _, h in passages.boundaries(text, lines, passages.shortest_runs(lines))})
        assert set.intersection(*found)


def test_passages_are_found_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(passages, "BROADCAST_BYTES", -1)
    test_overlapping_and_blank_lines_match_a_brute_force_search(spark)
