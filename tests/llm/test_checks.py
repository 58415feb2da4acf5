"""Quality rules, credentials, page text and toxicity on made-up rows."""

import random

import numpy as np

from valuator.llm import credentials, pages, quality, toxicity

WORDS = [a + b for a in "ba ke li mo nu ra se ti vo zu".split() for b in "ba ke li mo nu ra se ti vo zu".split()]


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_frequent_lines_deplete_documents(spark):
    rng = random.Random(7)
    entries = [_prose(rng, 8) for _ in range(20)]
    menu = "\n".join(entries)
    rows = [(i, f"{menu}\n{_prose(rng, 20)}", "h") for i in range(30)]
    rows += [(100 + i, f"{_prose(rng, 90)}\n{entries[3]}", "h") for i in range(30)] + [(200, menu, "other")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id for r in quality.judged(df).where("kept").collect()}
    assert kept == {*range(100, 130), 200}
    assert all(entries[3] not in r.text for r in quality.good_documents(df).where("source = 'h'").collect())


def test_long_notices_of_a_host_go_and_one_version_of_an_article_stays(spark):
    rng = random.Random(11)
    notice, legal = _prose(rng, 30), [_prose(rng, 40) for _ in range(3)]
    article = [_prose(rng, 25) for _ in range(8)]
    rows = [(i, f"{_prose(rng, 90)}\n{notice}", "h") for i in range(30)]
    rows += [(100 + i, "\n".join([*legal, _prose(rng, 20)]), "h") for i in range(30)]
    rows += [(200 + i, "\n".join([*article, _prose(rng, 5)]), "h") for i in range(30)]
    good = quality.good_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert [sum(r.doc_id // 100 == k for r in good) for k in range(3)] == [30, 1, 1]
    assert sum(notice in r.text for r in good) == 1
    assert all(line in r.text for r in good if r.doc_id >= 200 for line in article)


def test_repeated_windows_count_covered_words(spark):
    df = spark.createDataFrame([(1, "a b c x a b c d", "h"), (2, "a a a a", "h"), (3, "a b c", "h")],
                               "doc_id long, text string, source string")
    got = {r.doc_id: r.n_repeat_words for r in quality.judged(df).collect()}
    assert got == {1: 6, 2: 4, 3: 0}


def test_spans_and_ownership(spark):
    # Credentials made up for this test.
    shared, own = "password = hunter2hunter2", "é TOKEN: 'Zz9aaaaaaa'"
    opaque = "key Ab3dEf6hIj9kLm2nOp5qRs8tU end"
    rows = [(1, shared, "a"), (2, f"x {shared}", "b"), (3, own, "a"), (4, opaque, "a"), (5, "token: api_key: abcdefgh12", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.spans, r.n_assign, r.n_live) for r in credentials.secret_report(df).collect()}
    assert got == {1: ("assign:0:25", 1, 0), 2: ("assign:2:27", 1, 0), 3: ("assign:2:20", 1, 1),
                   4: ("opaque:4:29", 0, 1), 5: ("", 0, 0)}


def test_a_key_of_one_owner_is_live_in_any_number_of_documents(spark):
    # Credentials made up for this test.
    own, public = "Ab3dEf6hIj9kLm2nOp5qRs8tU", "Zb3dEf6hIj9kLm2nOp5qRs8tU"
    rows = [(i, f"key {own} end", "a") for i in range(5)] + [(5 + i, f"key {own} {i}", "a") for i in range(5)]
    rows += [(10 + i, f"key {public} end", "ab"[i % 2]) for i in range(4)]
    # Without an owner, copies of one text count once and different texts each.
    rows += [(20 + i, "token: copied1234", None) for i in range(5)] + [(30 + i, f"{i} token: varied1234", None) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.n_live for r in credentials.secret_report(df).collect()}
    assert got == {i: int(i < 10 or 20 <= i < 30) for i, *_ in rows}


def test_names_of_a_frame_do_not_empty_the_page():
    text = " ".join(WORDS[:40])
    side = "<div class='sidebar'><p>Other things to read</p></div>"
    for page in (f"<body class='single right-sidebar'><p>{text}</p>{side}</body>",
                 f"<body><form><p>{text}</p>{side}</form></body>",
                 f"<div class='has-sidebar'><div id='social-page'><article><p>{text}</p></article></div>{side}</div>"):
        assert pages.main_text(page) == text
    comments = f"<div class='comments'><p>{text}</p><p>{text}</p></div>"
    assert pages.main_text(f"<article><p>{text}</p>{comments}</article>") == text


def test_article_without_surroundings():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
      <header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Head &amp; line</h1><p>First <b>bold<br>text</p><p>Second, <a href="x">linked</a> part.
      <div class="comments"><p>Reader wrote a long comment about this article here.</p></div></article>
      <form><p>Your mail</p></form><footer>&copy; Site</footer>"""
    assert pages.main_text(page) == "Head & line First bold text Second, linked part."


def test_longer_surroundings_do_not_displace_an_article():
    """Comments and a sidebar of ten times the article, long menus, and elements with names of their own."""
    rng = random.Random(6)
    text, other = _prose(rng, 60), [_prose(rng, 60) for _ in range(10)]
    comments = "".join(f'<div class="comment"><div class="comment-content"><p>{t}</p></div></div>' for t in other)
    sidebar = "<div class='sidebar'>" + "".join(f"<p>{t}</p>" for t in other) + "</div>"
    menu = "<nav><ul>" + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in WORDS[:30]) + "</ul></nav>"
    assert pages.main_text(f"<article><p>{text}</p></article><section id='comments'>{comments}</section>") == text
    assert pages.main_text(f"<h1>Head</h1><p>{text}</p>{comments}{sidebar}") == f"Head {text}"
    assert pages.main_text(f"<body>{sidebar}<main><p>{text}</p></main>{sidebar}</body>") == text
    for article in ("<p>Short.</p>", "<article><p>Short.</p></article>", "<main>Short.</main>"):
        assert pages.main_text(f"{menu}{article}<footer>Site</footer>") == "Short."
    assert pages.main_text(f"<article><title-bar>Top</title-bar><p>{text}</p></article>") == f"Top {text}"


def test_cut_is_minimal():
    rng = random.Random(8)
    for _ in range(60):
        blocks = [pages.Block("t", rng.randint(0, 2), rng.randint(0, 12), rng.randint(0, 12)) for _ in range(7)]
        ties, last = [], {}
        for i, b in enumerate(blocks):
            ties += [(i - 1, i, pages.NEXT_TO)] * (i > 0) + [(last.get(b.parent), i, pages.SAME_PARENT)] * (b.parent in last)
            last[b.parent] = i

        def cost(keep):
            return (sum(b.boilerplate if k else b.content for b, k in zip(blocks, keep))
                    + sum(w for i, j, w in ties if keep[i] != keep[j]))

        best = min(cost([bool(m >> i & 1) for i in range(7)]) for m in range(128))
        assert cost(pages.content_side(blocks)) == best


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_misspelled_stems():
    rng, stems = random.Random(9), ["stupid", "scum", "idiot"]
    automaton = toxicity.StemAutomaton(stems)
    for _ in range(3000):
        word = list(rng.choice(stems))
        for _ in range(rng.randint(0, 2)):
            word[rng.randrange(len(word)):][:1] = rng.choice(("", "x", "ts"))
            word.insert(rng.randrange(len(word) + 1), rng.choice("xsti"))
        word = "".join(word)
        best = min((min(_edits(word[:n], s) for n in range(len(word) + 1)), i) for i, s in enumerate(stems))
        found = automaton.match(word)
        allowed = [min(_edits(word[:n], s) for n in range(len(word) + 1)) <= (len(s) >= toxicity.FUZZY_LETTERS) for s in stems]
        assert (found is not None) == any(allowed), word
        assert found is None or found[0] == best[0] or not allowed[best[1]]


def test_held_out_accuracy_and_quotations(spark):
    rng = random.Random(10)
    insults = ["stupid", "worthless", "pathetic", "disgusting"]
    texts = []
    for i in range(400):
        words = _prose(rng, 40).split()
        for _ in range(4 * (i % 4 == 0)):
            words.insert(rng.randrange(40), rng.choice(insults))
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df.where("doc_id < 300"))
    assert set(model.stems) == set(insults)
    fresh = spark.createDataFrame([(1, "ba ke stupit li worthles mo pathetic nu disgustin"), (2, "ba ke li mo")],
                                  "doc_id long, text string")
    got = {r.doc_id: r.predicted for r in toxicity.scored(df.where("doc_id >= 300"), model).union(
        toxicity.scored(fresh, model)).collect()}
    assert got == {i: int(i % 4 == 0) for i in range(300, 400)} | {1: 1, 2: 0}
    plain, quoted = (toxicity.features(toxicity.Matcher(model.stems).hits(t), model.weights)
                     for t in ("stupid and worthless", 'said "stupid and worthless" again'))
    assert plain[0] > 0 and quoted[0] == 0 and np.isclose(plain[0], quoted[1])
