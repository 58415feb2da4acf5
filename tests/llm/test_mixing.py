import random

from valuator.llm import mixing


def _by_seat(votes, seats):
    got = [0] * len(votes)
    for _ in range(seats):
        got[max(range(len(votes)), key=lambda i: (votes[i] / (2 * got[i] + 1), -i))] += 1
    return got


def test_apportionment_matches_seat_by_seat_awards():
    rng = random.Random(5)
    for _ in range(200):
        votes = [rng.choice((0, 1, 7, rng.randint(1, 9999))) for _ in range(rng.randint(1, 9))]
        if sum(votes):
            seats = rng.choice((0, 1, 5, 40, 333))
            assert mixing.apportion(votes, seats) == _by_seat(votes, seats), (votes, seats)


def test_targets_stop_at_twice_the_size():
    assert mixing.source_targets([10, 100, 100], [3, 1, 2], 315) == [20.0, 295 / 3, 590 / 3]
    assert mixing.source_targets([10, 10], [1, 1], 99) == [20.0, 20.0]


def test_taken_words_meet_the_targets_and_the_mix_holds_them(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.choice((0, 1, 40, 900)), s) for i in range(300)
            for s in [rng.choice(("a", "b", "b", "b", None))]]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mixture(df).collect()
    total = {}
    for r in taken:
        assert 0 <= r.taken <= 2 * r["size"]
        total.setdefault((r.source, r.target), []).append(r.taken)
    assert all(abs(sum(v) - target) <= mixing.BLOCK_WORDS for (_, target), v in total.items())
    assert sorted(taken) == sorted(mixing.mixture(df.repartition(7)).collect())
    assert sum(len(r.text.split()) for r in mixing.mixed_documents(df).collect()) == sum(r.taken for r in taken)


def test_texts_are_read_and_shuffled_once(spark):
    df = spark.createDataFrame([(i, "a b c " * 20, 120, "s" if i % 3 else "t") for i in range(50)], "doc_id long, text string, n_chars int, source string")
    mix = mixing.mixed_documents(df)
    plan = mix._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in line and "text#" in line for line in plan) == 1
    rows = mix.collect()
    assert any(r.n_chars < 120 for r in rows) and all(r.n_chars == len(r.text) for r in rows)
