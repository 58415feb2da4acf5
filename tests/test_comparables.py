"""Medians of recent offers against a sort of all offers in reach."""

import random
import statistics
import time

import pyarrow as pa

from valuator.operators.comparables import recent_medians

NAMES = ["model", "at", "listing_id", "offer"]


def _found(rows, span, size):
    batches = (pa.record_batch(list(map(pa.array, zip(*rows[i:i + size]))), names=NAMES) for i in range(0, len(rows), size))
    return {r["listing_id"]: (r["n_comparables"], r["market_price"]) for b in recent_medians(batches, span) for r in b.to_pylist()}


def test_matches_a_sort_of_the_offers_in_reach():
    rng = random.Random(1)
    offers = [(m, rng.randrange(60), None, float(rng.randrange(9))) for m in "ab" for _ in range(80)]
    asked = [(m, rng.randrange(70), 100 * i + j, None) for i, m in enumerate("ab") for j in range(50)]
    found = _found(sorted(offers + asked, key=lambda r: r[:2]), 10, 33 * 10)
    for model, at, listing, _ in asked:
        near = [o for m, t, _, o in offers if m == model and at - 10 <= t < at]
        assert found[listing] == (len(near), statistics.median(near) if near else None)


def test_a_popular_model_takes_no_square_of_its_offers():
    rows = [r for at in range(60_000) for r in (("a", at, None, float(at * 7919 % 60_000)), ("a", at, at, None))]
    started = time.monotonic()
    assert _found(rows, 50_000, 10_000)[59_999][0] == 50_000
    assert time.monotonic() - started < 20
