"""Medians of the offers made shortly before a point in time."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator

import pyarrow as pa


def recent_medians(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """For each row with a listing_id, the number and the median of its group's offers in the `span` before it.

    Rows are (group columns, at, listing_id, offer), sorted by group and `at`; rows without a
    listing_id are offers.  The offers in reach are kept in order while time moves on, so a
    row costs a search rather than a sort of all of them.
    """
    group, coming, reached, prices = None, deque(), deque(), []
    for batch in batches:
        found = []
        for *key, at, listing, offer in zip(*(column.to_pylist() for column in batch.columns)):
            if key != group:
                group, coming, reached, prices = key, deque(), deque(), []
            if listing is None:
                coming.append((at, offer))
                continue
            while coming and coming[0][0] < at:
                reached.append(coming.popleft())
                insort(prices, reached[-1][1])
            while reached and reached[0][0] < at - span:
                del prices[bisect_left(prices, reached.popleft()[1])]
            n = len(prices)
            low, high = (prices[(n - 1) // 2], prices[n // 2]) if n else (None, None)
            found.append((listing, n, low if low == high else low / 2 + high / 2))
        ids, counts, medians = zip(*found) if found else ((), (), ())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(medians, pa.float64())],
                              names=["listing_id", "n_comparables", "market_price"])
