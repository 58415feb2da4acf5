"""Finding the test tables, and comparing query results from two engines."""

import math
import os
from decimal import Decimal

import numpy as np
import pandas as pd


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp,)):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").value if ts.tzinfo else ts.tz_localize("UTC").value
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, Decimal):
        return float(v)
    return v



def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def same_values(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == b:
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows, duck_rows, columns, key):
    """Rows equal by key; numbers within a relative tolerance.  Returns a list
    of differences (empty when equal)."""
    ki = [columns.index(k) for k in key]
    left = {tuple(r[i] for i in ki): r for r in spark_rows}
    right = {tuple(r[i] for i in ki): r for r in duck_rows}
    problems = []
    if len(left) != len(spark_rows):
        problems.append(f"spark result repeats a key ({len(spark_rows)} rows, {len(left)} keys)")
    if len(right) != len(duck_rows):
        problems.append(f"sql result repeats a key ({len(duck_rows)} rows, {len(right)} keys)")
    for k in sorted(set(left) ^ set(right), key=_sort_key)[:5]:
        problems.append(f"key {k} only in {'spark' if k in left else 'sql'}")
    for k in sorted(set(left) & set(right), key=_sort_key):
        for c, a, b in zip(columns, left[k], right[k]):
            if not same_values(a, b):
                problems.append(f"key {k} column {c}: spark {a!r} sql {b!r}")
                break
        if len(problems) > 10:
            break
    return problems
