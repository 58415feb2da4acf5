"""String cleaning as Spark column expressions (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuator.spec import MISSING_SPELLINGS, UNKNOWN

# White space in the sense of Python's str.strip(): every code point for which
# str.isspace() holds (tabs, newlines, the separator controls \x1c-\x1f,
# no-break and ideographic spaces, and the other Unicode spaces).
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space.  A character-set trim, so no regular
    expression runs per value."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def has_edge_space(c) -> Column:
    return _col(c) != strip_ws(c)


def clean_category(c) -> Column:
    """Training rule: null -> 'unknown', strip, lower-case, ''/nan/none -> 'unknown'."""
    v = F.lower(strip_ws(F.coalesce(_col(c).cast("string"), F.lit(UNKNOWN))))
    return F.when(v.isin(*MISSING_SPELLINGS), F.lit(UNKNOWN)).otherwise(v)


def clean_category_scoring(c) -> Column:
    """Smoke-test scoring rule: null -> 'none', strip and lower-case, nothing else."""
    return F.lower(strip_ws(F.coalesce(_col(c).cast("string"), F.lit("none"))))


def title_runs(c) -> Column:
    """Capitalise every run of letters: 'mercedes-benz' -> 'Mercedes-Benz'.

    `initcap` only starts a word after a space, so a marker plus a space is put
    in front of each run of letters that follows a non-letter, `initcap` does
    the casing, and the markers are taken out again.
    """
    marked = F.regexp_replace(_col(c), r"(?<=\P{L})(?=\p{L})", "\u0001 ")
    return F.regexp_replace(F.initcap(marked), "\u0001 ", "")
