"""Number parsing and rounding as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuator.functions.text import strip_ws

# A plain decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"(?i)^[+-]?(inf|infinity)$"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_LONG_LIMIT = 2.0 ** 63


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text -> double. Surrounding white space is ignored; decimals and exponent
    form parse; 'inf' spellings give +-infinity; anything else, NaN included,
    gives null."""
    s = strip_ws(_col(c).cast("string"))
    inf = F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))
    return (
        F.when(s.rlike(_DECIMAL), s.try_cast("double"))
        .when(s.rlike(_INFINITY), inf)
        .otherwise(F.lit(None).cast("double"))
    )


def finite(c) -> Column:
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def truncate_int(d) -> Column:
    """double -> int truncated toward zero; null when not finite or out of range."""
    d = _col(d)
    ok = finite(d) & (d > F.lit(_INT_MIN - 1.0)) & (d < F.lit(_INT_MAX + 1.0))
    return F.when(ok, d.cast("int"))


def truncate_long(d) -> Column:
    d = _col(d)
    ok = finite(d) & (d > F.lit(-_LONG_LIMIT - 1.0)) & (d < F.lit(_LONG_LIMIT))
    return F.when(ok, d.cast("long"))


def parse_int(c) -> Column:
    return truncate_int(parse_number(c))


def clean_double(c) -> Column:
    """A double column with NaN turned into null (infinity kept)."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)


def is_unparseable(raw, parsed) -> Column:
    """Non-null input text that parsing turned into null."""
    return _col(raw).isNotNull() & _col(parsed).isNull()


def round_half_even(c, scale: int) -> Column:
    """Round half to even on the decimal value (2.5 -> 2, 3.5 -> 4)."""
    return F.bround(_col(c), scale)
