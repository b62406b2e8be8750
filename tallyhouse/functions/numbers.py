"""Number parsing and the rounding/range rules of the warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_ws

# Optional sign, digits with at most one decimal point, optional exponent.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

CLEAN_NUMBER = "decimal(38,10)"


def number_of_trimmed(t: Column) -> Column:
    return F.when(t.rlike(_NUMBER), t.try_cast(CLEAN_NUMBER))


def parse_number(c: Column | str) -> Column:
    """Exact decimal value of a plain numeric text, else null.

    Thousands separators, letters, NaN and Infinity are rejected by the pattern
    before casting; casting straight to decimal (never through double) keeps
    the exact value, and values beyond 28 integer digits become null.
    """
    return number_of_trimmed(strip_ws(c))


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(F.col(c) if isinstance(c, str) else c, scale)


def fits_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """True when the value rounded to ``scale`` fits ``decimal(precision, scale)``."""
    r = round_half_away(c, scale)
    return F.abs(r) < F.lit(10 ** (precision - scale))
