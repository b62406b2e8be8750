"""Date parsing for hand-typed spreadsheet dates.

Each value is parsed on its own (no format guessing across a column) against
an ordered list of layouts; the first layout that yields a real calendar date
wins:

  iso          yyyy-MM-dd, optionally followed by a space and a time
  day_first    d/M/yyyy
  month_first  M/d/yyyy
  dotted       d.M.yyyy

Day and month may have one or two digits. Junk, impossible dates
(31/02/2024) and bare spreadsheet serial numbers give null (layout ``none``).
``try_to_date`` parses strictly and returns null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_ws

# The date part of an ISO value, with an optional time after a space.
_ISO = r"^(\d{4}-\d{1,2}-\d{1,2})(?: \d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$"

LAYOUTS = ("iso", "day_first", "month_first", "dotted")


_SLASH = r"^\d{1,2}/\d{1,2}/\d{4}$"
_DOT = r"^\d{1,2}\.\d{1,2}\.\d{4}$"


def _candidates(t: Column) -> list[Column]:
    # Each layout is tried only on texts of its shape: a failed parse is far
    # more expensive than a pattern test.
    iso = F.regexp_extract(t, _ISO, 1)
    slash = t.rlike(_SLASH)
    return [
        F.when(iso != "", F.try_to_date(iso, "yyyy-M-d")),
        F.when(slash, F.try_to_date(t, "d/M/yyyy")),
        F.when(slash, F.try_to_date(t, "M/d/yyyy")),
        F.when(t.rlike(_DOT), F.try_to_date(t, "d.M.yyyy")),
    ]


def date_of_trimmed(t: Column) -> Column:
    """Parsed date of an already trimmed text."""
    return F.coalesce(*_candidates(t))


def parse_date(c: Column | str) -> Column:
    """The calendar date a raw cell denotes, or null."""
    return date_of_trimmed(strip_ws(c))


def date_layout(c: Column | str) -> Column:
    """Which layout parses the value: iso, day_first, month_first, dotted or none."""
    out = F.lit("none")
    for name, cand in reversed(list(zip(LAYOUTS, _candidates(strip_ws(c))))):
        out = F.when(cand.isNotNull(), F.lit(name)).otherwise(out)
    return out
