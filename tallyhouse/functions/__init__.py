"""Column-level helpers shared by every cleaning and loading job."""

from tallyhouse.functions.dates import date_layout, date_of_trimmed, parse_date
from tallyhouse.functions.numbers import fits_decimal, number_of_trimmed, parse_number, round_half_away
from tallyhouse.functions.text import (
    MISSING_TOKENS,
    compact_key,
    lower_trim,
    missing_to_null,
    is_missing_trimmed,
    strip_ws,
    strip_ws_each,
    title_case,
    title_of_trimmed,
    upper_trim,
)
from tallyhouse.functions.vocab import (
    CATEGORY_SYNONYMS,
    STAGE_NAMES,
    STAGE_ORDER,
    map_category_synonyms,
    map_stage,
    yes_flag,
)

__all__ = [
    "CATEGORY_SYNONYMS",
    "MISSING_TOKENS",
    "STAGE_NAMES",
    "STAGE_ORDER",
    "compact_key",
    "date_layout",
    "fits_decimal",
    "lower_trim",
    "map_category_synonyms",
    "map_stage",
    "missing_to_null",
    "parse_date",
    "parse_number",
    "round_half_away",
    "strip_ws",
    "strip_ws_each",
    "title_case",
    "upper_trim",
    "yes_flag",
    "date_of_trimmed",
    "number_of_trimmed",
    "title_of_trimmed",
    "is_missing_trimmed",
]
