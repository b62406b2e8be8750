"""Fixed business vocabularies: funnel stages, yes/no flags, category synonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import lower_trim, title_case

# The five funnel stages, keyed by their trimmed lower-case spelling.
STAGE_NAMES = {
    "lead": "Lead",
    "qualified": "Qualified",
    "proposal": "Proposal",
    "closed won": "Closed Won",
    "closed lost": "Closed Lost",
}

# Forward order of the funnel (Closed Lost is an exit, not a step).
STAGE_ORDER = ["Lead", "Qualified", "Proposal", "Closed Won"]

# Category spellings merged after title-casing (whole-value match only).
CATEGORY_SYNONYMS = {"Grocery": "Groceries"}


def map_stage(c: Column | str) -> Column:
    """One of the five stage names, or null for anything else."""
    key = lower_trim(c)
    out = F.lit(None).cast("string")
    for raw, name in STAGE_NAMES.items():
        out = F.when(key == raw, F.lit(name)).otherwise(out)
    return out


def yes_flag(c: Column | str) -> Column:
    """True only when the title form of the value is exactly ``Yes``."""
    return F.coalesce(title_case(c) == F.lit("Yes"), F.lit(False))


def map_category_synonyms(c: Column) -> Column:
    out = c
    for raw, name in CATEGORY_SYNONYMS.items():
        out = F.when(c == raw, F.lit(name)).otherwise(out)
    return out
