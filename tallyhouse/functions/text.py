"""Text normalisation as native Spark expressions (no Python UDFs).

Functions named ``*_of_trimmed`` expect a column that is already trimmed;
the cleaning jobs trim each raw column once and feed that to several
expressions, which keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet exports use for "no value"; compared after trimming.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A")

# The characters Python's str.strip() removes: ASCII white space, the four
# separator controls, NEL, no-break space and the Unicode space separators.
WHITESPACE = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# A private-use character that never occurs in business text; it tags the
# spaces inserted while title-casing so they can be removed afterwards.
_MARK = "\ue000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim white space at both ends; inner spacing is kept as typed.

    ``btrim`` with an explicit character set is a plain scan from both ends,
    about twice as fast as a trimming regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_ws_each(cells: Column) -> Column:
    """``strip_ws`` of every text in an array.

    Most texts start and end with a visible ASCII character, which two
    comparisons tell; only the others are searched for white space.
    """

    def strip(c: Column) -> Column:
        plain = c.between("!", "~") & F.substring(c, -1, 1).between("!", "~")
        return F.when(plain, c).otherwise(strip_ws(c))

    return F.transform(cells, strip)


def is_missing_trimmed(t: Column) -> Column:
    return t.isin(*MISSING_TOKENS)


def missing_to_null(c: Column | str) -> Column:
    """Null for a missing cell (blank or a missing token), else the text unchanged."""
    c = _col(c)
    return F.when(~is_missing_trimmed(strip_ws(c)), c)


def title_of_trimmed(t: Column) -> Column:
    """Title form of an already trimmed text (see ``title_case``).

    Texts made only of letters and spaces (most names) skip the tagging
    pass; the tags are removed with a literal replace, not a regex. Breaks are
    found before lower-casing, which turns a dotted capital I into a letter and
    a separate dot; a leading one is put together again.
    """
    spaced = F.when(
        t.rlike(r"[^\p{L} ]"), F.regexp_replace(t, r"([^\p{L} ])", "$1" + _MARK + " ")
    ).otherwise(t)
    titled = F.replace(F.initcap(spaced), F.lit(_MARK + " "), F.lit(""))
    return F.replace(titled, F.lit("I\u0307"), F.lit("\u0130"))


def title_case(c: Column | str) -> Column:
    """Trimmed text where every maximal run of letters starts upper case and
    continues lower case; other characters are unchanged.

    ``initcap`` alone only starts words after a space (``O'neil``, ``3m``), so a
    tagged space is inserted after every other non-letter, ``initcap`` runs,
    and the tags are dropped: ``o'neil`` -> ``O'Neil``, ``3m tape`` -> ``3M Tape``.
    """
    return title_of_trimmed(strip_ws(c))


def lower_trim(c: Column | str) -> Column:
    return F.lower(strip_ws(c))


def upper_trim(c: Column | str) -> Column:
    return F.upper(strip_ws(c))


def compact_key(c: Column | str) -> Column:
    """Lower-cased text with everything but letters and digits removed."""
    return F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N}]", "")
