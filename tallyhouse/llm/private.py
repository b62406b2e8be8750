"""Personal data in texts: spans proposed by patterns, confirmed by checksums, scored by context.

Everything is a column expression. A pattern cuts a text into the matches and
the pieces between them, and running lengths give each match its place. Rules
on the digits then confirm or drop a match: Luhn for cards, mod 97 for bank
accounts, ranges for addresses. Each remaining span gets a score, raised when
a word that goes with its kind stands nearby.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import table

CONTEXT_CHARS = 40
CONTEXT_RAISE = 0.25
#: How many matches have their places summed up together.
CHUNK = 256
PIECE = 1024


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(match)
    places = F.split(F.reverse(digits), "")

    def part(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (1 + i % 2)
        return F.coalesce(twice - F.when(twice > 9, 9).otherwise(0), F.lit(0))

    total = F.aggregate(F.transform(places, part), F.lit(0), lambda a, b: a + b)
    return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)


def _mod97(match: Column) -> Column:
    """An account number whose letters and digits, country moved to the end, leave 1 when divided by 97."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.when(c == "", rest).otherwise((rest * F.when(value > 9, 100).otherwise(10) + value) % 97)

    left = F.aggregate(F.split(moved, ""), F.lit(0), step)
    return F.when(F.length(code).between(15, 34), left == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to find it, confirm it and score it."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str


_OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Greedy parts that nothing can shorten are possessive, and starts inside a run that was already tried
#: are skipped; both keep the time linear in the text.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True), 0.7, "mail|contact|write|address",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: m.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"), 0.6, "host|server|address|ip|login",
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment|expir",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.length(_digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile|fax",
    ),
)
ADDED_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _mod97, 0.8, "account|iban|bank|transfer",
    ),
)
KINDS = BASE_KINDS + ADDED_KINDS


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _running_sums(values: Column, start: Column) -> Column:
    """The sums of an integer array up to each of its elements, counted from ``start``."""
    first = F.struct(start.alias("at"), F.array().cast("array<int>").alias("sums"))
    return F.aggregate(
        values, first,
        lambda a, n: F.struct((a.at + n).alias("at"), F.concat(a.sums, F.array(a.at + n)).alias("sums")),
        lambda a: a.sums,
    )


def _ends(lengths: Column) -> Column:
    """Where each of many stretches in a row ends. Sums run within chunks, so no long array is copied per stretch."""
    def chunks(values: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(CHUNK))
        return F.transform(firsts, lambda i: F.slice(values, i, CHUNK))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda p: F.aggregate(p, F.lit(0), lambda a, n: a + n))
        return _with(_running_sums(totals, F.lit(0)), lambda sums: F.flatten(
            F.transform(parts, lambda p, i: _running_sums(p, F.when(i == 0, 0).otherwise(F.get(sums, i - 1))))
        ))

    return _with(_with(lengths, chunks), joined)


def find_spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order: an array of (kind, start, end, score), in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    between = F.split(text, kind.pattern, -1)

    def zipped(matches: Column) -> Column:
        before = F.slice(between, 1, F.size(matches))
        lengths = F.zip_with(before, matches, lambda b, m: F.length(b) + F.length(m))
        return F.arrays_zip(matches.alias("match"), _ends(lengths).alias("end"))

    placed = _with(found, zipped)
    confirmed = F.filter(placed, lambda s: kind.confirm(s["match"]))

    def scored(s: Column, pieces: Column) -> Column:
        start = s["end"] - F.length(s["match"])
        before = F.greatest(start - CONTEXT_CHARS, F.lit(0))
        length = s["end"] - before + CONTEXT_CHARS
        at = F.floor(before / PIECE).cast("int")
        two = F.concat(F.get(pieces, at), F.coalesce(F.get(pieces, at + 1), F.lit("")))
        near = F.lower(F.when(
            (F.size(pieces) > 0) & (length <= PIECE), F.substring(two, before - at * PIECE + 1, length)
        ).otherwise(F.substring(text, before + 1, length)))
        raised = F.when(near.rlike(rf"\b({kind.context})"), CONTEXT_RAISE).otherwise(0.0)
        return F.struct(
            F.lit(kind.name).alias("kind"), start.alias("start"), s["end"].alias("end"),
            (F.lit(kind.score) + raised).alias("score"),
        )

    quick = {"email": "@", "phone": "+"}.get(kind.name)
    has = F.contains(text, F.lit(quick)) if quick else text.rlike("[0-9]")
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    # Finding a place in a long text takes time in proportion to it, so a long one is first cut into pieces.
    pieces = F.when(F.length(text) > 8 * PIECE, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), 0)).otherwise(
        F.array().cast("array<string>")
    )
    some = _with(confirmed, lambda spans: F.when(
        F.size(spans) > 0, _with(pieces, lambda p: F.transform(spans, lambda s: scored(s, p)))
    ).otherwise(none))
    return F.when(has, some).otherwise(none)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs``, an array of (kind, start, end, score).

    Needs ``doc_id`` and ``text``; other columns are ignored. Spans are listed
    by kind in the order of ``KINDS``, then by place. A null or empty text has
    none. Kinds are searched apart, so spans of different kinds can overlap.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.concat(*[find_spans(text, k) for k in KINDS]).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every confirmed span in ``text`` replaced by ``[PII]``, other columns as they are.

    Overlapping spans become one mark. Texts without spans, null ones among
    them, stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    found = F.sort_array(F.flatten(F.array(*[
        F.transform(find_spans(text, k), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
        for k in KINDS
    ])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    rewritten = F.aggregate(
        found, start,
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(
                (s["start"] >= a["at"]),
                F.concat(a["kept"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("[PII]")),
            ).otherwise(a["kept"]).alias("kept"),
        ),
        lambda a: F.concat(a["kept"], F.substring(text, a["at"] + 1, F.length(text))),
    )
    return docs.withColumn("text", F.when(F.size(found) > 0, rewritten).otherwise(F.col("text")))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, with a digest of the base kinds' spans."""
    found = personal_data(table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin([k.name for k in BASE_KINDS]))
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == k.name)).cast("bigint").alias(f"n_{k.name}")
        for k in KINDS
    ]
    return found.select(
        "doc_id", *counts[: len(BASE_KINDS)],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        *counts[len(BASE_KINDS) :],
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("top_score"),
    )
