"""Remove passages and lines that occur in more than one place of the corpus, keeping the first.

A passage is any run of enough words that also stands earlier, wherever
sentences begin or end. Its ends are found to the word in two steps. First,
short word sequences are sampled so that every passage holds at least one that
its copy holds too. Then all runs of the least length around the shared ones
are hashed, and the earliest place of every hash is found by a grouped minimum.

Shorter lines, such as notices and menus, are no passages. They go when the
whole line stands earlier.

Documents whose whole text stands earlier need none of this. They are found by
a digest and cut at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged, table

LEAST_WORDS = 30
BATCH_ROWS = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACES = np.array([chr(c).isspace() for c in range(0x3002)])


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, equal for equal contents wherever they stand."""
    ones = np.ones(1, np.uint64)
    powers = np.cumprod(np.concatenate([ones, np.full(len(values), _BASE, np.uint64)]))
    inverse = np.cumprod(np.concatenate([ones, np.full(len(values), _INVERSE, np.uint64)]))
    sums = np.concatenate([ones, _mixed(values + np.uint64(1)) * powers[1:]]).cumsum(dtype=np.uint64)
    return _mixed((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of a text: ``places``, where each starts, then the text's length; and ``codes``, their hashes."""

    def __init__(self, text: str):
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        points = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
        space = np.concatenate([[True], _SPACES[np.minimum(points, len(_SPACES) - 1)], [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        self.codes = range_hashes(points.astype(np.uint64), edges[::2], edges[1::2])
        self.places = np.append(edges[::2], len(text))
        self.breaks = np.flatnonzero(points == ord("\n"))

    def runs(self, length: int) -> np.ndarray:
        """The hash of every run of ``length`` words."""
        starts = np.arange(max(len(self.codes) - length + 1, 0))
        return range_hashes(self.codes, starts, starts + length)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and end of each line that has words."""
        line = np.searchsorted(self.breaks, self.places[:-1])
        firsts = np.flatnonzero(np.diff(line, prepend=-1))
        return firsts, np.append(firsts[1:], len(line))[: len(firsts)]


def sampled(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in every ``window`` neighbouring ones."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def _sample_words(least: int) -> int:
    return max(least // 3, 1)


_PLACED = "doc_id bigint, hash bigint, start int, end int, line boolean"


def _rows(parts: Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, bool]]) -> Iterator[dict]:
    """Batches of ``_PLACED`` from document ids with arrays of hashes, starts and ends."""

    def batch(held: list) -> dict:
        sizes = [len(h[1]) for h in held]
        columns = [np.concatenate([h[i] for h in held]) for i in (1, 2, 3)]
        return {
            "doc_id": pa.array([h[0] for h in held], pa.int64()).take(pa.array(np.repeat(np.arange(len(held)), sizes))),
            "hash": columns[0].view(np.int64),
            "start": columns[1].astype(np.int32),
            "end": columns[2].astype(np.int32),
            "line": np.repeat([h[4] for h in held], sizes),
        }

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[1])
        if size >= BATCH_ROWS:
            yield batch(held)
            held, size = [], 0
    if size:
        yield batch(held)


def named_lines(words: Words, text: str, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each line of fewer than ``least`` words that has a letter or digit."""
    firsts, ends = words.lines()
    spans = zip(words.places[firsts].tolist(), words.places[ends].tolist(), strict=True)
    named = np.array([any(map(str.isalnum, text[a:b])) for a, b in spans], bool)
    kept = named & (ends - firsts < least)
    return firsts[kept], ends[kept]


def line_and_sample_places(docs: DataFrame, least: int) -> DataFrame:
    """Short lines with a letter or digit, and sampled word sequences, with their hashes and places."""
    length = _sample_words(least)

    def parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = value.as_py() or ""
            words = Words(text)
            firsts, ends = named_lines(words, text, least)
            hashes = range_hashes(words.codes, firsts, ends)
            yield doc_id, ~hashes, words.places[firsts], words.places[ends], True
            runs = words.runs(length)
            at = sampled(runs, least - length + 1)
            yield doc_id, runs[at], words.places[at], words.places[at + length], False

    return map_batches(docs.select("doc_id", "text"), lambda batch: _rows(parts(batch)), _PLACED)


def run_places(docs: DataFrame, least: int) -> DataFrame:
    """All runs of ``least`` words that hold a word sequence starting at one of ``samples``."""
    length = _sample_words(least)

    def parts(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, value, samples in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), strict=True):
            words = Words(value.as_py() or "")
            runs = words.runs(least)
            samples = np.searchsorted(words.places, samples.values.to_numpy())
            near = np.zeros(len(runs) + 1, np.int64)
            np.add.at(near, np.clip(samples - (least - length), 0, len(runs)), 1)
            np.add.at(near, np.clip(samples + 1, 0, len(runs)), -1)
            at = np.flatnonzero(near.cumsum()[:-1])
            yield doc_id, runs[at], words.places[at], words.places[at + least], False

    return map_batches(docs.select("doc_id", "text", "samples"), lambda batch: _rows(parts(batch)), _PLACED)


def whole_copies(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of every document whose text is also that of a document with a smaller id."""
    digests = staged(
        docs.filter("doc_id is not null and length(text) > 0").select("doc_id", F.unhex(F.md5("text")).alias("digest")),
        "text-digests",
    )
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    found = digests.join(first.filter("first < last").select("digest", "first"), "digest")
    return found.filter("doc_id > first").select("doc_id").distinct()


def copy_spans(docs: DataFrame, least: int) -> DataFrame:
    """What to cut from documents that stand earlier as a whole: everything, or all lines if they are short."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = value.as_py()
            words = Words(text)
            firsts, ends = (words.places[x] for x in named_lines(words, text, least))
            if len(words.codes) >= least:
                firsts, ends = words.places[:1], words.places[-1:]
            yield {"doc_id": [doc_id] * len(firsts), "start": firsts.astype(np.int32), "end": ends.astype(np.int32)}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id bigint, start int, end int")


def _with_first(placed: DataFrame, label: str) -> DataFrame:
    """The rows of ``placed`` whose hash occurs more than once, with ``first``, the earliest place."""
    first = placed.groupBy("hash").agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    return placed.join(staged(first.filter("n > 1").select("hash", "first"), label), "hash")


def _later(shared: DataFrame) -> DataFrame:
    """Spans that repeat an earlier place. Of words said over and over, the first time stays."""
    return shared.filter(F.struct("doc_id", "start", "end") != F.col("first")).select("doc_id", "start", "end")


def merged(spans: list[dict]) -> list[dict]:
    """Overlapping and touching spans as one."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Documents that repeat passages or lines from earlier ones (or from earlier in themselves).

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id`` and ``removed``, the spans to cut, in code points of the original
    text, for each document that has any. The copy with the smallest ``doc_id``
    and place is kept. Null and empty texts have no passages. Repeated rows of
    one document count as one, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    copies = staged(whole_copies(docs), "whole-copies")
    copied = copy_spans(docs.join(copies, "doc_id", "left_semi"), least_words)
    docs = docs.join(copies, "doc_id", "left_anti")
    shared = staged(_with_first(staged(line_and_sample_places(docs, least_words), "samples"), "shared"), "places")
    samples = shared.filter("not line").groupBy("doc_id").agg(F.collect_set("start").alias("samples"))
    runs = staged(run_places(docs.join(samples, "doc_id"), least_words), "runs")
    spans = _later(shared.filter("line")).unionByName(_later(_with_first(runs, "shared-runs"))).unionByName(copied)

    def rows(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column(0), "removed": [merged(s) for s in batch.column(1).to_pylist()]}

    found = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return map_batches(found, rows, "doc_id bigint, removed array<struct<start:int,end:int>>")


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``removed``, their spans in the original text.

    Texts without repeats are unchanged and have a null ``removed``.
    """
    found = repeated_passages(docs, least_words)
    last = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    kept = F.aggregate(
        "removed", last,
        lambda a, s: F.struct(
            s["end"].alias("at"),
            F.concat(a["kept"], F.substring("text", a["at"] + 1, s["start"] - a["at"])).alias("kept"),
        ),
        lambda a: F.concat(a["kept"], F.substring("text", a["at"] + 1, F.length("text"))),
    )
    others = docs.drop("removed")
    return others.join(found, "doc_id", "left").withColumn(
        "text", F.when(F.col("removed").isNotNull(), kept).otherwise(F.col("text"))
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that repeat earlier passages, with what is left of their text and the spans removed."""
    cleaned = without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.filter("removed is not null")
