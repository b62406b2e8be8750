"""Find documents that hold benchmark items, copied or edited.

All short word sequences of the items serve as seeds, since an edit can break
any of them. The words around each seed found in a document are aligned with
the item, which also scores copies with changed, missing or added words. Places
that share too few words with the item to reach the score are passed over.

A benchmark is small next to a corpus, so its items travel to the tasks. A
large one is handled in blocks of bounded size, one after another.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, table

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SCORE = 0.5
BLOCK_BYTES = 8_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str) -> np.ndarray:
    """A number per lower-cased word. It depends on the Python process, so it is only compared within one."""
    words = text.lower().split()
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def seed_codes(codes: np.ndarray) -> np.ndarray:
    """A number per run of ``SEED_WORDS`` words."""
    n = max(len(codes) - SEED_WORDS + 1, 0)
    out = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        out = (out ^ codes[i : n + i]) * _MULTIPLIER
        out ^= out >> np.uint64(29)
    return out


class SeedIndex:
    """Looks up the seeds of some items in documents."""

    def __init__(self, items: list[str]):
        self.items = [word_codes(t) for t in items]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, codes in enumerate(self.items):
            for place, seed in enumerate(seed_codes(codes).tolist()):
                self.places[seed].append((i, place))
        self.known = np.zeros(1 << 22, bool)
        self.known[np.fromiter(self.places, np.uint64, len(self.places)) >> np.uint64(42)] = True

    def hits(self, codes: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Each place in the document that holds a seed, with the items and places it comes from."""
        seeds = seed_codes(codes)
        for at in np.flatnonzero(self.known[seeds >> np.uint64(42)]).tolist():
            found = self.places.get(int(seeds[at]))
            if found:
                yield at, found


def align(item: np.ndarray, words: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of ``item`` in ``words``: score as a share of a full match, first word and end.

    The first word is the end less the words that a match of this score spans at least.
    """
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    best, end = 0, 0
    for code in item:
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(row[:-1] + np.where(words == code, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(fresh, 0, out=fresh)
        row = np.maximum.accumulate(fresh - GAP * steps) + GAP * steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best / (MATCH * len(item)), max(end - best // MATCH, 0), end


def _regions(diagonals: list[int], length: int, least: float) -> Iterator[tuple[int, int]]:
    """Stretches of the document around hits, wide enough for any alignment that scores ``least``."""
    slack = int(MATCH * length * (1 - least)) + 1
    diagonals = sorted(diagonals)
    first = last = diagonals[0]
    for d in [*diagonals[1:], None]:
        if d is None or d - last > slack:
            yield first - slack, last + length + slack
            first = d
        last = d


def _block_matches(docs: DataFrame, items: list[tuple[int, str]], least: float) -> DataFrame:
    texts = [t for _, t in items]
    ids = [i for i, _ in items]

    state: dict[str, SeedIndex] = {}

    def rows(batch: pa.RecordBatch) -> dict:
        if not state:
            state["index"] = SeedIndex(texts)
        index = state["index"]
        out: dict[str, list] = {n: [] for n in ("doc_id", "item_id", "score", "first_word", "end_word")}
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            codes = word_codes(text.as_py() or "")
            diagonals = defaultdict(list)
            for at, found in index.hits(codes):
                for item, place in found:
                    diagonals[item].append(at - place)
            for item, places in diagonals.items():
                best = (0.0, 0, 0)
                wanted = index.items[item]
                for start, stop in _regions(places, len(wanted), least):
                    start = max(start, 0)
                    if np.isin(wanted, codes[start:stop]).mean() < least:
                        continue
                    score, first, end = align(wanted, codes[start:stop])
                    best = max(best, (score, start + first, start + end))
                if best[0] >= least:
                    for name, value in zip(out, (doc_id.as_py(), ids[item], *best), strict=True):
                        out[name].append(value)
        return out

    schema = "doc_id bigint, item_id bigint, score double, first_word int, end_word int"
    return map_batches(docs.select("doc_id", "text"), rows, schema)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the best alignment's score and words.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. ``score`` is 1 for a full copy; rows
    start at ``least``. Null and empty texts match nothing, nor do items with
    fewer than three words. Repeated items count once.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    parts = []
    for block in range(blocks):
        here = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = sorted((r["item_id"], r["text"]) for r in here.filter("item_id is not null").collect())
        parts.append(_block_matches(docs, rows, least))
    return reduce(DataFrame.unionByName, parts)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(benchmark_matches(docs, benchmark).select("doc_id"), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, copied or edited."""
    return benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
