"""Groups of documents whose 64-bit fingerprints differ in few bits.

The bits of a fingerprint are divided into parts, each with a threshold of its
own. The thresholds of all parts add up to the allowed difference less the
number of parts, plus one. Two fingerprints within the allowed difference then
stay within the threshold in one part at least, so it is enough to compare
those that do. A threshold of -1 leaves a part out.

Parts and thresholds follow from statistics over all distinct fingerprints: how
often every two bits are set together. Bits that go together share a part, and
dynamic programming finds the thresholds with the fewest expected comparisons.

A fingerprint is listed in a part under its own value and under the values with
up to the threshold of its one-bits cleared, where any two that are close meet.
Lists are never cut: a long one is dealt out in blocks, every two of which meet
in one task. What leaves a list is one link per fingerprint, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged, table
from tallyhouse.operators.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
MOST_DIFFERENT = 3
BLOCK = 2048
HASHES_AT_ONCE = 1 << 16
#: What it costs to list one fingerprint, in comparisons of two.
LISTING_COST = 300.0


def fingerprint(text: str | None) -> int:
    """The SimHash of a text's three-word sequences, A to Z in lower case; 0 without words.

    Repeated sequences count each time. A text with fewer words has one
    sequence, of all its words.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[: max(len(words) - SHINGLE_WORDS, 0)] + 1).tolist()]
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE], ends[i : i + HASHES_AT_ONCE], strict=True)
        hashes = np.array([digest(data[a:b], HASH_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint``, as a signed number with the same bits."""

    def rows(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(t.as_py()) for t in batch.column(1)], np.uint64)
        return {"doc_id": batch.column(0), "fingerprint": found.view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id bigint, fingerprint bigint")


def _bits(values: np.ndarray) -> np.ndarray:
    """One row per value, one column per bit, lowest first."""
    return (values.view(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)


def bits_together(prints: DataFrame) -> np.ndarray:
    """How many rows of ``fingerprint`` have bits i and j set, for all i and j; the row count comes last."""

    def rows(batch: pa.RecordBatch) -> dict:
        ones = _bits(batch.column(0).to_numpy()).astype(np.float64)
        both = np.append((ones.T @ ones).ravel(), len(ones)).astype(np.int64)
        return {"at": np.arange(len(both)), "n": both}

    sums = map_batches(prints.select("fingerprint"), rows, "at int, n bigint").groupBy("at").agg(F.sum("n"))
    total = np.zeros(BITS * BITS + 1)
    for at, n in sums.collect():
        total[at] = n
    return total


def _apart(total: np.ndarray) -> np.ndarray:
    """For bits i and j, the shares of pairs of rows that differ in neither, only j, only i, and both."""
    n = max(total[-1], 1)
    both = total[:-1].reshape(BITS, BITS) / n
    one = np.diag(both)
    only_i, only_j = one[:, None] - both, one[None, :] - both
    neither = 1 - both - only_i - only_j
    differ = 2 * one * (1 - one)
    twice = 2 * (both * neither + only_i * only_j)
    i, j = differ[:, None] - twice, differ[None, :] - twice
    return np.clip(np.stack([1 - twice - i - j, j, i, twice]), 0, 1)


def _correlated_order(apart: np.ndarray) -> list[int]:
    """All bits in a row, each followed by the one left whose differences go most with its own."""
    excess = apart[3] - (apart[2] + apart[3]) * (apart[1] + apart[3])
    order = [int(np.argmax(np.triu(excess, 1).max(axis=1)))]
    while len(order) < BITS:
        left = np.setdiff1d(np.arange(BITS), order)
        order.append(int(left[np.argmax(excess[order[-1], left])]))
    return order


def _share_within(apart: np.ndarray, bits: list[int], most: int) -> list[float]:
    """The expected share of pairs that differ in at most 0, 1, ... ``most`` of ``bits``.

    Each bit depends on the one before it, as the statistics say.
    """
    first = bits[0]
    differs = apart[3, first, first]
    same, other = np.zeros(most + 2), np.zeros(most + 2)
    same[0], other[1] = 1 - differs, differs
    for a, b in zip(bits, bits[1:], strict=False):
        neither, only_b, only_a, both = apart[:, a, b]
        after_same = only_b / max(neither + only_b, 1e-12)
        after_other = both / max(only_a + both, 1e-12)
        moved = same * after_same + other * after_other
        same = same * (1 - after_same) + other * (1 - after_other)
        other = np.append(0, moved[:-1])
    return np.cumsum(same + other)[: most + 1].tolist()


def plan_parts(total: np.ndarray, most: int = MOST_DIFFERENT) -> list[tuple[list[int], int]]:
    """The parts to list fingerprints by, each as its bits and its threshold, at the least expected cost."""
    n, apart = max(total[-1], 1), _apart(total)
    order = _correlated_order(apart)
    best: tuple[float, list] = (math.inf, [])
    for parts in range(1, most + 2):
        groups = [part.tolist() for part in np.array_split(order, parts)]
        costs = []
        for bits in groups:
            listed = [sum(math.comb(len(bits) // 2, k) for k in range(t + 1)) for t in range(most + 1)]
            pairs = [n * n / 2 * share for share in _share_within(apart, bits, most)]
            costs.append([0.0] + [p + LISTING_COST * n * k for p, k in zip(pairs, listed, strict=True)])
        # reached[s] is the cheapest way to thresholds that sum to s, each counted from -1.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for cost in costs:
            ways: dict[int, tuple[float, list[int]]] = {}
            for s, (spent, chosen) in reached.items():
                for t, more in enumerate(cost):
                    if s + t <= most + 1 and spent + more < ways.get(s + t, (math.inf,))[0]:
                        ways[s + t] = spent + more, [*chosen, t - 1]
            reached = ways
        spent, chosen = reached[most + 1]
        if spent < best[0]:
            best = spent, [(sorted(b), t) for b, t in zip(groups, chosen, strict=True) if t >= 0]
    return best[1]


def listed_values(values: np.ndarray, bits: list[int], threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and list values: ``bits`` of each value with up to ``threshold`` one-bits cleared."""
    mask = np.uint64(sum(1 << b for b in bits))
    own = values.view(np.uint64) & mask
    every = np.arange(len(values))
    for k in range(threshold + 1):
        for chosen in combinations(bits, k):
            cleared = np.uint64(sum(1 << b for b in chosen))
            rows = every[own & cleared == cleared]
            yield rows, (own[rows] & ~cleared).view(np.int64)


def candidate_lists(classes: DataFrame, parts: list[tuple[list[int], int]]) -> DataFrame:
    """``members``, arrays of fingerprints with their first ids, to compare with each other."""

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        prints, ids = (c.to_numpy() for c in batch.columns)
        for part, (bits, threshold) in enumerate(parts):
            for at, value in listed_values(prints, bits, threshold):
                yield {"part": np.full(len(at), part), "value": value, "fingerprint": prints[at], "first_id": ids[at]}

    schema = "part int, value bigint, fingerprint bigint, first_id bigint"
    listed = map_batches(classes.select("fingerprint", "first_id"), rows, schema)
    counts = listed.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = listed.join(counts, ["part", "value"]).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda b: F.struct(F.least(b, "own").alias("low"), F.greatest(b, "own").alias("high")),
    )
    dealt = met.withColumn("own", own).withColumn("pair", F.explode(pairs))
    return dealt.groupBy("part", "value", "pair").agg(
        F.collect_list(F.struct("fingerprint", "first_id")).alias("members")
    )


def close_links(prints: np.ndarray, most: int = MOST_DIFFERENT) -> Iterator[tuple[int, int]]:
    """Links (i, j) that join all ``prints`` with a chain of small differences; one per member at most."""
    left = np.arange(len(prints))
    while len(left) > 1:
        edge, left = left[:1], left[1:]
        while len(edge) and len(left):
            near = np.bitwise_count(prints[edge][:, None] ^ prints[left][None, :]) <= most
            found = near.any(axis=0)
            yield from zip(edge[near[:, found].argmax(axis=0)].tolist(), left[found].tolist(), strict=True)
            edge, left = left[found], left[~found]


def compare_lists(lists: DataFrame) -> DataFrame:
    """Links (``doc_id``, ``linked_id``) between the first documents of close fingerprints."""

    def rows(batch: pa.RecordBatch) -> dict:
        members = batch.column(0)
        flat, ends = members.flatten(), members.offsets.to_numpy() - members.offsets[0].as_py()
        prints, ids = flat.field(0).to_numpy().view(np.uint64), flat.field(1).to_numpy()
        pairs = [(a + i, a + j) for a, b in zip(ends, ends[1:], strict=False) for i, j in close_links(prints[a:b])]
        one, other = np.array(pairs, np.int64).reshape(-1, 2).T
        return {"doc_id": ids[one], "linked_id": ids[other]}

    return map_batches(lists.select("members"), rows, "doc_id bigint, linked_id bigint")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Every document with its ``fingerprint``, 16 hexadecimal digits, and its ``component_id``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``component_id``
    is the smallest id among the documents that a chain of close fingerprints
    reaches. Texts without words, null ones included, have fingerprint zero and
    are linked like any other. Repeated rows stay and share their group. A row
    without id gets the group of its fingerprint but never names one. An empty
    table gives an empty result.
    """
    prints = staged(document_fingerprints(docs), "fingerprints")
    classes = staged(
        prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprint-classes",
    )
    parts = plan_parts(bits_together(classes))
    groups = connected_components(compare_lists(candidate_lists(classes, parts)))
    labelled = classes.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of close fingerprints that each document belongs to."""
    return fingerprint_groups(table(spark, data_dir, "documents"))
