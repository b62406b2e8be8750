"""Groups of documents that share three quarters of their word sequences.

A document's set holds the hashes of its five-word shingles, and the lowest of
them are its sketch. Documents with equal sets form a class, of which one member
goes on. Inverted lists of the lowest sketch values bring together the
documents that could be alike. Within a list, the union of two sketches gives
an estimate of their similarity, and pairs that pass it are compared on their
full sets. What leaves a list is one link per document, not one per pair.

Two documents with a similarity of 0.75 share none of their ten lowest values
about once in a million cases. Lists are never cut: a long one is dealt out in
blocks, every two of which meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged, table
from tallyhouse.operators.components import connected_components

SHINGLE_WORDS = 5
LIKENESS_PERCENT = 75
LIST_VALUES = 10
SKETCH_VALUES = 128
LEAST_ESTIMATE = 0.55
SHORT_LIST = 8
BLOCK_DOCS = 2048
COLUMNS = 4096
FILTER_BITS = 1 << 26

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` or more powers of ``base`` modulo 2**64."""
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 17), base, np.uint64)
        factors[0] = 1
        known = _POWERS[int(base)] = np.cumprod(factors, dtype=np.uint64)
    return known


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word sequences, A to Z in lower case.

    A text with fewer words has one hash, for all of them; a text without words
    has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data))[: len(data)], out=sums[1:])
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(len(words) - SHINGLE_WORDS + 1, 1)]
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1 :]
    h = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.unique(h ^ (h >> np.uint64(31)))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two sets share, as products of blocks of the membership matrix."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, value, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[value] > 1
    owner, value = owner[shared], (np.cumsum(count > 1) - 1)[value[shared]]
    order = np.argsort(value, kind="stable")
    owner, value = owner[order], value[order]
    total = np.zeros((n, n), np.float32)
    for first in range(0, int(value[-1]) + 1 if len(value) else 0, COLUMNS):
        a, b = np.searchsorted(value, [first, first + COLUMNS])
        members = np.zeros((n, COLUMNS), np.float32)
        members[owner[a:b], value[a:b] - first] = 1
        total += members @ members.T
    return total


def alike(sets: list[np.ndarray]) -> np.ndarray:
    """For each of ``sets``, the index of the first one it is linked to, itself included."""
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    sketches = [s[:SKETCH_VALUES] for s in sets]
    if len(sets) > 2:
        _, value, count = np.unique(np.concatenate(sketches), return_inverse=True, return_counts=True)
        owner = np.repeat(label, [len(s) for s in sketches])
        known = np.bincount(owner[count[value] > 1], minlength=len(sets))
        able = np.flatnonzero(known >= 0.4 * np.minimum(sizes, SKETCH_VALUES))
    else:
        able = label
    if len(able) < 2:
        return label
    both = _overlaps([sketches[i] for i in able])
    last = np.array([s[-1] if len(s) == SKETCH_VALUES else 2**64 - 1 for s in (sketches[i] for i in able)], np.uint64)
    below = np.array([np.searchsorted(sketches[i], last, side="right") for i in able], np.float32)
    near = both >= LEAST_ESTIMATE * (below + below.T - both)
    np.fill_diagonal(near, False)
    some = near.any(axis=1)
    if not some.any():
        return label
    able, near = able[some], near[np.ix_(some, some)]
    common = _overlaps([sets[i] for i in able]).astype(np.int64)
    union = sizes[able][:, None] + sizes[able][None, :] - common
    linked = near & (100 * common >= LIKENESS_PERCENT * union)
    left = np.ones(len(able), bool)
    for i in range(len(able)):
        if left[i]:
            group = np.zeros(len(able), bool)
            group[i] = True
            edge = group
            while edge.any():
                edge = linked[edge].any(axis=0) & ~group
                group |= edge
            label[able[group]] = able[i]
            left &= ~group
    return label


def document_sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the whole set and ``lowest``, its lowest values."""

    def rows(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t.as_py()) for t in batch.column(1)]
        return {
            "doc_id": batch.column(0),
            "n_shingles": [len(s) for s in sets],
            "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
            "lowest": [s[:LIST_VALUES].view(np.int64) for s in sets],
        }

    schema = "doc_id bigint, n_shingles bigint, digest binary, lowest array<bigint>"
    return map_batches(docs.select("doc_id", "text"), rows, schema)


def candidate_lists(classes: DataFrame) -> DataFrame:
    """``list`` and ``doc_id``: which documents to compare with each other.

    Short lists with the same members are one. A long list becomes one for
    every two of its blocks.
    """
    values = classes.select(F.col("first_id").alias("doc_id"), F.explode("lowest").alias("value"))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = values.join(counts, "value")
    short = (
        members.filter(F.col("n") <= SHORT_LIST)
        .groupBy("value").agg(F.sort_array(F.collect_list("doc_id")).alias("docs"))
        .select("docs").distinct()
        .select(F.xxhash64("docs", F.lit("short")).alias("list"), F.explode("docs").alias("doc_id"))
    )
    blocks = F.ceil(F.col("n") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.xxhash64(
        "value", F.least(b, F.col("own")), F.greatest(b, F.col("own"))
    ))
    long = (
        members.filter(F.col("n") > SHORT_LIST)
        .withColumn("blocks", blocks).withColumn("own", own)
        .select(F.explode(others).alias("list"), "doc_id")
    )
    return short.union(long)


def _place(doc_id: str) -> Column:
    """Where an id's bit is, from 1, as Spark's bitmap functions count."""
    return F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)) + 1


def id_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each place that an id of ``rows`` hashes to; 8 MB at any number of rows."""
    found = rows.select(_place("doc_id").alias("at")).groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in found.collect():
        part = np.frombuffer(r["bits"], np.uint8)
        bits[(r["bucket"] - 1) * len(part) :][: len(part)] = part
    return bits


def compare_lists(lists: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``doc_id``, ``linked_id``) between documents that meet in a list and are alike.

    A bit filter of the listed ids goes to the tasks, so that few other
    documents are hashed again and no text is shuffled. The join then takes
    exactly the listed ones.
    """
    listed = id_filter(lists)

    def sets(batch: pa.RecordBatch) -> dict:
        at = batch.column(2).to_numpy() - 1
        keep = np.flatnonzero(listed[at >> 3] >> (at & 7) & 1)
        texts, ids = batch.column(1), batch.column(0)
        return {
            "doc_id": [ids[int(i)].as_py() for i in keep],
            "shingles": [shingle_set(texts[int(i)].as_py()).tobytes() for i in keep],
        }

    full = map_batches(docs.select("doc_id", "text", _place("doc_id")), sets, "doc_id bigint, shingles binary")
    met = lists.join(full, "doc_id").repartition("list").sortWithinPartitions("list")

    def links(ids: list[int], found: list[bytes]) -> Iterator[tuple[int, int]]:
        label = alike([np.frombuffer(s, np.uint64) for s in found])
        return ((ids[i], ids[j]) for i, j in enumerate(label.tolist()) if i != j)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
            both = np.array(pairs, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["doc_id", "linked_id"])

        current, ids, found = None, [], []
        for batch in batches:
            pairs: list[tuple[int, int]] = []
            for key, doc_id, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current:
                    pairs += links(ids, found)
                    current, ids, found = key, [], []
                ids.append(doc_id)
                found.append(data)
            yield result(pairs)
        yield result([*links(ids, found)])

    return met.select("list", "doc_id", "shingles").mapInArrow(rows, "doc_id bigint, linked_id bigint")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with ``n_shingles``, ``component_id`` and ``kept``.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``component_id``
    is the smallest id among the documents that a chain of links reaches, and
    that document is ``kept``. Documents without words are linked with nothing.
    Repeated rows share their fate, as one document.
    """
    sketches = staged(document_sketches(docs), "shingle-sketches")
    worded = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = staged(
        worded.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.first("lowest").alias("lowest")),
        "shingle-classes",
    )
    lists = staged(candidate_lists(classes), "shingle-lists")
    groups = connected_components(compare_lists(lists, docs)).withColumnRenamed("node", "first_id")
    labelled = classes.select("digest", "first_id").join(groups, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    found = sketches.join(labelled, "digest", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    )
    return found.select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))
