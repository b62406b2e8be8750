"""Best-fit packing of tokenised documents into fixed-length training sequences.

Every document becomes its token ids plus an end id. Only documents longer
than a sequence are cut. The pieces are then packed in synchronous sweeps, one
per length, longest first: in each sweep all pieces of one length take the
smallest gaps that hold them, pieces with lower rank first, and the gaps are
updated before the next sweep.

Pieces of one length are interchangeable and so are gaps of one size, so a
sweep works on runs: counts of equal pieces and ranges of equal gaps. There are
at most as many lengths as a sequence has tokens, which keeps the plan small at
any corpus size. Spark counts the lengths, ranks the pieces of each length over
range partitions and reads each piece's place off the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged, table
from tallyhouse.llm.tokens import encoder, vocabulary_path
from tallyhouse.operators.sequences import range_ranked, with_running_total

SEQUENCE_TOKENS = 2048
END_ID = 0


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full ones, after a shorter first piece if there is a rest."""
    rest = total % capacity
    return ([rest] if rest else []) + [capacity] * (total // capacity)


def token_pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """One row per piece: ``row`` (unique), ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids. ``row`` stays the
    same only once the result is written.
    """
    end = np.array([END_ID], "<u4").tobytes()
    made = {"rows": 0}

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        base = TaskContext.get().partitionId() << 33
        encode = encoder(vocabulary).encode_document
        names = ("row", "doc_id", "piece", "start", "length", "ids")
        out: dict[str, list] = {n: [] for n in names}
        size = 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py() or "").tobytes() + end
            start = 0
            for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                part = ids[4 * start : 4 * (start + length)]
                values = (base + made["rows"], doc_id, piece, start, length, part)
                for name, value in zip(names, values, strict=True):
                    out[name].append(value)
                made["rows"] += 1
                start += length
            size += len(ids)
            if size > 32_000_000:
                yield out
                out, size = {n: [] for n in names}, 0
        yield out

    schema = "row bigint, doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(docs.select("doc_id", "text"), rows, schema)


def plan_sweeps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, first sequence, per sequence, offset).

    From ``first rank`` on, pieces of that length fill the sequences from
    ``first sequence`` on, ``per sequence`` of them side by side in each,
    starting at ``offset``, until the next row of the same length.
    """
    gaps: dict[int, list[tuple[int, int]]] = {capacity: []}
    sizes: list[int] = []
    plan: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def free(gap: int, first: int, count: int) -> None:
        if gap > 0 and count > 0:
            if not gaps.get(gap):
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    sizes.pop(at)
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = gap // length
            taken = min(left, count * each)
            plan.append((length, rank, first, each, capacity - gap))
            full, part = divmod(taken, each)
            free(gap - each * length, first, full)
            free(gap - part * length, first + full, 1 if part else 0)
            free(gap, first + full + (1 if part else 0), count - full - (1 if part else 0))
            rank, left = rank + taken, left - taken
    return np.array(plan, np.int64).reshape(-1, 5)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` for each row of ``pieces`` (``row`` unique, ``length``)."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sweeps(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = plan[:, 0].astype(np.float64) * 2.0**42 + plan[:, 1]

    one = pieces.select("row", "length", F.lit(1).alias("one"))
    ranked = with_running_total(range_ranked(one, "length", ["row"]), "length", ["row"], "one", "rank")

    def rows(batch: pa.RecordBatch) -> dict:
        length, rank = (batch.column(i).to_numpy() for i in (1, 2))
        rank = rank - 1
        at = np.searchsorted(starts, length.astype(np.float64) * 2.0**42 + rank, side="right") - 1
        step, slot = np.divmod(rank - plan[at, 1], plan[at, 3])
        return {
            "row": batch.column(0),
            "sequence_id": plan[at, 2] + step,
            "offset": plan[at, 4] + slot * length,
        }

    return map_batches(
        ranked.select("row", "length", "rank"), rows, "row bigint, sequence_id bigint, offset bigint"
    )


def staged_pieces(docs: DataFrame, capacity: int, vocabulary: str | None = None) -> DataFrame:
    """``token_pieces`` written once, so that each piece keeps its ``row``."""
    return staged(token_pieces(docs, capacity, vocabulary_path(vocabulary)), "token-pieces")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (``row`` unique, ``length``, any others) with ``sequence_id`` and ``offset`` in place of ``row``."""
    return pieces.join(place_pieces(pieces, capacity), "row").drop("row")


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """All documents as pieces with their place in the training sequences.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and
    ``offset``. A null or empty text is one piece holding the end id only.
    Repeated rows are packed as often as they occur.
    """
    return pack_pieces(staged_pieces(docs, capacity, vocabulary), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = staged_pieces(table(spark, data_dir, "documents"), SEQUENCE_TOKENS)
    summed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(summed).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
