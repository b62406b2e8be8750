"""Hard negatives: vectors nearly as close to an anchor as its positives, but with another label.

All vectors are sorted along a Hilbert curve within their label and written to
Parquet in blocks. A block carries the smallest and largest value of every
dimension and of the label. These bound the score that any of its vectors can
reach with an anchor, so a first pass over the bounds alone decides which blocks
each group of anchors has to read.

Anchors look for positives in blocks that may beat what they found in their own
block. The scores of the positives span windows, and negatives are taken from
the blocks whose bounds reach into one. The blocks that are left out hold
nothing that counts, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged

SCALE = 256
BLOCK_ROWS = 1024
ANCHOR_ROWS = 512
#: How many blocks have their bounds looked at together.
BOUNDS_ROWS = 1024
CURVE_BITS = 3
EXACT_FLOAT = 2.0**53

BLOCK = "dims int, first_label bigint, last_label bigint, low binary, high binary, ids binary, labels binary, data binary"


def hilbert_places(values: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Where each row of ``values`` lies on a Hilbert curve through all dimensions, as sortable bytes.

    Values from -``SCALE`` to ``SCALE`` are told apart in 2**``bits`` steps.
    """
    steps = (np.clip(values, -SCALE, SCALE - 1) + SCALE) >> (SCALE.bit_length() - bits)
    x = steps.T.astype(np.uint8)
    if not len(x):
        return [b""] * len(values)
    # Undo the turns that the curve takes in each of its nested cubes, from the largest to the smallest.
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint8(1 << level), np.uint8((1 << level) - 1)
        for i in range(len(x)):
            turned = (x[i] & bit) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] = np.where(turned, x[0] ^ below, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    odd = np.zeros(x.shape[1], np.uint8)
    for level in range(bits - 1, 0, -1):
        odd ^= np.where(x[-1] & (1 << level), np.uint8((1 << level) - 1), np.uint8(0))
    x ^= odd
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T, axis=1)]


def _usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """One row per id, with whole-number values: the first by label and vector if an id is repeated."""
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    item = F.struct(F.col("label").cast("bigint").alias("label"), value.alias("value"), is_anchor.alias("is_anchor"))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole)
    return usable.groupBy("vec_id").agg(F.min(item).alias("item")).select("vec_id", "item.*")


def _packed(rows: DataFrame, rows_per_block: int) -> DataFrame:
    """``rows`` along the curve, packed into blocks with their bounds."""

    def placed(batch: pa.RecordBatch) -> dict:
        ids, labels, values = batch.columns
        sizes = np.diff(values.offsets.to_numpy())
        flat, place = values.flatten().to_numpy(), np.empty(len(ids), object)
        starts = np.cumsum(sizes) - sizes
        for dims in np.unique(sizes):
            at = np.flatnonzero(sizes == dims)
            place[at] = hilbert_places(flat[starts[at][:, None] + np.arange(dims)].reshape(len(at), dims))
        return {"vec_id": ids, "label": labels, "value": values, "dims": sizes, "place": place.tolist()}

    schema = "vec_id bigint, label bigint, value array<bigint>, dims int, place binary"
    order = ["dims", "label", "place", "vec_id"]
    ranked = map_batches(rows.select("vec_id", "label", "value"), placed, schema)
    ranked = ranked.repartitionByRange(*order).sortWithinPartitions(*order).drop("place")

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        ids, labels, dims = (batch.column(i).to_numpy() for i in (0, 1, 3))
        flat, ends = batch.column(2).flatten().to_numpy(), np.append(0, np.cumsum(dims))
        cuts = np.flatnonzero(np.diff(dims)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            for i in range(a, b, rows_per_block):
                j = min(i + rows_per_block, b)
                values = flat[ends[i] : ends[j]].reshape(j - i, dims[i])
                order = np.argsort(ids[i:j])
                yield {
                    "dims": [dims[i]], "first_label": [labels[i]], "last_label": [labels[j - 1]],
                    "low": [values.min(axis=0).tobytes()], "high": [values.max(axis=0).tobytes()],
                    "ids": [ids[i:j][order].tobytes()], "labels": [labels[i:j][order].tobytes()],
                    "data": [values[order].tobytes()],
                }

    return map_batches(ranked, pack, BLOCK).withColumn("block", F.monotonically_increasing_id())


def _array(data: pa.Scalar, dims: int | None = None) -> np.ndarray:
    flat = np.frombuffer(data.as_py(), np.int64)
    return flat if dims is None else flat.reshape(-1, dims) if dims else np.zeros((0, 0), np.int64)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(a.shape[1], 1) < EXACT_FLOAT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return _scores(up, low) + _scores(down, high), _scores(up, high) + _scores(down, low)


def best_columns(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest allowed scores of each row, the first columns among equals."""
    if scores.shape[1] > k:
        ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (scores >= np.partition(ranked, -k, axis=1)[:, [-k]])
    row, col = np.nonzero(allowed)
    order = np.lexsort((col, -scores[row, col], row))
    row, col = row[order], col[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], col[keep]


def _anchor_groups(anchors: DataFrame, k: int) -> DataFrame:
    """``anchors`` packed along the curve, each with ``least``: its k-th best positive score in its own group.

    Anchors are vectors too, so those of one label next to each other give a
    first bound at no extra reading.
    """
    packed = staged(_packed(anchors, ANCHOR_ROWS), "anchor-groups")

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for group, dims, ids, labels, data in zip(*batch.columns, strict=True):
            values, label = _array(data, dims.as_py()), _array(labels)
            count = len(label)
            values = values if values.size else np.zeros((count, 0), np.int64)
            scores = _scores(values, values)
            allowed = (label[:, None] == label[None, :]) & ~np.eye(count, dtype=bool)
            row, col = best_columns(scores, allowed, k)
            least = np.full(count, np.iinfo(np.int64).min)
            last = np.flatnonzero(np.arange(len(row)) - np.searchsorted(row, row) == k - 1)
            least[row[last]] = scores[row[last], col[last]]
            yield {
                "anchor_group": [group.as_py()], "dims": [dims.as_py()], "anchor_ids": [ids.as_py()],
                "anchor_labels": [labels.as_py()], "anchor_data": [data.as_py()], "least": [least.tobytes()],
            }

    schema = (
        "anchor_group bigint, dims int, anchor_ids binary, anchor_labels binary, anchor_data binary, least binary"
    )
    return staged(map_batches(packed.select("block", "dims", "ids", "labels", "data"), rows, schema), "anchors")


def _read_list(blocks: DataFrame, groups: DataFrame, wanted: Callable) -> DataFrame:
    """``block`` and ``anchor_group``: which blocks hold vectors that ``wanted`` cannot rule out by their bounds.

    Only the bounds are read here, many blocks at a time.
    """
    bounds = blocks.select("block", "dims", "first_label", "last_label", "low", "high")
    many = F.floor(F.col("block") / BOUNDS_ROWS)
    packs = bounds.groupBy("dims", many.alias("pack")).agg(
        F.collect_list(F.struct("block", "first_label", "last_label", "low", "high")).alias("bounds")
    )
    per_dims = groups.groupBy("dims").agg(F.collect_set("anchor_group").alias("anchor_groups"))
    met = packs.join(per_dims, "dims").withColumn("anchor_group", F.explode("anchor_groups")).drop("anchor_groups")
    extra = [c for c in groups.columns if c not in ("anchor_group", "dims", "anchor_labels", "anchor_data")]
    paired = met.join(groups, ["dims", "anchor_group"]).select(
        "dims", "anchor_group", "bounds", "anchor_labels", "anchor_data", *extra
    )

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for dims, group, found, labels, data, *more in zip(*batch.columns, strict=True):
            found = found.as_py()
            anchors, label = _array(data, dims.as_py()), _array(labels)
            anchors = anchors if anchors.size else np.zeros((len(label), 0), np.int64)
            low, high = (
                np.array([np.frombuffer(b[side], np.int64) for b in found]).reshape(len(found), -1)
                for side in ("low", "high")
            )
            first, last = (np.array([b[side] for b in found]) for side in ("first_label", "last_label"))
            needed = wanted(label, first, last, *score_bounds(anchors, low, high), *more)
            block = [found[i]["block"] for i in np.flatnonzero(needed.any(axis=0))]
            yield {"block": block, "anchor_group": [group.as_py()] * len(block)}

    return map_batches(paired, rows, "block bigint, anchor_group bigint")


def _positives(blocks: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    def wanted(label, first, last, lowest, highest, _, least):
        same = (first[None, :] <= label[:, None]) & (label[:, None] <= last[None, :])
        return same & (highest >= _array(least)[:, None])

    needed = _read_list(blocks, groups, wanted)
    tiles = needed.join(blocks.select("block", "ids", "labels", "data"), "block").join(groups, "anchor_group")
    columns = ["dims", "anchor_group", "ids", "labels", "data", "anchor_ids", "anchor_labels", "anchor_data"]

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for dims, group, *packed in zip(*batch.columns, strict=True):
            ids, labels, values, anchor_ids, anchor_labels, anchors = map(_array, packed)
            scores = _scores(anchors.reshape(len(anchor_ids), dims.as_py()), values.reshape(len(ids), dims.as_py()))
            allowed = (anchor_labels[:, None] == labels) & (anchor_ids[:, None] != ids)
            row, col = best_columns(scores, allowed, k)
            yield {
                "anchor_group": np.full(len(row), group.as_py()), "anchor_id": anchor_ids[row],
                "positive_id": ids[col], "positive_score": scores[row, col],
            }

    schema = "anchor_group bigint, anchor_id bigint, positive_id bigint, positive_score bigint"
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = map_batches(tiles.select(*columns), rows, schema).withColumn("place", F.row_number().over(best))
    return staged(found.filter(F.col("place") <= k).drop("place"), "positives")


def _negatives(
    blocks: DataFrame, groups: DataFrame, positives: DataFrame, k: int, window: tuple[int, int]
) -> DataFrame:
    lowest_percent, highest_percent = window
    windows = positives.groupBy("anchor_group").agg(
        F.collect_set(F.struct("anchor_id", "positive_score")).alias("windows")
    )
    groups = groups.drop("least").join(windows, "anchor_group")

    def spans(anchor_ids: np.ndarray, windows: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """The anchor row and the positive score of every window."""
        ids, scores = (windows.values.field(i).to_numpy() for i in range(2))
        order = np.argsort(anchor_ids)
        return order[np.searchsorted(anchor_ids, ids, sorter=order)], scores

    def wanted(label, first, last, lowest, highest, anchor_ids, windows):
        row, score = spans(_array(anchor_ids), windows)
        other = (first != last)[None, :] | (first[None, :] != label[:, None])
        return other[row] & (
            (100 * highest[row] >= lowest_percent * score[:, None])
            & (100 * lowest[row] <= highest_percent * score[:, None])
        )

    needed = _read_list(blocks, groups, wanted)
    tiles = needed.join(blocks.select("block", "ids", "labels", "data"), "block").join(groups, "anchor_group")
    columns = ["dims", "windows", "ids", "labels", "data", "anchor_ids", "anchor_labels", "anchor_data"]

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for dims, windows, *packed in zip(*batch.columns, strict=True):
            ids, labels, values, anchor_ids, anchor_labels, anchors = map(_array, packed)
            scores = _scores(anchors.reshape(len(anchor_ids), dims.as_py()), values.reshape(len(ids), dims.as_py()))
            anchor, positive = spans(anchor_ids, windows)
            scores = scores[anchor]
            allowed = (
                (100 * scores >= lowest_percent * positive[:, None])
                & (100 * scores <= highest_percent * positive[:, None])
                & (anchor_labels[anchor][:, None] != labels)
            )
            row, col = best_columns(scores, allowed, k)
            yield {
                "anchor_id": anchor_ids[anchor[row]], "positive_score": positive[row],
                "negative_id": ids[col], "negative_score": scores[row, col],
            }

    schema = "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    best = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    found = map_batches(tiles.select(*columns), rows, schema).withColumn("rank", F.row_number().over(best))
    return found.filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and positive, the best vectors of other labels within a window below the positive's score.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``is_anchor`` selects the anchors. An anchor's positives are its nearest
    vectors of the same label, by inner product of the values times ``SCALE``,
    rounded down. A negative's score lies within ``window``, in percent of the
    positive's. Ties go to the smaller id. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with null or non-finite values,
    take no part. Vectors of different length are never compared. A repeated id
    counts once. An empty table gives an empty result.
    """
    items = staged(_usable(vectors, is_anchor), "labelled-vectors")
    blocks = staged(_packed(items, BLOCK_ROWS), "vector-blocks")
    groups = _anchor_groups(items.filter("is_anchor"), positives)
    near = _positives(blocks, groups, positives)
    found = _negatives(blocks, groups, near, negatives, window)
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
