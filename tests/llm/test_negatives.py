"""Hard negatives against brute force, on vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain_negatives(rows):
    usable = {
        i: ([math.floor(256 * float(np.float32(x))) for x in v], label)
        for i, v, label, _ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    }
    found = []
    for a in (i for i in usable if i % 5 == 0):
        value, label = usable[a]
        scored = sorted(
            (-sum(x * y for x, y in zip(value, v, strict=True)), i, other)
            for i, (v, other) in usable.items() if i != a and len(v) == len(value)
        )
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)]
    return sorted(found)


@pytest.fixture
def small_blocks(monkeypatch):
    for name, rows in (("BLOCK_ROWS", 16), ("ANCHOR_ROWS", 8), ("BOUNDS_ROWS", 4)):
        monkeypatch.setattr(negatives, name, rows)


def test_equals_brute_force(spark, small_blocks):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    points = centres[rng.integers(0, 12, 400)] + rng.normal(size=(400, 8)) * rng.choice([0, 0.2], (400, 1))
    points /= np.linalg.norm(points, axis=1)[:, None]
    rows = [(i, p.tolist(), int(label), "x") for i, (p, label) in enumerate(zip(points, rng.integers(0, 4, 400), strict=True))]
    rows += [(1000 + i, [0.5, i / 20], i % 3, "x") for i in range(40)]
    rows += [(2000, [], 1, "x"), (2005, [], 1, "x"), (2001, [], 2, "x"), (3000, None, 1, "x"), (3005, [1.0] * 8, None, "x")]
    rows += [(None, [1.0] * 8, 1, "x"), (3010, [math.nan] * 8, 1, "x"), (3015, [None, 1.0], 1, "x"), (3020, [math.inf, 1.0], 1, "x")]
    frame = spark.createDataFrame(rows + rows[:50], SCHEMA)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(rows)


def test_no_vectors_and_no_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0], 1, "x")], SCHEMA)
    assert negatives.hard_negatives(frame, F.col("vec_id") == 7).count() == 0
    assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(8) * 64 - 256
    grid = np.array([(x, y, z) for x in side for y in side for z in side])
    way = grid[sorted(range(len(grid)), key=lambda i, at=negatives.hilbert_places(grid): at[i])]
    assert len(set(negatives.hilbert_places(grid))) == len(grid)
    assert (np.abs(np.diff(way, axis=0)).sum(axis=1) == 64).all()


def test_bounds_leave_out_far_blocks():
    anchors = np.array([[10, -5], [-3, 4]])
    boxes = np.array([[[1, 2], [3, 4]], [[-9, -2], [-1, 0]]])
    low, high = negatives.score_bounds(anchors, boxes[:, 0], boxes[:, 1])
    for a, anchor in enumerate(anchors):
        for b, (lo, hi) in enumerate(boxes):
            corners = [anchor @ (x, y) for x in (lo[0], hi[0]) for y in (lo[1], hi[1])]
            assert (low[a, b], high[a, b]) == (min(corners), max(corners))
