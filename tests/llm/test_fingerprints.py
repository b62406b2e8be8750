"""Fingerprints and their groups, against brute force on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import fingerprints as fp


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    parts = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id each one reaches over links of three or fewer differing bits."""
    least = dict.fromkeys(prints)
    for start in sorted(prints):
        edge = [start] if least[start] is None else []
        while edge:
            i = edge.pop()
            if least[i] is None:
                least[i] = start
                edge += [j for j in prints if least[j] is None and (prints[i] ^ prints[j]).bit_count() <= 3]
    return least


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \n", "One", "one TWO", "Ä ä é x b c", "a b c\x1cd e f", "a b c a b c a b c", "w " * 70_000]
    assert [fp.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (5, ""), (7, "one"), (9, "one")]
    for i in range(10, 310):
        text = rng.choices(words, k=rng.choice([3, 40, 400]))
        for copy in range(rng.choice([1, 1, 2, 4])):
            changed = [rng.choice(words) if rng.random() < 0.01 else w for w in text]
            rows.append((i * 10 + copy, " ".join(changed)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = {r["doc_id"]: r for r in fp.fingerprint_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    expected = plain_groups(prints)
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(expected)


def test_every_plan_lists_close_fingerprints_together():
    rng = np.random.default_rng(8)
    skewed = rng.random((400, 64)) < np.r_[np.full(30, 0.02), np.full(34, 0.5)]
    skewed[:, 40:50] = skewed[:, 40:41]
    together = np.append((skewed.T.astype(float) @ skewed).ravel(), len(skewed))
    plans = [fp.plan_parts(together * size) for size in (1, 1e3, 1e4, 1e5)]
    assert any(len({t for _, t in plan}) > 1 for plan in plans)
    for plan in plans:
        for _ in range(50):
            a = int(rng.integers(0, 2**63))
            b = a
            for bit in rng.choice(64, rng.integers(1, 4), replace=False):
                b ^= 1 << int(bit)
            met = set()
            for part, (bits, threshold) in enumerate(plan):
                lists = [set(), set()]
                for rows, values in fp.listed_values(np.array([a, b], np.uint64), bits, threshold):
                    for row, value in zip(rows, values, strict=True):
                        lists[row].add((part, int(value)))
                met |= lists[0] & lists[1]
            assert met


def test_long_lists_are_dealt_out_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(fp, "BLOCK", 16)
    rng = np.random.default_rng(2)
    prints = np.unique(rng.integers(0, 2**12, 300) << 20)
    classes = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints)], "fingerprint long, first_id long")
    lists = fp.candidate_lists(classes, [(list(range(b, b + 16)), 0) for b in range(0, 64, 16)])
    assert lists.agg(F.max(F.size("members"))).first()[0] < 80
    links = {tuple(r) for r in fp.compare_lists(lists).collect()}
    groups = plain_groups({i: int(p) for i, p in enumerate(prints)})
    assert {groups[i] == groups[j] for i, j in links} == {True}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fp.fingerprint_groups(none).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    assert [r["component_id"] for r in fp.fingerprint_groups(unnamed).collect()] == [4, 4, 4]
