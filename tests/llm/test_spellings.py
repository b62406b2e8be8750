"""Spelling variants against brute force, on words made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import spellings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Keep small tables spread over partitions, as large ones are."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(counts):
    found = {}
    for word, n in counts.items():
        around = sorted((-m, w) for w, m in counts.items() if near(word, w))
        form = around[0][1] if around and -around[0][0] >= 10 * n else None
        found[word] = [form, None, n, len(around), counts.get(form)]
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        found[word][1] = root
    return {w: tuple(f) for w, f in found.items()}


@pytest.mark.parametrize("letters", ["ab", "aeiouß", "abcdefghijklmnopqrstuvwxyzÀÿ"])
def test_forms_equal_brute_force(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choices(letters, k=rng.choice([1, 2, 6, 7, 8]))) for _ in range(150)}
    for word in sorted(words):
        i = rng.randrange(len(word))
        words |= {word[:i] + word[i + 1 :], word[:i] + rng.choice(letters) + word[i:], word + "a" * 40}
    counts = {w: int(10 ** rng.uniform(0, 5)) for w in sorted(words - {""})}
    frame = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(7)
    found = spellings.spelling_forms(frame).collect()
    assert len(found) == len(counts)
    assert {r["word"]: tuple(r)[1:] for r in found} == plain_forms(counts)


def test_nodes_have_one_number_across_partitions(spark):
    rng = random.Random(1)
    words = sorted({"".join(rng.choices("ab", k=rng.randrange(1, 9))) for _ in range(300)})
    frame = spark.createDataFrame([(w,) for w in words], "word string")
    numbered = spellings.with_trie_nodes(frame, "word", "nodes").withColumn("part", F.spark_partition_id()).collect()
    assert len({r["part"] for r in numbered}) > 1
    nodes = {}
    for r in numbered:
        for depth, node in enumerate(r["nodes"]):
            assert nodes.setdefault(r["word"][:depth], node) == node
    assert len(set(nodes.values())) == len(nodes)
    assert [r["word"] for r in sorted(numbered, key=lambda r: r["own"])] == words


def test_words_of_odd_texts(spark):
    texts = [None, "", "Example example EXAMPLE exampel", "exampel, É1 Ééééééé Ééééééé éÉééééé", "short short", "x" * 99_999] * 5
    docs = spark.createDataFrame([(t, "w") for t in texts], "text string, word string")
    found = {r["word"]: r for r in spellings.spelling_variants(docs).collect()}
    assert {w: r["n"] for w, r in found.items() if len(w) < 99} == {
        "example": 15, "exampel": 10, "Ééééééé": 10, "éÉééééé": 5
    }
    assert spellings.spelling_variants(docs.limit(0)).count() == 0
