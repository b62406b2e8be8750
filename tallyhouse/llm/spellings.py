"""Groups of words that are spelled one letter apart, each with its most common form.

All words stand in two tries, one read forwards and one backwards, whose nodes
are numbered. A word with one letter left out is a pair of numbers: the node of
what stands before the gap and the backward node of what stands after it. Words
that share such a pair differ in that letter alone. A whole word, cut at any
place, is such a pair too and meets the words that have one letter more there.

A node that only one word passes through can't be part of a shared pair, so
few pairs per word remain. A pair is shared by one word per letter at most.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tallyhouse.llm.frames import map_batches, staged, table
from tallyhouse.operators.sequences import range_ranked

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as common as a word its form has to be.
FORM_RATIO = 10
#: Node numbers of one partition start at its own number times this.
NODES = 1 << 40


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in the texts, A to Z in lower case."""

    def rows(batch: pa.RecordBatch) -> dict:
        found: Counter[str] = Counter()
        for text in batch.column(0):
            lowered = (text.as_py() or "").encode("utf-8", "replace").lower().decode("utf-8")
            found.update(w for w in RUN.findall(lowered) if len(w) >= LEAST_LETTERS)
        return {"word": list(found), "n": list(found.values())}

    counted = map_batches(docs.select("text"), rows, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


#: The way to a trie node, as (depth, offset): from that depth on, nodes have the number offset + depth.
Path = list[tuple[int, int]]


def _to_depth(path: Path, depth: int) -> Path:
    return [step for step in path if step[0] <= depth]


def trie_paths(words: list[str], path: Path, offset: int, shared: int) -> Iterator[tuple[Path, int]]:
    """The path of each word, and how many of its letters it has in common with the word before.

    ``words`` are sorted and distinct. The first one has ``shared`` letters in
    common with what came before, whose path is ``path`` (-1 without one).
    """
    for i, word in enumerate(words):
        if i:
            shared = len(commonprefix(words[i - 1 : i + 1]))
        path = [*_to_depth(path, shared), (shared + 1, offset)]
        offset += len(word) + 1
        yield path, shared


def _partition_starts(ranked: DataFrame, column: str) -> dict[int, tuple[Path, int]]:
    """For each partition, the path that its first word shares with the partition before, and its length.

    Two words and one path per partition come to the driver.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        path, offset, part = [], 0, 0
        for batch in batches:
            words = batch.column(1).to_pylist()
            if words and first is None:
                first, part = words[0], batch.column(0)[0].as_py()
                offset = part * NODES
            shared = -1 if last is None else len(commonprefix((last, words[0]))) if words else 0
            for path, _ in trie_paths(words, path, offset, shared):
                pass
            offset += sum(map(len, words)) + len(words)
            last = words[-1] if words else last
        if first is not None:
            depths, offsets = zip(*path, strict=True)
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "first": [first], "last": [last], "depths": [depths], "offsets": [offsets]},
                pa.schema({
                    "part": pa.int32(), "first": pa.string(), "last": pa.string(),
                    "depths": pa.list_(pa.int64()), "offsets": pa.list_(pa.int64()),
                }),
            )

    schema = "part int, first string, last string, depths array<bigint>, offsets array<bigint>"
    starts, path, before = {}, [], None
    for r in sorted(ranked.select("_part", column).mapInArrow(rows, schema).collect()):
        shared = -1 if before is None else len(commonprefix((before, r["first"])))
        path = _to_depth(path, shared)
        starts[r["part"]] = path, shared
        # The last word follows the earlier path as far as it starts like the first word.
        common = min(shared, len(commonprefix((r["first"], r["last"]))))
        own = list(zip(r["depths"], r["offsets"], strict=True))
        ends = [*(depth for depth, _ in own[1:]), math.inf]
        path = _to_depth(path, common) + [
            (max(depth, common + 1), offset)
            for (depth, offset), end in zip(own, ends, strict=True) if end > common + 1
        ]
        before = r["last"]
    return starts


def with_trie_nodes(words: DataFrame, column: str, nodes: str) -> DataFrame:
    """Add ``nodes``, the numbers of the trie nodes that the word in ``column`` passes with others, and ``own``.

    The list starts at the root and ends where no other word goes on. ``own`` is
    the number of the word's last node; such numbers follow the order of the
    words. Words are distinct and not null. They are sorted over range
    partitions, so no part of the trie has to fit into one task.
    """
    ranked = range_ranked(words, column, []).withColumn("_part", F.col("_part.number"))
    starts = _partition_starts(ranked, column)
    kept = [c for c in words.columns if c != "own"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, shared, offset, last = [], -1, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            found = batch.column(column).to_pylist()
            if offset is None:
                part = batch.column("_part")[0].as_py()
                (path, shared), offset = starts[part], part * NODES
            else:
                shared = len(commonprefix((last, found[0])))
            passed, own, commons = [], [], []
            for word, (path, common) in zip(found, trie_paths(found, path, offset, shared), strict=True):
                passed.append(path)
                commons.append(common)
                own.append(offset + len(word))
                offset += len(word) + 1
            last = found[-1]
            lists = []
            # What follows the batch is unknown, so all nodes of its last word count as shared.
            for way, common, following in zip(passed, commons, [*commons[1:], len(last)], strict=True):
                depth = max(common, following, 0)
                ends = [*(d for d, _ in way[1:]), depth + 1]
                lists.append([n + d for (d, n), end in zip(way, ends, strict=True) for d in range(d, min(end, depth + 1))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(own, pa.int64()), pa.array(lists, pa.list_(pa.int64()))],
                [*kept, "own", nodes],
            )

    fields = words.select(*kept).schema.add("own", LongType()).add(nodes, ArrayType(LongType()))
    return ranked.mapInArrow(rows, fields)


def _gap_pairs(words: DataFrame) -> DataFrame:
    """``before`` and ``after``, node numbers around a gap, for each word with a letter left out or none.

    ``whole`` marks words without a missing letter. ``counts`` is false where
    leaving out the letter before gives the same word, so that two words count once.
    """
    long = F.size("letters")

    def places(missing: int):
        first = F.greatest(F.lit(0), long - missing - F.size("backward") + 1)
        last = F.least(long - missing, F.size("forward") - 1)
        at = F.when(first <= last, F.sequence(first, last))
        return F.transform(at, lambda i: F.struct(
            F.get("forward", i).alias("before"),
            F.get("backward", long - missing - i).alias("after"),
            F.lit(missing == 0).alias("whole"),
            F.coalesce(F.get("letters", i) != F.get("letters", i - 1), F.lit(True)).alias("counts"),
        ))

    split = words.withColumn("letters", F.split("word", ""))
    parts = [split.select("number", "n", F.explode(places(missing)).alias("gap")) for missing in (0, 1)]
    return parts[0].union(parts[1]).select("gap.*", "number", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each word that has near ones: ``number``, ``n_near``, and ``near``, the most common of them.

    Only the two most common words of a pair are ever a word's best, so no two
    words are joined with each other.
    """
    member = F.struct("n", (-F.col("number")).alias("order"), "whole", "counts")
    met = _gap_pairs(words).groupBy("before", "after").agg(F.collect_list(member).alias("members"))
    met = met.filter(F.size("members") > 1).withColumn("members", F.sort_array("members", asc=False)).select(
        F.explode("members").alias("word"),
        F.get("members", F.lit(0)).alias("first"),
        F.get("members", F.lit(1)).alias("second"),
        F.size(F.filter("members", lambda m: ~m["whole"])).alias("gapped"),
        F.size(F.filter("members", lambda m: ~m["whole"] & m["counts"])).alias("shorter"),
        F.exists("members", lambda m: m["whole"]).alias("has_whole"),
    )
    best = F.when(F.col("first.order") == F.col("word.order"), F.col("second")).otherwise(F.col("first"))
    count = F.when(F.col("word.whole"), F.col("shorter")).otherwise(
        F.col("gapped") - 1 + (F.col("has_whole") & F.col("word.counts")).cast("int")
    )
    return met.groupBy((-F.col("word.order")).alias("number")).agg(
        F.sum(count).alias("n_near"), F.max(F.struct(best["n"].alias("n"), best["order"].alias("order"))).alias("near")
    )


def spelling_forms(counts: DataFrame) -> DataFrame:
    """Every word with ``n``, ``n_near``, its ``form``, ``form_n`` and its ``root``.

    Needs ``word``, distinct, and ``n``. Near words differ by one inserted,
    deleted or replaced letter. A word's form is its most common near word, the
    first in code-point order among equals, if that is ``FORM_RATIO`` times as
    common. The root is where following the forms ends: the word itself without one.
    """
    forward = with_trie_nodes(counts.select("word", "n").filter("word is not null"), "word", "forward")
    forward = forward.withColumnRenamed("own", "number").withColumn("turned", F.reverse("word"))
    words = staged(with_trie_nodes(forward, "turned", "backward").drop("turned", "own"), "trie-nodes")
    found = words.select("number", "word", "n").join(near_words(words), "number", "left").select(
        "number", "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("near.n") >= FORM_RATIO * F.col("n"), F.struct(-F.col("near.order"), "near.n")).alias("form"),
    )
    found = staged(found.select("number", "word", "n", "n_near", "form.col1", F.col("form.n").alias("form_n"))
                   .withColumnRenamed("col1", "form"), "spelling-forms")
    ways = found.filter("form is not null").select("number", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    # Each form is ten times as common as the word before, which bounds the steps to a root.
    steps = int(math.log(most, FORM_RATIO)) + 1
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        onward = ways.select(F.col("number").alias("root"), F.col("root").alias("next"))
        ways = staged(ways.join(onward, "root", "left").select(
            "number", F.coalesce("next", "root").alias("root")
        ), "spelling-roots")
    names = words.select("number", "word")
    for column in ("form", "root"):
        named = names.select(F.col("number").alias(column), F.col("word").alias(f"{column}_word"))
        if column == "root":
            found = found.join(ways, "number", "left")
        found = found.join(named, column, "left")
    return found.select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts with their common forms, as ``spelling_forms`` gives them.

    Needs ``text``; other columns are ignored. A word is a run of letters, A to
    Z in lower case, of at least ``LEAST_LETTERS`` letters that occurs at least
    ``LEAST_COUNT`` times. Null and empty texts have none, repeated rows count
    each time, and an empty table gives an empty result.
    """
    return spelling_forms(staged(word_counts(docs), "word-counts"))


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants in the ``documents`` of ``data_dir``."""
    return spelling_variants(table(spark, data_dir, "documents"))
