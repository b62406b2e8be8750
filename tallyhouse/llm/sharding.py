"""Balanced shards from a k-d tree over document metadata.

The corpus is split again and again along its widest metadata dimension, at
the value that divides its bytes in the wanted proportion, until every leaf
holds one shard's bytes. Shards therefore hold similar documents and nearly
equal bytes.

Each dimension is an integer coordinate: the metadata value in the upper bits
and a hash of the document id in the lower ones. Rows with the same value thus
still have an order, and a value that a third of all rows share can be split.
A split value is found by counting bytes in equal bins between the node's
bounds, then again inside the bin that holds the split, for all nodes of a
level at once. Only those bin totals reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import staged, table
from tallyhouse.operators.sequences import range_ranked, with_running_total

ROW_OVERHEAD = 8
BINS = 8192
TIE_BITS = 30
TOLERANCE = 0.0005


def _coordinate(value: Column) -> Column:
    """``value`` (0 up to, not including, 1) in the upper 31 bits, a hash of the id in the lower 30."""
    tie = F.shiftrightunsigned(F.xxhash64("doc_id", "text_crc32"), 64 - TIE_BITS)
    return F.shiftleft((value * F.lit(2.0**31)).cast("bigint"), TIE_BITS) + tie


def _category(name: str) -> Column:
    """A fixed place between 0 and 1 for each distinct text, null among them."""
    return F.crc32(F.coalesce(F.col(name), F.lit("")).cast("binary")) / F.lit(2.0**32)


def _length(name: str) -> Column:
    """Character counts on a logarithmic scale; null counts as none."""
    return F.log2(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)) + 1) / 64


@dataclass
class _Node:
    """A part of the corpus: its condition, and how many shards it is to become."""

    where: Column
    shards: int
    first: int


@dataclass
class _Cut:
    """The search for one node's split: bytes wanted below it, and the bounds it lies in."""

    dimension: str
    low: int
    high: int
    below: float
    tolerance: float


def _split_values(rows: DataFrame, node_id: Column, cuts: dict[int, _Cut]) -> dict[int, int]:
    """The coordinate at which each node's bytes divide as its cut asks for."""
    found: dict[int, int] = {}
    while cuts:
        bins = F.lit(None).cast("struct<node:int,bin:bigint>")
        for i, c in cuts.items():
            width = (c.high - c.low) // BINS + 1
            at = F.col(c.dimension)
            inside = (node_id == i) & at.between(c.low, c.high)
            step = F.floor((at - c.low) / F.lit(width)) if width < 2**20 else F.expr(
                f"({c.dimension} - {c.low}L) div {width}L"
            )
            bins = F.when(inside, F.struct(F.lit(i).alias("node"), step.cast("bigint").alias("bin"))).otherwise(bins)
        totals = (
            rows.select(bins.alias("b"), "size").filter("b is not null")
            .groupBy("b.node", "b.bin").agg(F.sum("size").alias("bytes")).collect()
        )
        for i, c in list(cuts.items()):
            width = (c.high - c.low) // BINS + 1
            for r in sorted((r for r in totals if r["node"] == i), key=lambda r: r["bin"]):
                if r["bytes"] >= c.below:
                    start = c.low + r["bin"] * width
                    if width == 1 or r["bytes"] <= c.tolerance:
                        found[i] = start + width if r["bytes"] - c.below < c.below else start
                        del cuts[i]
                    else:
                        c.low, c.high = start, min(start + width - 1, c.high)
                    break
                c.below -= r["bytes"]
            else:
                found[i] = c.high + 1
                del cuts[i]
    return found


def shard_tree(rows: DataFrame, dimensions: list[str], shards: int) -> Column:
    """The shard of each row as an expression over ``dimensions``, long columns of ``rows``; ``size`` holds bytes."""
    leaf = F.lit(0)
    nodes = [_Node(F.lit(True), shards, 0)]
    spans: dict[str, int] = {}
    total = None
    while nodes := [n for n in nodes if n.shards > 1]:
        node_id = F.lit(None).cast("int")
        for i, n in enumerate(nodes):
            node_id = F.when(n.where, F.lit(i)).otherwise(node_id)
        marked = rows.select(*dimensions, "size", node_id.alias("node")).filter("node is not null")
        extents = marked.groupBy("node").agg(
            F.sum("size").alias("bytes"),
            *[F.min(d).alias(f"low_{d}") for d in dimensions],
            *[F.max(d).alias(f"high_{d}") for d in dimensions],
        )
        cuts = {}
        for r in extents.collect():
            width = {d: r[f"high_{d}"] - r[f"low_{d}"] for d in dimensions}
            spans = spans or {d: max(width[d], 1) for d in dimensions}
            total = total or r["bytes"]
            widest = max(dimensions, key=lambda d: width[d] / spans[d])
            n = nodes[r["node"]]
            cuts[r["node"]] = _Cut(
                widest, r[f"low_{widest}"], r[f"high_{widest}"],
                r["bytes"] * (n.shards // 2) / n.shards, TOLERANCE * total / shards,
            )
        chosen = {i: c.dimension for i, c in cuts.items()}
        children = []
        for i, value in _split_values(marked, F.col("node"), cuts).items():
            n, at = nodes[i], F.col(chosen[i])
            half = n.shards // 2
            upper = _Node(n.where & (at >= value), n.shards - half, n.first + half)
            children += [_Node(n.where & (at < value), half, n.first), upper]
            leaf = F.when(upper.where, F.lit(upper.first)).otherwise(leaf)
        nodes = children
    return leaf


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Give either the number of ``shards`` or the ``target_bytes`` of one. Needs
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; other columns
    are ignored. ``size`` is the text's UTF-8 bytes plus 8; a null text has
    none. ``slot`` numbers a shard's rows from 0 without gaps. Null metadata is
    a value of its own. Repeated rows are placed one by one, and an empty table
    gives an empty result.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(data) + ROW_OVERHEAD).cast("bigint").alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    rows = staged(
        sized.select(
            "doc_id", "size", "text_crc32",
            _coordinate(_length("n_chars")).alias("at_length"),
            _coordinate(_category("lang")).alias("at_lang"),
            _coordinate(_category("source")).alias("at_source"),
        ),
        "shard-coordinates",
    )
    if shards is None:
        total = rows.agg(F.sum("size")).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    shard = shard_tree(rows, ["at_length", "at_lang", "at_source"], shards)
    placed = rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), F.lit(1).alias("one"))
    order = ["doc_id", "text_crc32"]
    numbered = with_running_total(range_ranked(placed, "shard", order), "shard", order, "one", "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).cast("bigint").alias("slot")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; a shard count is not changed by adding shards later."""
    placed = shard_documents(table(spark, data_dir, "documents"), shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
