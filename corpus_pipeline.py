"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents
again; the last returns the packed pieces. Stages are written to the shared
checkpoint folder, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontaminate import without_benchmark
from tallyhouse.llm.frames import staged, table
from tallyhouse.llm.neardup import without_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.private import redact
from tallyhouse.llm.quality import without_poor_documents


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return without_poor_documents(docs, table(spark, data_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark items."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def hide_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts, and count their characters anew."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all pieces, with their places in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark", keep_unseen),
    ("personal-data", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
