"""Exact nearest vectors by inner product, as tiled matrix products.

Vectors are packed into blocks. Every block of queries meets every block of
the table in one task, which multiplies the two matrices and keeps each
query's best entries. The short lists are merged in two steps, first within
groups of blocks and then per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import map_batches, staged, table

SCALE = 256
QUERY_BLOCK = 1024
TABLE_BLOCK = 8192
MERGE_GROUP = 64
EXACT_FLOAT = 2.0**53


def _blocks(vectors: DataFrame, rows_per_block: int, prefix: str) -> DataFrame:
    """``vectors`` packed into rows of about ``rows_per_block``, apart by dimension: ids and values as bytes."""
    n = max(1, -(-vectors.count() // rows_per_block))
    keyed = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        values = np.array(group["value"].tolist(), np.int64).reshape(len(group), -1)
        return pd.DataFrame({
            f"{prefix}_block": [group["block"].iloc[0]],
            "dims": [group["dims"].iloc[0]],
            f"{prefix}_ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
            f"{prefix}_values": [values.tobytes()],
        })

    schema = f"{prefix}_block int, dims int, {prefix}_ids binary, {prefix}_values binary"
    return keyed.groupBy("block", "dims").applyInPandas(pack, schema)


def best_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of one tile per query: query ids, vector ids and scores.

    ``ids`` must be sorted. Rows of one id count as one item with its best
    score. A query's own id is left out.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(values).max(initial=0))
    exact = largest * max(queries.shape[1], 1) < EXACT_FLOAT
    scores = queries.astype(float) @ values.astype(float).T if exact else queries @ values.T
    ids, first = np.unique(ids, return_index=True)
    if len(first) < scores.shape[1]:
        scores = np.maximum.reduceat(scores, first, axis=1)
    lowest = -np.inf if exact else np.iinfo(np.int64).min
    own = np.searchsorted(ids, query_ids)
    has = own < len(ids)
    has[has] = ids[own[has]] == query_ids[has]
    allowed = np.ones(scores.shape, bool)
    allowed[np.flatnonzero(has), own[has]] = False
    scores[~allowed] = lowest
    if scores.shape[1] > k:
        edge = np.partition(scores, -k, axis=1)[:, -k]
        allowed &= scores >= edge[:, None]
    row, col = np.nonzero(allowed)
    found = scores[row, col]
    order = np.lexsort((col, -found, row))
    row, col, found = row[order], col[order], found[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    keep = rank < k
    return query_ids[row[keep]], ids[col[keep]], found[keep].astype(np.int64)


def quantised(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``value`` (each component times 256, rounded down) and ``dims``.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.filter(F.col("vec_id").isNotNull() & usable).select(
        "vec_id", value.alias("value"), F.size("embedding").alias("dims")
    )


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best other vectors for each vector that ``is_query`` selects.

    Needs ``vec_id`` and ``embedding``; other columns are ignored. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of
    the quantised vectors; ties go to the smaller ``vec_id``. Vectors of
    different length are never compared. Repeated ids count as one item.
    """
    items = staged(quantised(vectors), "quantised-vectors")
    queries = staged(_blocks(items.filter(is_query), QUERY_BLOCK, "query"), "query-blocks")
    tiles = _blocks(items, TABLE_BLOCK, "table")
    per_dims = queries.groupBy("dims").agg(F.collect_set("query_block").alias("query_blocks"))
    met = tiles.join(per_dims, "dims").withColumn("query_block", F.explode("query_blocks"))
    paired = met.drop("query_blocks").join(queries, ["dims", "query_block"])
    columns = ["table_block", "dims", "query_ids", "query_values", "table_ids", "table_values"]

    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for block, dims, *packed in zip(*batch.columns, strict=True):
            query_ids, query, ids, values = (np.frombuffer(p.as_py(), np.int64) for p in packed)
            shape = (-1, dims.as_py()) if dims.as_py() else (0, 0)
            query = query.reshape(shape) if query.size else np.zeros((len(query_ids), 0), np.int64)
            values = values.reshape(shape) if values.size else np.zeros((len(ids), 0), np.int64)
            query_id, vec_id, score = best_in_tile(query_ids, query, ids, values, k)
            group = np.full(len(score), block.as_py() // MERGE_GROUP)
            yield {"query_id": query_id, "part": group, "vec_id": vec_id, "score": score}

    found = map_batches(paired.select(*columns), rows, "query_id bigint, part int, vec_id bigint, score bigint")
    order = [F.desc("score"), F.asc("vec_id")]
    merged = found.distinct()
    for group in (["query_id", "part"], ["query_id"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        merged = merged.withColumn("rank", place).filter(F.col("rank") <= k)
    return merged.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
