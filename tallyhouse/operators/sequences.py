"""Previous-row lookups within a key, without one task per key.

``lag()`` over ``Window.partitionBy(key)`` puts every row of a key in one
task, so a key holding a large share of the rows stalls the stage. Here the
rows are range-partitioned and sorted on ``(key, order...)`` once and
checkpointed (fixing the partition boundaries if executors are lost); a hot
key then spans several partitions, each holding a contiguous run of its
rows. ``lag()`` runs inside each (partition, key) run, and the first row of
a run takes the last row of the key's nearest earlier run, looked up in a
table with one row per (partition, key), bounded by keys + partitions.

A run is named by one column, ``_part``. Windows, totals and lookups all meet
on it, so the rows are shuffled once for any number of them.

The order columns must order each key's rows totally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def range_ranked(rows: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """``rows`` range-partitioned on ``(key, order...)``, with the (partition, key) run of each row in ``_part``."""
    checkpoint_root(rows.sparkSession)
    order = [F.col(key).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_cols]]
    return (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.struct(F.spark_partition_id().alias("number"), F.col(key).alias("key")))
        .checkpoint(eager=True)
    )


def with_previous(
    ranked: DataFrame, key: str, order_cols: Sequence[str], cols: Sequence[str], out: str = "_prev"
) -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the same key, null for the first.

    ``ranked`` comes from ``range_ranked`` (filtering it first is fine: the
    previous row is then the previous row that survived the filter).
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    values = F.struct(*[F.col(c) for c in cols])
    run = Window.partitionBy("_part").orderBy(*order)
    local = ranked.withColumn("_local_prev", F.lag(values).over(run))
    tails = ranked.groupBy("_part").agg(
        F.max_by(values, F.struct(*[F.col(c) for c in order_cols])).alias("_tail")
    )
    earlier = Window.partitionBy("_part.key").orderBy("_part.number").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        F.col("_part").alias("_carry_part"),
        F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"),
    )
    joined = local.join(carried, F.col("_part") == F.col("_carry_part"))
    return joined.withColumn(out, F.coalesce("_local_prev", "_carry")).drop("_local_prev", "_carry_part", "_carry")


def with_running_total(
    ranked: DataFrame, key: str, order_cols: Sequence[str], col: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``col`` over the key's rows up to and including this one."""
    return with_running_totals(ranked, key, order_cols, {col: out})


def with_running_totals(
    ranked: DataFrame, key: str, order_cols: Sequence[str], sums: dict[str, str]
) -> DataFrame:
    """Add, for each ``col: out`` in ``sums``, the running sum of ``col`` within the key.

    Sums run inside each (partition, key) run of ``range_ranked`` output; each
    run adds the totals of the key's earlier runs, from a table with one row
    per (partition, key). All sums share one offset table and one join.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    run = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranked
    for i, col in enumerate(sums):
        local = local.withColumn(f"_local_sum{i}", F.sum(col).over(run))
    totals = ranked.groupBy("_part").agg(
        *[F.sum(col).alias(f"_run_total{i}") for i, col in enumerate(sums)]
    )
    earlier = Window.partitionBy("_part.key").orderBy("_part.number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_off_part"),
        *[
            F.coalesce(F.sum(f"_run_total{i}").over(earlier), F.lit(0)).alias(f"_off{i}")
            for i in range(len(sums))
        ],
    )
    joined = local.join(offsets, F.col("_part") == F.col("_off_part"))
    for i, out in enumerate(sums.values()):
        joined = joined.withColumn(out, F.col(f"_off{i}") + F.col(f"_local_sum{i}"))
    return joined.drop(
        "_off_part",
        *[f"_local_sum{i}" for i in range(len(sums))],
        *[f"_off{i}" for i in range(len(sums))],
    )
