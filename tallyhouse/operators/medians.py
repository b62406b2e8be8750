"""Exact per-group medians without gathering a group into one task.

The built-in ``median`` aggregate keeps every distinct value of a group in
one buffer, and its final merge runs in one task per group: a vendor holding
a third of all rows would land whole on one executor. Here the median is
found by position instead:

1. Repeated values collapse first (a partial aggregate on ``(key, value)``).
2. The ``(key, value, count)`` rows are range-partitioned and sorted on
   ``(key, value)``, so a hot key spreads over many partitions, each holding
   a contiguous run of its values. The result is checkpointed so the
   partition boundaries stay fixed if executors are lost and tasks re-run.
3. Running counts are taken inside each (partition, key) run, and a table
   of one row per (partition, key) gives each run its offset in the key's
   order. That table has at most keys + partitions rows. A null key is a
   group of its own, as in ``groupBy``.
4. Only the rows covering the middle position(s) survive, at most two per
   key, and they are combined as Spark's ``median`` does:
   ``0.5 * lower + 0.5 * upper`` for an even count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def group_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, n, median)`` over the non-null ``value`` of each ``key``.

    ``n`` counts the non-null values; ``median`` is a double, equal to the
    mean of the two middle values when ``n`` is even.
    """
    checkpoint_root(rows.sparkSession)
    counts = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = [F.col(key).asc_nulls_first(), F.col(value).asc()]
    ranked = (
        counts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    runs = ranked.groupBy("_part", key).agg(F.sum("_c").alias("_rc"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("_part").alias("_rpart"),
        F.col(key).alias("_rkey"),
        F.coalesce(F.sum("_rc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_rc").over(Window.partitionBy(key)).alias("_n"),
    )
    within = (
        Window.partitionBy("_part", key)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = (
        ranked.withColumn("_cum", F.sum("_c").over(within))
        .join(runs, (F.col("_part") == F.col("_rpart")) & F.col(key).eqNullSafe(F.col("_rkey")))
        .withColumn("_end", F.col("_off") + F.col("_cum"))
        .withColumn("_start", F.col("_end") - F.col("_c"))
    )
    lower = F.floor((F.col("_n") - 1) / 2)
    upper = F.floor(F.col("_n") / 2)

    def covers(pos):
        return (F.col("_start") <= pos) & (pos < F.col("_end"))

    middle = placed.filter(covers(lower) | covers(upper)).groupBy(key).agg(
        F.first("_n").alias("n"),
        F.max(F.when(covers(lower), F.col(value))).cast("double").alias("_lo"),
        F.max(F.when(covers(upper), F.col(value))).cast("double").alias("_hi"),
    )
    return middle.select(
        key,
        "n",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.lit(0.5) * F.col("_lo") + F.lit(0.5) * F.col("_hi"))
        .alias("median"),
    )
