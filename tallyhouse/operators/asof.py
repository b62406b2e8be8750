"""As-of join: each row with the latest earlier row of another table, per key.

Both tables are merged into one sequence per key, range-partitioned and sorted,
so a key holding a large share of the rows spans several tasks. Within a
partition the last row of the right table is carried forward; where a key
continues in the next partition, it takes over what the partitions before it
ended with, from a table with one row per (partition, key). No pair of rows is
ever joined, however many left rows share a match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import range_ranked


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order_cols: Sequence[str],
    take: Sequence[str],
    out: str = "match",
    allow_equal: bool = False,
) -> DataFrame:
    """``left`` with ``out``: ``take`` of the last row of ``right`` before it in ``order_cols``, null without one.

    Both tables have ``key`` and ``order_cols``. A row of ``right`` at the same
    place counts as before only if ``allow_equal``. Null keys match nothing; null
    order values come first. Right rows of one key and place are taken in any order.
    """
    order = [f"_o{i}" for i in range(len(order_cols))]
    placed = [F.col(c).alias(o) for c, o in zip(order_cols, order, strict=True)]
    value, row = F.struct(*take), F.struct(*left.columns)
    lefts = left.select(F.col(key).alias("_key"), *placed, F.lit(int(allow_equal)).alias("_side"), row.alias("_left"))
    rights = right.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), *placed, F.lit(int(not allow_equal)).alias("_side"), value.alias("_right")
    )
    order.append("_side")
    ranked = range_ranked(lefts.unionByName(rights, allowMissingColumns=True), "_key", order)
    run = Window.partitionBy("_part", "_key").orderBy(*[F.col(o).asc_nulls_first() for o in order])
    so_far = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranked.withColumn("_local", F.last("_right", ignorenulls=True).over(so_far)).filter("_left is not null")
    place = F.when(F.col("_right").isNotNull(), F.struct(*order))
    tails = ranked.groupBy("_part", "_key").agg(F.max_by("_right", place).alias("_tail"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        F.col("_part").alias("_carry_part"), F.col("_key").alias("_carry_key"),
        F.last("_tail", ignorenulls=True).over(earlier).alias("_carry"),
    ).filter("_carry is not null")
    found = local.join(
        carried, (F.col("_part") == F.col("_carry_part")) & (F.col("_key") == F.col("_carry_key")), "left"
    )
    return found.select("_left.*", F.coalesce("_local", "_carry").alias(out))
