"""Dense surrogate keys in first-seen order, without a global window.

A ``row_number()`` over the whole table would pull every new member into one
task. Instead the members are range-partitioned on their order columns,
sorted within each partition and numbered locally; one row per partition
(a table bounded by the partition count, so safe to broadcast) gives each
partition its offset. The ranked members are checkpointed first, so the
numbering is computed from one fixed materialisation even if executors are
lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import checkpoint_root


def assign_surrogate_keys(
    members: DataFrame, id_col: str, order_cols: Sequence[str], start: int = 0
) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order_cols``.

    ``order_cols`` must order the members totally (ties get arbitrary but
    distinct ids).
    """
    checkpoint_root(members.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranked = (
        members.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranked.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = ranked.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col,
        (F.lit(start) + F.col("_offset") + (F.col("_pos") - F.col("_base")) + 1).cast("bigint"),
    ).drop("_part", "_pos", "_base", "_offset")


def stored_max(stored: DataFrame, id_col: str) -> int:
    """Largest stored id (0 for an empty table); a single scalar to the driver."""
    value = stored.agg(F.max(id_col)).first()[0]
    return int(value or 0)
