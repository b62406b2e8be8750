"""One-to-one pairs of each closing row with the nearest free opening row before it, per key.

Taking the closest pairs first, with no row used twice, gives the same pairs as
matching brackets: the closest pair has nothing free between its two rows, so
it can be taken out and the rest matched alike. Brackets are matched without
rounds. A running count rises by one at each opening row and falls by one at
each closing row. At any one level, rises and falls alternate, and a fall
belongs to the rise just before it. Both steps run over range partitions, so a
key that holds a large share of the rows spans several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import range_ranked, with_previous, with_running_total


def pair_with_nearest(
    rows: DataFrame, key: str, order_cols: Sequence[str], opens: Column, take: Sequence[str], out: str = "opening"
) -> DataFrame:
    """The rows that don't satisfy ``opens``, with ``out``: ``take`` of the opening row paired with each, or null.

    ``order_cols`` order the rows of a key totally. Of opening rows at one
    distance the last in that order is taken, and the first closing row takes it.
    """
    order = list(order_cols)
    steps = rows.withColumn("_opens", opens).withColumn("_step", F.when(F.col("_opens"), 1).otherwise(-1))
    counted = with_running_total(range_ranked(steps, key, order), key, order, "_step", "_total")
    level = F.when(F.col("_opens"), F.col("_total")).otherwise(F.col("_total") + 1)
    levels = counted.withColumn("_level", F.struct(F.col(key), level)).drop("_part", "_step", "_total")
    paired = with_previous(range_ranked(levels, "_level", order), "_level", order, take, out)
    return paired.filter("not _opens").drop("_opens", "_level", "_part")


def falling(text: str) -> Column:
    """A text that sorts in the opposite order of ``text``."""
    return F.concat(F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
