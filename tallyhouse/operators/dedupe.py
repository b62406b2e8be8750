"""Keep-first deduplication in an explicit order.

``dropDuplicates`` keeps an arbitrary row; here "first" follows given order
columns. The row is chosen with ``min(struct(order..., payload...))`` per key,
which Spark runs as a partial aggregate on each map task before the shuffle,
so a key holding a large share of rows (null ids, a hot product) is reduced
to one row per task rather than streamed into a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], where: Column | None = None
) -> DataFrame:
    """First row per key (nulls in a key form one group), columns unchanged.

    ``where`` restricts the candidates: the first row *satisfying* it is kept
    and keys without such a row disappear. The condition is evaluated inside
    the aggregate (``min`` skips nulls) rather than as a filter, so Catalyst
    cannot push an expensive parsing expression below the projection that
    already computed it and evaluate it twice.
    """
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    if where is not None:
        packed = F.when(where, packed)
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    if where is not None:
        first = first.filter(F.col("_first").isNotNull())
    return first.select(*keys, *[F.col("_first." + c).alias(c) for c in order + payload]).select(
        *df.columns
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Last row per key in the given order; same plan shape as keep_first."""
    keys = list(keys)
    order = list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    last = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return last.select(*keys, *[F.col("_last." + c).alias(c) for c in order + payload]).select(
        *df.columns
    )
