"""The item sets that most baskets share, by pattern growth.

Items are numbered in their own order, and a basket is the path of its items
through a prefix tree. A set is found under its last item: what stands before
that item in the baskets that hold it is the ground on which the set grows, one
item at a time, as long as enough baskets remain. Last items are dealt out in
groups, and each group gets only the parts of baskets that its items need, so
the tree is never in one place and no pairs are listed.

How many baskets are enough is not known at first. The search starts high and
goes lower until it finds as many sets as asked for. No other set can then have
more baskets, since a set never has more than any smaller set within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.surrogate import assign_surrogate_keys
from tallyhouse.session import checkpoint_root

GROUPS = 256
#: By how much the search goes lower each time.
STEP = 3


class Best:
    """The ``n`` sets with the most baskets so far; ``least`` is what another set needs to get in."""

    def __init__(self, n: int, least: int):
        self.n, self.least, self.found = n, least, []

    def add(self, items: list[tuple[int, ...]], baskets: list[int]) -> None:
        self.found += [(-b, i) for b, i in zip(baskets, items, strict=True)]
        if len(self.found) > 8 * self.n:
            self.cut()

    def cut(self) -> list[tuple[int, tuple[int, ...]]]:
        self.found = sorted(self.found)[: self.n]
        if len(self.found) == self.n:
            self.least = max(self.least, -self.found[-1][0])
        return self.found


def grow(items: np.ndarray, starts: np.ndarray, ends: np.ndarray, later: tuple[int, ...], size: int, best: Best) -> None:
    """Add to ``best`` the sets of ``later`` with ``size`` more items out of ``items[start:end]`` of each basket."""
    lengths = ends - starts
    at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    order = np.argsort(items[at], kind="stable")
    at, own = at[order], np.repeat(starts, lengths)[order]
    item, first, count = np.unique(items[at], return_index=True, return_counts=True)
    often = np.flatnonzero(count >= best.least)
    if size == 1:
        best.add([(i, *later) for i in item[often].tolist()], count[often].tolist())
        return
    for k in often:
        if count[k] >= best.least:
            span = slice(first[k], first[k] + count[k])
            grow(items, own[span], at[span], (int(item[k]), *later), size - 1, best)


def numbered_baskets(rows: DataFrame, basket: list[str], item: str) -> tuple[DataFrame, DataFrame]:
    """(``items`` of each basket as sorted numbers, the numbered items with their count of ``baskets``)."""
    checkpoint_root(rows.sparkSession)
    distinct = rows.select(*basket, item).distinct().checkpoint(eager=True)
    names = distinct.groupBy(item).agg(F.count(F.lit(1)).alias("baskets"))
    names = assign_surrogate_keys(names, "number", [item]).checkpoint(eager=True)
    baskets = distinct.join(names, item).groupBy(*basket).agg(F.sort_array(F.collect_list("number")).alias("items"))
    return baskets.select("items").checkpoint(eager=True), names


def _sets_with(baskets: DataFrame, names: DataFrame, size: int, n: int, least: int) -> DataFrame:
    """The best ``n`` sets under each group of last items that have ``least`` baskets or more."""
    often = names.filter(F.col("baskets") >= least).select("number")
    kept = baskets.withColumn("basket", F.monotonically_increasing_id()).select("basket", F.explode("items").alias("number"))
    kept = kept.join(often, "number").groupBy("basket").agg(F.sort_array(F.collect_list("number")).alias("items"))

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for items in batch["items"]:
                # The last item of each group in this basket, with all that comes before it.
                last = {int(i) % GROUPS: at for at, i in enumerate(items) if at >= size - 1}
                found += [(group, items[: at + 1]) for group, at in last.items()]
            yield pd.DataFrame(found, columns=["group", "items"])

    def best_of_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["items"].map(len).to_numpy()
        items, ends = np.concatenate(rows["items"].to_numpy()), np.cumsum(lengths)
        starts, best = np.repeat(ends - lengths, lengths), Best(n, least)
        for last in np.unique(items[items % GROUPS == key[0]]):
            at = np.flatnonzero(items == last)
            if len(at) >= best.least:
                grow(items, starts[at], at, (int(last),), size - 1, best)
        found = best.cut()
        return pd.DataFrame({
            "numbers": pd.Series([list(i) for _, i in found], dtype=object),
            "baskets": pd.Series([-b for b, _ in found], dtype="int64"),
        })

    dealt = kept.select("items").mapInPandas(parts, "group int, items array<bigint>")
    return dealt.groupBy("group").applyInPandas(best_of_group, "numbers array<bigint>, baskets bigint")


def top_itemsets(baskets: DataFrame, names: DataFrame, size: int, n: int, start: int) -> list[tuple[list[int], int]]:
    """The ``n`` sets of ``size`` items with the most baskets, ties by their numbers; fewer if there are no more.

    ``start`` is a first guess at how many baskets the last of them has. The
    result of at most ``n`` rows comes to the driver.
    """
    least = max(start, 1)
    while True:
        found = _sets_with(baskets, names, size, n, least).orderBy(F.desc("baskets"), "numbers").limit(n).collect()
        if len(found) == n or least == 1:
            return [(r["numbers"], r["baskets"]) for r in found]
        least = max(least // STEP, 1)
