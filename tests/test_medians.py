"""Positional medians equal a brute-force median, including a key spread over partitions."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from tallyhouse.operators.medians import group_medians


def _brute(rows):
    by_key: dict = {}
    for k, v in rows:
        if v is not None:
            by_key.setdefault(k, []).append(v)
    return {k: (len(vs), statistics.median(vs)) for k, vs in by_key.items()}


def test_medians_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    # one hot key with most rows, many repeated values and an even count
    rows += [("hot", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [("hot", None)] * 5
    # small keys: one value, two values, odd count, all ties, only nulls
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0)]
    rows += [("odd", 9.0), ("odd", -1.0), ("odd", 3.5)]
    rows += [("ties", 2.5)] * 4
    rows += [("empty", None)]
    rows += [(None, 6.0), (None, 8.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    got = {r["k"]: (r["n"], r["median"]) for r in group_medians(df, "k", "v").collect()}
    assert got == _brute(rows)


def test_medians_match_builtin_median(spark):
    rnd = random.Random(11)
    rows = [(f"k{rnd.randint(0, 9)}", rnd.randint(-50, 50) / 4) for _ in range(2000)]
    df = spark.createDataFrame(rows, "k string, v double")
    ours = {r["k"]: r["median"] for r in group_medians(df, "k", "v").collect()}
    builtin = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    assert ours == builtin
