"""Item sets against plain counting, and customer reach within its error, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.operators import itemsets
from tallyhouse.plans import reach


@pytest.mark.parametrize(("n", "start"), [(5, 100), (40, 9), (10_000, 3)])
def test_top_itemsets_equal_plain_counts(spark, monkeypatch, n, start):
    monkeypatch.setattr(itemsets, "GROUPS", 4)
    rng = random.Random(n)
    baskets = [{f"p{int(rng.expovariate(0.2))}" for _ in range(rng.randrange(1, 9))} | {"hot"} for _ in range(120)]
    rows = [(i, item) for i, basket in enumerate(baskets) for item in basket] * 2
    numbered, names = itemsets.numbered_baskets(spark.createDataFrame(rows, "b int, item string"), ["b"], "item")
    name = {r["number"]: r["item"] for r in names.collect()}
    for size in (2, 3):
        counts = Counter(c for basket in baskets for c in combinations(sorted(basket), size))
        expected = sorted(((-m, c) for c, m in counts.items()))[:n]
        found = itemsets.top_itemsets(numbered, names, size, n, start)
        assert [(-m, tuple(name[i] for i in numbers)) for numbers, m in found] == expected


def test_no_baskets(spark):
    numbered, names = itemsets.numbered_baskets(spark.createDataFrame([], "b int, item string"), ["b"], "item")
    assert itemsets.top_itemsets(numbered, names, 2, 5, 10) == []


def test_reach_of_every_span_is_close(spark):
    rng = random.Random(3)
    months = [dt.date(2024, m, 1) for m in (1, 2, 3, 5, 9)]
    rows = [(rng.choice(months), f"c{rng.randrange(4000)}") for _ in range(12_000)] + [(months[0], None)]
    leads = spark.createDataFrame(rows, "stage_date date, customer_name string")
    found = {(r["from_month"], r["to_month"]): r for r in reach.reach(reach.month_summaries(leads)).collect()}
    assert len(found) == 15
    for (first, last), r in found.items():
        span = [c for d, c in rows if c and first <= d.isoformat()[:7] <= last]
        assert r["leads"] == len(span) >= r["approx_customers"]
        assert abs(r["approx_customers"] - len(set(span))) <= 0.05 * len(set(span))
    assert reach.reach(reach.month_summaries(leads.limit(0))).count() == 0
