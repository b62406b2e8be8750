"""Vendor clusters, connected components, report views, forecasts and price history on hand-written rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from functools import partial

from tallyhouse.functions.text import title_case
from tallyhouse.operators.components import connected_components
from tallyhouse.plans import approximate, inventory, reports, views
from tallyhouse.plans.entity import near_spellings, vendor_clusters
from tallyhouse.plans.warehouse import loaded_warehouse


def _clusters(spark, names):
    rows = vendor_clusters(spark.createDataFrame([(n,) for n in names], "vendor_name string")).collect()
    return {r["vendor_name"]: r["cluster_id"] for r in rows}


def test_short_and_reordered_names_are_linked_and_unlike_ones_are_not(spark):
    found = _clusters(spark, ["3M", "3 M", "Care Point", "Core Paint", "Mart Metro Fresh", "Metro Fresh Mart", "!"])
    assert found["3M"] == found["3 M"]
    assert found["Care Point"] != found["Core Paint"]
    assert found["Mart Metro Fresh"] == found["Metro Fresh Mart"]
    assert found["!"] == "!"


def test_a_long_chain_of_similar_names_is_one_cluster(spark):
    found = _clusters(spark, ["Metro Fresh M" + "a" * i + "rt" for i in range(45)])
    assert len(found) == 45 and len(set(found.values())) == 1


def test_no_near_spelling_is_lost(spark):
    """All pairs, compared one by one, give the same links, also with further names in between."""
    rng = random.Random(3)
    names = {"metrofreshmart", "metrofrishmart", "metrofreshmoorat"}
    for base in ("metrofreshmart", "coralbayoutdoorsupplies", "bluepeak"):
        for _ in range(60):
            letters = list(base)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randint(0, 1)] = rng.choice("aeiou")
            names.add("".join(letters))
    rows = [(re.sub(r"(.)\1+", r"\1", re.sub("[aeiou]", "", n)), n, n) for n in names]
    found = near_spellings(spark.createDataFrame(rows, "skeleton string, compact string, vendor_name string"))
    expected = {
        frozenset((a, b)) for s, a, _ in rows for t, b, _ in rows
        if s == t and a < b and distance(a, b) * 8 <= max(len(a), len(b))
    }
    assert len(expected) > 100 and {frozenset(r) for r in found.collect()} == expected


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_components_of_chains_hubs_and_nulls(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(7, i) for i in range(20, 60)] + [(1, None), (3, 3), (9, 8)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 181)} | {i: 7 for i in [7, *range(20, 60)]} | {8: 8, 9: 8}
    assert {r["node"]: r["component"] for r in found} == expected


def test_title_form_of_a_dotted_capital(spark):
    df = spark.createDataFrame([("İSTANBUL o'neil",), ("3m tape",)], "t string")
    assert [r[0] for r in df.select(title_case("t")).collect()] == ["İstanbul O'Neil", "3M Tape"]


def test_views_return_the_reports(spark, small_dir):
    counts = {r["view_name"]: r["row_count"] for r in views.publish_report_views(spark, small_dir).collect()}
    assert len(counts) == 10
    assert counts["vw_monthly_cashflow"] == reports.monthly_cashflow(spark, small_dir).count()
    assert spark.table("vw_current_stock").columns == reports.current_stock(spark, small_dir).columns


def test_frequent_vendors_stay_within_the_error(spark, small_dir):
    t = loaded_warehouse(spark, small_dir).tables()
    rows = t["fact_transactions"].filter("txn_type = 'Expense'").join(t["dim_vendor"], "vendor_id")
    true = {r["vendor_name"]: r["count"] for r in rows.groupBy("vendor_name").count().collect() if r["vendor_name"]}
    n = sum(true.values())
    found = {r["vendor_name"]: r["estimated_rows"] for r in approximate.approx_top_vendors(spark, small_dir).collect()}
    assert {v for v, c in true.items() if c >= 0.01 * n} <= set(found)
    assert all(true[v] >= 0.005 * n and abs(true[v] - c) <= 0.005 * n for v, c in found.items())


def _moves(spark, rows):
    schema = "product_name string, date date, unit_price decimal(20,2), file_time timestamp, file_name string, row_num long"
    return spark.createDataFrame(rows, schema)


def test_a_price_beyond_the_stored_type_is_left_out(spark):
    from decimal import Decimal

    day, now = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("Lamp", day, Decimal("5.00"), now, "f", 1), ("Lamp", day, Decimal("99999999999999.00"), now, "f", 2)]
    found = inventory.price_periods(_moves(spark, rows)).collect()
    assert [(r["product_name"], float(r["unit_price"]), r["moves"]) for r in found] == [("Lamp", 5.0, 1)]


def test_forecast_starts_after_the_latest_week_for_every_product(spark, small_dir):
    tables = loaded_warehouse(spark, small_dir).tables()
    rows = inventory.weekly_demand_forecast(tables, horizon=2).collect()
    latest = inventory.moves_loaded(tables).selectExpr("max(date_trunc('week', full_date))").first()[0].date()
    assert {r["week_start"] for r in rows} == {latest + dt.timedelta(7), latest + dt.timedelta(14)}
    assert len({r["product_name"] for r in rows}) == inventory.current_stock(tables).count()


def test_alerts_without_moves_keep_their_columns(spark, small_dir):
    tables = dict(loaded_warehouse(spark, small_dir).tables())
    full = inventory.reorder_alerts(tables).columns
    tables["fact_inventory_moves"] = tables["fact_inventory_moves"].limit(0)
    none = inventory.reorder_alerts(tables)
    assert none.columns == full and none.count() == 0


def test_a_mistyped_future_date_silences_nothing(spark, small_dir):
    tables = dict(loaded_warehouse(spark, small_dir).tables())
    last = inventory.moves_loaded(tables).selectExpr("max(full_date)").first()[0]
    jobs = (inventory.weekly_demand_forecast, partial(inventory.reorder_alerts, lead_time_days=2000))
    before = {job: job(tables, until=last).collect() for job in jobs}
    future = spark.createDataFrame([(-1, dt.date(2099, 1, 1))], "date_id long, full_date date")
    tables["dim_date"] = tables["dim_date"].unionByName(future, allowMissingColumns=True)
    stray = tables["fact_inventory_moves"].filter("move_type = 'IN'").limit(1).selectExpr("* except (date_id, quantity)")
    tables["fact_inventory_moves"] = tables["fact_inventory_moves"].unionByName(
        stray.selectExpr("*", "-1L as date_id", "0 as quantity")
    )
    for job, rows in before.items():
        assert rows and sorted(job(tables, until=last).collect()) == sorted(rows)
