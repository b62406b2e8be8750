"""Inventory reports over the stock-move fact.

Per-product running balances are computed on rows already aggregated to one
per product and day, so a product that dominates the moves (one holds about
a tenth of them) contributes at most one row per calendar day to its window,
never its raw move count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import (
    range_ranked,
    with_previous,
    with_running_total,
    with_running_totals,
)

Tables = Mapping[str, DataFrame]


def _qty(kind: str) -> Column:
    return F.when(F.col("move_type") == kind, F.col("quantity")).otherwise(F.lit(0))


def _in_out() -> list[Column]:
    return [
        F.sum(_qty("IN")).cast("bigint").alias("qty_in"),
        F.sum(_qty("OUT")).cast("bigint").alias("qty_out"),
    ]


def moves_loaded(t: Tables) -> DataFrame:
    """The loaded moves with product name and date in place of ids."""
    return (
        t["fact_inventory_moves"]
        .join(t["dim_date"].select("date_id", "full_date"), "date_id", "left")
        .join(t["dim_product"].select("product_id", "product_name"), "product_id", "left")
        .select(
            "move_id", "full_date", "product_name", "quantity", "move_type", "unit_price", "warehouse"
        )
    )


def _moves_products(t: Tables) -> DataFrame:
    return t["fact_inventory_moves"].join(
        t["dim_product"].select("product_id", "product_name", "product_category"), "product_id"
    )


def current_stock(t: Tables) -> DataFrame:
    g = _moves_products(t).groupBy("product_name", "product_category").agg(*_in_out())
    return g.select(
        "product_name",
        "product_category",
        F.coalesce(F.col("qty_in") - F.col("qty_out"), F.lit(0)).cast("bigint").alias("current_stock"),
    )


def inventory_movement_monthly(t: Tables) -> DataFrame:
    return (
        _moves_products(t)
        .join(t["dim_date"].select("date_id", "yearmonth"), "date_id")
        .groupBy("yearmonth", "product_name")
        .agg(*_in_out())
    )


def dead_stock(t: Tables, as_of: dt.date | str | None = None, idle_days: int = 30) -> DataFrame:
    """Products holding stock whose last move is more than ``idle_days`` before ``as_of``."""
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    g = (
        _moves_products(t)
        .join(t["dim_date"].select("date_id", "full_date"), "date_id")
        .groupBy("product_name", "product_category")
        .agg(F.max("full_date").alias("last_movement_date"), *_in_out())
        .withColumn("stock_left", (F.col("qty_in") - F.col("qty_out")).cast("bigint"))
    )
    return g.filter(
        (F.col("stock_left") > 0) & (F.col("last_movement_date") < F.date_sub(as_of_col, idle_days))
    ).select("product_name", "product_category", "last_movement_date", "stock_left")


def stock_by_warehouse(t: Tables) -> DataFrame:
    m = moves_loaded(t).groupBy("product_name", "warehouse").agg(*_in_out())
    return m.withColumn("stock", F.col("qty_in") - F.col("qty_out"))


def daily_stock_levels(t: Tables) -> DataFrame:
    """Closing stock per product on each day it moved (running balance)."""
    d = moves_loaded(t).groupBy("product_name", "full_date").agg(*_in_out())
    w = (
        Window.partitionBy("product_name")
        .orderBy("full_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return d.withColumn(
        "closing_stock", F.sum(F.col("qty_in") - F.col("qty_out")).over(w).cast("bigint")
    )


def negative_stock_events(t: Tables) -> DataFrame:
    d = daily_stock_levels(t)
    neg = F.col("closing_stock") < 0
    g = d.groupBy("product_name").agg(
        F.min(F.when(neg, F.col("full_date"))).alias("first_negative_date"),
        F.min("closing_stock").alias("min_stock"),
        F.count_if(neg).alias("negative_days"),
        F.max_by("closing_stock", "full_date").alias("current_stock"),
    )
    return g.filter(F.col("negative_days") > 0)


def stock_valuation(t: Tables) -> DataFrame:
    """Value of positive stock at list price, with one total row per category."""
    cs = current_stock(t).filter(F.col("current_stock") > 0)
    priced = cs.join(t["dim_product"].select("product_name", "unit_price"), "product_name", "left")
    rows = priced.select(
        "product_name",
        "product_category",
        "current_stock",
        "unit_price",
        (F.col("current_stock").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(38,2)").alias(
            "stock_value"
        ),
    )
    totals = rows.groupBy("product_category").agg(
        F.sum("current_stock").cast("bigint").alias("current_stock"),
        F.sum("stock_value").cast("decimal(38,2)").alias("stock_value"),
    )
    return rows.unionByName(
        totals.select(
            F.lit(None).cast("string").alias("product_name"),
            "product_category",
            "current_stock",
            F.lit(None).cast("decimal(12,2)").alias("unit_price"),
            "stock_value",
        )
    )


def fifo_cost_of_goods(t: Tables) -> DataFrame:
    """Cost of goods issued when every issue takes the oldest received units first.

    Per product, moves run in (date, move_id) order. With x = issued minus
    received so far, the units issued while no lot had stock add up to
    U = max(0, largest prefix of x), and the issues that did find stock
    consume exactly the first M = issued - U received units, in lot order.
    So the cost is an overlap of each lot's unit interval with (0, M]. The
    running sums of x and of received units come from range partitions
    (``operators.sequences``), so a product with a large share of all moves
    is spread over several tasks.
    """
    m = moves_loaded(t).select(
        "product_name",
        "full_date",
        "move_id",
        F.col("quantity").cast("bigint").alias("q"),
        (F.col("move_type") == "IN").alias("is_in"),
        "unit_price",
    )
    m = m.withColumn("_x", F.when(F.col("is_in"), -F.col("q")).otherwise(F.col("q"))).withColumn(
        "_in", F.when(F.col("is_in"), F.col("q")).otherwise(F.lit(0))
    )
    order = ["full_date", "move_id"]
    ranked = range_ranked(m, "product_name", order)
    m = with_running_totals(ranked, "product_name", order, {"_x": "_rx", "_in": "_rin"})
    per_product = m.groupBy("product_name").agg(
        F.sum("_in").alias("_total_in"),
        (F.sum("_x") + F.sum("_in")).alias("out_qty"),
        F.greatest(F.max("_rx"), F.lit(0)).alias("unmatched_qty"),
    ).withColumn("_matched", F.col("out_qty") - F.col("unmatched_qty"))
    lots = (
        m.filter("is_in")
        .withColumn("_end", F.col("_rin"))
        .withColumn("_start", F.col("_end") - F.col("q"))
        .join(per_product.select("product_name", "_matched"), "product_name")
    )
    taken = F.greatest(F.least(F.col("_end"), F.col("_matched")) - F.col("_start"), F.lit(0))
    lots = lots.withColumn("_taken", taken).withColumn("_left", F.col("q") - F.col("_taken"))
    money = "decimal(38,2)"
    lot_sums = lots.groupBy("product_name").agg(
        F.sum(F.col("_taken").cast("decimal(20,0)") * F.col("unit_price")).cast(money).alias("cost_of_goods"),
        F.sum(F.when(F.col("unit_price").isNull(), F.col("_taken")).otherwise(F.lit(0))).alias("unpriced_qty"),
        F.sum(F.col("_left").cast("decimal(20,0)") * F.coalesce("unit_price", F.lit(0))).cast(money).alias(
            "remaining_value"
        ),
    )
    out = per_product.join(lot_sums, "product_name", "left")
    return out.select(
        "product_name",
        F.col("out_qty").cast("bigint").alias("out_qty"),
        F.coalesce("cost_of_goods", F.lit(0).cast(money)).alias("cost_of_goods"),
        F.coalesce("unpriced_qty", F.lit(0)).cast("bigint").alias("unpriced_qty"),
        F.col("unmatched_qty").cast("bigint").alias("unmatched_qty"),
        (F.col("_total_in") - F.col("_matched")).cast("bigint").alias("remaining_qty"),
        F.coalesce("remaining_value", F.lit(0).cast(money)).alias("remaining_value"),
    )


def price_periods(clean_moves: DataFrame) -> DataFrame:
    """Validity-dated unit price periods per product from clean stock moves.

    A period starts at a product's first priced row and whenever the price
    differs from the previous row's (rows ordered by date, then file order).
    Prices too large for the stored type are left out.
    The previous row and the running period number are found across range
    partitions (``operators.sequences``), so a product with very many moves
    is spread over several tasks.
    """
    rows = clean_moves.filter(
        F.col("product_name").isNotNull() & F.col("unit_price").isNotNull()
    ).select(
        "product_name",
        F.col("date").alias("full_date"),
        F.round("unit_price", 2).try_cast("decimal(12,2)").alias("price"),
        "file_time",
        "file_name",
        "row_num",
    ).filter("price is not null")
    order = ["full_date", "file_time", "file_name", "row_num"]
    ranked = range_ranked(rows, "product_name", order)
    flagged = with_previous(ranked, "product_name", order, ["price"]).withColumn(
        "_flag", (F.col("_prev").isNull() | (F.col("_prev.price") != F.col("price"))).cast("int")
    )
    flagged = with_running_total(flagged, "product_name", order, "_flag", "period").withColumn(
        "period", F.col("period").cast("int")
    )
    periods = flagged.groupBy("product_name", "period").agg(
        F.min("full_date").alias("valid_from"),
        F.first("price").alias("unit_price"),
        F.count(F.lit(1)).alias("moves"),
    )
    nxt = periods.select(
        "product_name",
        (F.col("period") - 1).alias("period"),
        F.col("valid_from").alias("valid_to"),
    )
    return periods.join(nxt, ["product_name", "period"], "left").select(
        "product_name", "period", "valid_from", "valid_to", "unit_price", "moves"
    )


def weekly_issues(t: Tables) -> DataFrame:
    """Units issued per product and ISO week (weeks start on Monday)."""
    return (
        moves_loaded(t)
        .filter(F.col("move_type") == "OUT")
        .groupBy("product_name", F.date_trunc("week", "full_date").cast("date").alias("week_start"))
        .agg(F.sum("quantity").cast("bigint").alias("issued"))
    )


def _moves_until(t: Tables, until: dt.date | None) -> DataFrame:
    """The loaded moves without those dated after ``until``, if given: no move happens after its delivery."""
    moves = moves_loaded(t)
    return moves if until is None else moves.filter(F.col("full_date") <= F.lit(until))


def weekly_demand_forecast(
    t: Tables, horizon: int = 4, history: int = 8, until: dt.date | None = None
) -> DataFrame:
    """Forecast of weekly issued units per product for the next ``horizon`` weeks.

    The forecast is the mean of the last ``history`` calendar weeks up to the
    latest week with any move, the same for all products. Weeks without issues
    count as 0, so a product that stopped selling, or never sold, forecasts 0:
    future dead stock. Moves dated after ``until``, the last delivery, have a
    mistyped date and don't set the latest week.
    """
    moves = _moves_until(t, until)
    last = moves.agg(F.max(F.date_trunc("week", "full_date")).cast("date").alias("_last_week"))
    last_week = F.lit(last.first()[0]).cast("date")
    weeks = F.col("week_start").between(F.date_sub(last_week, 7 * history - 1), last_week)
    recent = weekly_issues(t).filter(weeks)
    issued = recent.groupBy("product_name").agg(
        F.sum("issued").alias("_issued"), F.count(F.lit(1)).alias("_weeks")
    )
    products = moves_loaded(t).select("product_name").filter("product_name is not null").distinct()
    stats = products.join(issued, "product_name", "left").select(
        "product_name",
        last_week.alias("_last_week"),
        (F.coalesce("_issued", F.lit(0)) / F.lit(history)).alias("forecast_units"),
        F.coalesce("_weeks", F.lit(0)).alias("active_weeks"),
    )
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return stats.select(
        "product_name",
        F.explode(steps).alias("weeks_ahead"),
        "forecast_units",
        "active_weeks",
        "_last_week",
    ).select(
        "product_name",
        F.date_add("_last_week", F.col("weeks_ahead") * 7).alias("week_start"),
        "weeks_ahead",
        F.col("forecast_units").cast("double").alias("forecast_units"),
        (F.col("active_weeks") / F.lit(history)).cast("double").alias("active_share"),
    )


def reorder_alerts(
    t: Tables, lead_time_days: int = 14, window_days: int = 90, until: dt.date | None = None
) -> DataFrame:
    """Products whose stock runs out within the lead time at their recent issue rate.

    The issue rate is the units issued in the ``window_days`` up to the
    latest move date in the data, per day; days of cover = stock / rate. Moves
    dated after ``until``, the last delivery, have a mistyped date and count
    for the stock only.
    """
    m = _moves_until(t, until)
    as_of = F.lit(m.agg(F.max("full_date")).first()[0]).cast("date")
    recent = (
        m.filter((F.col("move_type") == "OUT") & (F.col("full_date") > F.date_sub(as_of, window_days)))
        .groupBy("product_name")
        .agg(F.sum("quantity").alias("_issued"))
    )
    stock = current_stock(t)
    j = stock.join(recent, "product_name").withColumn(
        "avg_daily_issue", (F.col("_issued") / F.lit(window_days)).cast("double")
    )
    j = j.withColumn(
        "days_of_cover",
        F.when(F.col("avg_daily_issue") > 0, F.greatest(F.col("current_stock"), F.lit(0)) / F.col("avg_daily_issue")),
    )
    return j.filter(F.col("days_of_cover") < lead_time_days).select(
        "product_name",
        "product_category",
        "current_stock",
        "avg_daily_issue",
        F.col("days_of_cover").cast("double").alias("days_of_cover"),
        F.lit(lead_time_days).alias("lead_time_days"),
        F.ceil(F.col("avg_daily_issue") * lead_time_days * 2 - F.greatest(F.col("current_stock"), F.lit(0)))
        .cast("bigint")
        .alias("suggested_order_qty"),
    )


def product_abc_classes(t: Tables, a_share: str = "0.8", b_share: str = "0.95") -> DataFrame:
    """Products ranked by issued value, in classes A, B and C by the share of those ranked before them.

    The product that crosses a limit still belongs to the higher class. Ranks
    and running values span range partitions, so products never meet in one task.
    """
    issued = F.when(
        (F.col("move_type") == "OUT") & (F.col("unit_price") > 0), F.col("quantity") * F.col("unit_price")
    ).otherwise(F.lit(0))
    by_id = t["fact_inventory_moves"].groupBy("product_id").agg(
        F.sum(issued).cast("decimal(38,2)").alias("issued_value")
    )
    values = by_id.join(t["dim_product"].select("product_id", "product_name"), "product_id").select(
        "product_name", "issued_value", (-F.col("issued_value")).alias("falling"),
        F.lit("all").alias("scope"), F.lit(1).cast("bigint").alias("one"),
    )
    order = ["falling", "product_name"]
    ranked = range_ranked(values, "scope", order)
    total = F.lit(ranked.agg(F.sum("issued_value")).first()[0]).cast("decimal(38,2)")
    placed = with_running_totals(ranked, "scope", order, {"one": "rank", "issued_value": "running"})
    better = F.col("running") - F.col("issued_value")
    return placed.select(
        "product_name", "issued_value", F.col("rank").cast("bigint").alias("rank"),
        F.when(total != 0, F.col("running").cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(F.col("issued_value") == 0, "C")
        .when(better < total * F.lit(a_share).cast("decimal(4,3)"), "A")
        .when(better < total * F.lit(b_share).cast("decimal(4,3)"), "B")
        .otherwise("C").alias("abc_class"),
    )
