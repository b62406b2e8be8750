"""Finance reports over the transactions fact.

Each report takes the warehouse tables (a mapping of name -> DataFrame) and
returns a DataFrame; nothing is collected. Money sums stay decimal: a sum of
``decimal(12,2)`` is ``decimal(22,2)`` and a difference of sums
``decimal(23,2)``. Ratios are doubles and null when the divisor is zero.

Every aggregate here is a hash aggregate with map-side partial aggregation,
so a vendor or category holding a large share of rows does not skew a task.
Windows only run over already aggregated rows whose count is bounded by the
fixed calendar (months) or the fixed vocabularies (accounts, categories), or
use a row limit that Spark applies before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import is_missing_trimmed, parse_date, parse_number, strip_ws, title_of_trimmed
from tallyhouse.operators.medians import group_medians
from tallyhouse.sources.feeds import ORDER_COLS

Tables = Mapping[str, DataFrame]


def _income() -> Column:
    return F.when(F.col("txn_type") == "Income", F.col("amount")).otherwise(F.lit(0))


def _expense() -> Column:
    return F.when(F.col("txn_type") == "Expense", F.abs("amount")).otherwise(F.lit(0))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _with_dates(t: Tables) -> DataFrame:
    return t["fact_transactions"].join(t["dim_date"], "date_id")


def transactions_loaded(t: Tables) -> DataFrame:
    """The loaded transactions with natural keys in place of ids."""
    f = t["fact_transactions"]
    return (
        f.join(t["dim_date"].select("date_id", "full_date"), "date_id", "left")
        .join(t["dim_account"].select("account_id", "account_name"), "account_id", "left")
        .join(t["dim_category"].select("category_id", "category_name"), "category_id", "left")
        .join(t["dim_vendor"].select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "txn_id",
            "full_date",
            "account_name",
            "category_name",
            "vendor_name",
            "description",
            "amount",
            "txn_type",
            "payment_method",
            "is_recurring",
        )
    )


def transactions_enriched(t: Tables) -> DataFrame:
    """One wide row per loaded transaction with its four dimensions."""
    f = t["fact_transactions"]
    return (
        f.join(t["dim_date"].select("date_id", "full_date", "yearmonth"), "date_id")
        .join(t["dim_account"].select("account_id", "account_name"), "account_id", "left")
        .join(
            t["dim_category"].select("category_id", "category_name", "category_type"),
            "category_id",
            "left",
        )
        .join(t["dim_vendor"].select("vendor_id", "vendor_name"), "vendor_id", "left")
        .select(
            "txn_id",
            "full_date",
            "yearmonth",
            "account_name",
            "category_name",
            "category_type",
            "vendor_name",
            "amount",
            "txn_type",
            "payment_method",
            "is_recurring",
        )
    )


def monthly_cashflow(t: Tables) -> DataFrame:
    """Income (signed), expense (absolute per row) and net per calendar month."""
    return (
        _with_dates(t)
        .groupBy("year_num", "month_num", "yearmonth")
        .agg(F.sum(_income()).alias("total_income"), F.sum(_expense()).alias("total_expense"))
        .withColumn("net_cashflow", F.col("total_income") - F.col("total_expense"))
    )


def expense_by_category(t: Tables) -> DataFrame:
    """Monthly spending per category; the fact's type decides, not the category's."""
    return (
        _with_dates(t)
        .filter(F.col("txn_type") == "Expense")
        .join(t["dim_category"].select("category_id", "category_name"), "category_id")
        .groupBy("yearmonth", "category_name")
        .agg(F.sum(F.abs("amount")).alias("total_expense"))
    )


def income_by_category(t: Tables) -> DataFrame:
    return (
        _with_dates(t)
        .filter(F.col("txn_type") == "Income")
        .join(t["dim_category"].select("category_id", "category_name"), "category_id")
        .groupBy("yearmonth", "category_name")
        .agg(F.sum("amount").alias("total_income"))
    )


def profit_margin(t: Tables) -> DataFrame:
    """Net cash flow as a percentage of income, per month."""
    m = monthly_cashflow(t)
    return m.select(
        "yearmonth",
        "total_income",
        "net_cashflow",
        _ratio(F.col("net_cashflow") * 100, F.col("total_income")).alias("profit_margin_pct"),
    )


def top_expense_categories(t: Tables, n: int = 5) -> DataFrame:
    """The n largest categories per month, plus the whole period as ``ALL``."""
    e = expense_by_category(t)
    overall = e.groupBy("category_name").agg(F.sum("total_expense").alias("total_expense"))
    both = e.unionByName(
        overall.select(
            F.lit("ALL").alias("yearmonth"),
            "category_name",
            F.col("total_expense").cast(e.schema["total_expense"].dataType).alias("total_expense"),
        )
    )
    w = Window.partitionBy("yearmonth").orderBy(F.desc("total_expense"), F.asc("category_name"))
    return (
        both.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("yearmonth", "rank", "category_name", "total_expense")
    )


def cumulative_net_cashflow(t: Tables) -> DataFrame:
    """Running total of net cash flow over the months present (at most one row per month)."""
    m = monthly_cashflow(t)
    w = Window.orderBy("yearmonth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "yearmonth", "net_cashflow", F.sum("net_cashflow").over(w).alias("cumulative_net")
    )


def _previous_month(ym: Column) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), -1), "yyyy-MM")


def expense_category_mom_change(t: Tables) -> DataFrame:
    """Change against the same category's spending in the calendar month before."""
    e = expense_by_category(t)
    prev = e.select(
        F.col("yearmonth").alias("_prev_ym"),
        "category_name",
        F.col("total_expense").alias("prev_expense"),
    )
    j = e.withColumn("_prev_ym", _previous_month(F.col("yearmonth"))).join(
        prev, ["_prev_ym", "category_name"], "left"
    )
    change = F.col("total_expense") - F.col("prev_expense")
    return j.select(
        "yearmonth",
        "category_name",
        "total_expense",
        "prev_expense",
        change.alias("change"),
        _ratio(change * 100, F.col("prev_expense")).alias("change_pct"),
    )


def cashflow_rollup(t: Tables) -> DataFrame:
    """Month, year and all-time totals in one result (a ROLLUP)."""
    r = (
        _with_dates(t)
        .rollup("year_num", "month_num")
        .agg(
            F.sum(_income()).alias("total_income"),
            F.sum(_expense()).alias("total_expense"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return r.select(
        level.alias("level"),
        "year_num",
        "month_num",
        "total_income",
        "total_expense",
        (F.col("total_income") - F.col("total_expense")).alias("net_cashflow"),
    )


def account_monthly_net(t: Tables) -> DataFrame:
    """Per account and month, with a running balance over that account's months."""
    m = (
        _with_dates(t)
        .join(t["dim_account"].select("account_id", "account_name"), "account_id", "left")
        .groupBy("account_name", "yearmonth")
        .agg(F.sum(_income()).alias("total_income"), F.sum(_expense()).alias("total_expense"))
        .withColumn("net_cashflow", F.col("total_income") - F.col("total_expense"))
    )
    w = (
        Window.partitionBy("account_name")
        .orderBy("yearmonth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return m.withColumn("running_net", F.sum("net_cashflow").over(w))


def recurring_spend_monthly(t: Tables) -> DataFrame:
    e = _with_dates(t).filter(F.col("txn_type") == "Expense")
    m = e.groupBy("yearmonth").agg(
        F.sum(F.when(F.col("is_recurring"), F.abs("amount")).otherwise(F.lit(0))).alias(
            "recurring_expense"
        ),
        F.sum(F.abs("amount")).alias("total_expense"),
    )
    return m.withColumn("recurring_share", _ratio(F.col("recurring_expense"), F.col("total_expense")))


def vendor_spend_ranking(t: Tables, n: int = 10) -> DataFrame:
    """Top n vendors by yearly spending; the row limit runs before the shuffle."""
    v = (
        _with_dates(t)
        .filter(F.col("txn_type") == "Expense")
        .join(t["dim_vendor"].select("vendor_id", "vendor_name"), "vendor_id")
        .groupBy("year_num", "vendor_name")
        .agg(F.sum(F.abs("amount")).alias("total_expense"), F.count(F.lit(1)).alias("transactions"))
    )
    w = Window.partitionBy("year_num").orderBy(F.desc("total_expense"), F.asc("vendor_name"))
    return (
        v.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("year_num", "rank", "vendor_name", "total_expense", "transactions")
    )


def duplicate_payment_candidates(t: Tables) -> DataFrame:
    """Loaded transactions equal in date, vendor, amount, type and description."""
    keys = ["full_date", "vendor_name", "amount", "txn_type", "description"]
    rows = transactions_loaded(t).filter(F.col("vendor_name").isNotNull()).select(*keys, "txn_id")
    # Most payments are single: only those of repeated groups are gathered.
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"g.{k}")) for k in keys]
    return (
        rows.alias("r").join(repeated.alias("g"), same)
        .groupBy(*[F.col(f"g.{k}").alias(k) for k in keys], "copies")
        .agg(F.sort_array(F.collect_list("txn_id")).alias("txn_ids"))
    )


def vendor_name_variants(t: Tables) -> DataFrame:
    """Vendor members whose names differ only in spacing, punctuation or case."""
    from tallyhouse.functions.text import compact_key

    per_vendor = t["fact_transactions"].groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_n"))
    v = t["dim_vendor"].join(per_vendor, "vendor_id", "left").select(
        "vendor_name", compact_key("vendor_name").alias("compact_key"), F.coalesce("_n", F.lit(0)).alias("_n")
    )
    g = v.groupBy("compact_key").agg(
        F.sort_array(F.collect_list("vendor_name")).alias("variants"),
        F.sum("_n").cast("bigint").alias("transactions"),
        F.count(F.lit(1)).alias("_members"),
    )
    return g.filter(F.col("_members") >= 2).select("compact_key", "variants", "transactions")


def expense_amount_outliers(t: Tables, min_rows: int = 20, threshold: float = 3.5) -> DataFrame:
    """Expenses far from their vendor's median, by robust z-score (median and MAD).

    Both medians are exact and positional (``operators.medians``), so a vendor
    with a very large share of the rows is spread over many tasks.
    """
    e = (
        transactions_loaded(t)
        .filter((F.col("txn_type") == "Expense") & F.col("vendor_name").isNotNull())
        .withColumn("_x", F.abs("amount"))
    )
    stats = (
        group_medians(e, "vendor_name", "_x")
        .filter(F.col("n") >= min_rows)
        .select("vendor_name", F.col("median").alias("_med"))
    )
    dev = e.join(stats, "vendor_name").withColumn(
        "_dev", F.abs(F.col("_x").cast("double") - F.col("_med"))
    )
    mad = (
        group_medians(dev, "vendor_name", "_dev")
        .filter(F.col("median") != 0)
        .select("vendor_name", F.col("median").alias("_mad"))
    )
    z = dev.join(mad, "vendor_name").withColumn(
        "robust_z", F.lit(0.6745) * (F.col("_x").cast("double") - F.col("_med")) / F.col("_mad")
    )
    return z.filter(F.abs("robust_z") > threshold).select(
        "txn_id",
        "vendor_name",
        "full_date",
        "amount",
        F.col("_med").cast("decimal(14,4)").alias("vendor_median"),
        "robust_z",
    )


def vendor_amount_profile(t: Tables) -> DataFrame:
    """Exact median and median absolute deviation of each vendor's expenses, overall and per year.

    ``year_num`` is null on a vendor's overall row. Both medians are positional
    (``operators.medians``), so one frequent vendor is spread over many tasks.
    """
    named = t["dim_vendor"].select("vendor_id", "vendor_name").filter("vendor_name is not null")
    rows = (
        t["fact_transactions"].filter("txn_type = 'Expense'")
        .join(t["dim_date"].select("date_id", "year_num"), "date_id")
        .join(named, "vendor_id")
        .select(
            "vendor_name", F.abs("amount").alias("x"),
            F.explode(F.array(F.lit(None).cast("int"), F.col("year_num"))).alias("year_num"),
        )
        .select(F.struct("vendor_name", "year_num").alias("vendor_year"), "x")
    )
    medians = group_medians(rows, "vendor_year", "x").select(
        "vendor_year", F.col("n").alias("rows"), F.col("median").cast("decimal(14,4)").alias("median_amount")
    )
    spread = rows.join(medians, "vendor_year").select(
        "vendor_year", "rows", "median_amount", F.abs(F.col("x") - F.col("median_amount")).alias("deviation")
    )
    mads = group_medians(spread, "vendor_year", "deviation").select(
        "vendor_year", F.col("median").cast("decimal(14,4)").alias("mad")
    )
    return medians.join(mads, "vendor_year").select(
        "vendor_year.vendor_name", "vendor_year.year_num", F.col("rows").cast("bigint").alias("rows"),
        "median_amount", "mad",
    )


def account_readings(raw: DataFrame) -> DataFrame:
    """The valid balance readings of raw statement rows, with names, dates and numbers read as in cleaning."""
    name = strip_ws("account")
    return raw.select(
        F.when(~is_missing_trimmed(name), title_of_trimmed(name)).alias("account_name"),
        parse_date("date").alias("full_date"), parse_number("balance").alias("balance"), *ORDER_COLS,
    ).filter("account_name is not null and full_date is not null and balance is not null")


def month_end_balances(readings: DataFrame) -> DataFrame:
    """The last valid balance of each account and month, from raw statement readings.

    Of several readings for one date the last in file order counts.
    """
    valid = account_readings(readings)
    last = F.max_by("balance", F.struct("full_date", *ORDER_COLS))
    return valid.groupBy("account_name", F.date_format("full_date", "yyyy-MM").alias("yearmonth")).agg(
        F.round(last, 2).cast("decimal(38,2)").alias("balance")
    )


def cash_runway_forecast(t: Tables, readings: DataFrame, months: int = 3) -> DataFrame:
    """Months that each account's cash lasts at the average net outflow of the last ``months`` months.

    One row per account and month with transactions, whoever's they are. All
    steps after the first sums run on at most one row per account and month.
    """
    net = account_monthly_net(t).filter("account_name is not null").select("account_name", "yearmonth", "net_cashflow")
    first_day = F.to_date(F.concat("yearmonth", F.lit("-01")))
    recent = net.select(
        "account_name", "net_cashflow", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later"), "yearmonth"
    ).select(
        "account_name", "net_cashflow",
        F.date_format(F.add_months(first_day, F.col("later")), "yyyy-MM").alias("yearmonth"),
    ).groupBy("account_name", "yearmonth").agg(F.sum("net_cashflow").alias("recent_net"))
    calendar = _with_dates(t).select("yearmonth").distinct().agg(F.sort_array(F.collect_set("yearmonth"))).first()[0]
    wanted = t["dim_account"].select(
        "account_name", F.explode(F.lit(calendar).cast("array<string>")).alias("yearmonth"), F.lit(True).alias("wanted")
    )
    so_far = Window.partitionBy("account_name").orderBy("yearmonth")
    keys = ["account_name", "yearmonth"]
    rows = (
        wanted.join(month_end_balances(readings), keys, "full")
        .withColumn("cash_balance", F.last("balance", ignorenulls=True).over(so_far))
        .filter("wanted")
        .join(recent, keys, "left")
    )
    outflow = -F.coalesce("recent_net", F.lit(0)).cast("double") / months
    runway = F.when(F.col("cash_balance") < 0, 0.0).otherwise(
        F.col("cash_balance").cast("double") / F.col("avg_net_outflow")
    )
    return rows.withColumn("avg_net_outflow", outflow + F.lit(0.0)).select(
        *keys, "cash_balance", "avg_net_outflow",
        F.when((F.col("avg_net_outflow") > 0) & F.col("cash_balance").isNotNull(), runway).alias("runway_months"),
    )
