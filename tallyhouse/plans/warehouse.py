"""Loading the star schema: dimensions first, then facts.

Every step is a pure function of the clean feed and the *stored* tables, so
the same code serves a first load (stored tables empty), a repeated load (all
rows already stored, nothing appended) and incremental loads. Writes happen
only in ``load_warehouse`` / ``WarehouseLoader``; the ``first_load`` path
keeps everything in memory for reports that only need the result.

Dimension rules (type 0: a stored member never changes):
  * members are distinct non-null natural keys within their declared width;
  * attributes come from the member's first row in file order;
  * ids of new members continue above the stored maximum, in first-seen order
    (dates use their yyyymmdd number, which is stable by construction).

Fact rules: rows breaking a constraint go to a rejects table with a reason;
valid rows resolve their dimension ids with left joins (a miss gives a null
id) and only ids not yet stored are appended. Dimension tables grow with the
data, so no join here forces a broadcast: adaptive execution broadcasts a
side only after measuring it below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import fits_decimal
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.operators.surrogate import assign_surrogate_keys, stored_max
from tallyhouse.plans.cleaning import clean_inventory, clean_sales, clean_transactions
from tallyhouse.schemas import (
    DIMENSIONS,
    FACTS,
    LOAD_REJECTS,
    MONEY,
    TABLES,
    WIDTHS,
)
from tallyhouse.session import run_together, scratch_path
from tallyhouse.sources.feeds import INVENTORY, ORDER_COLS, SALES, TRANSACTIONS, read_feed
from tallyhouse.sources.warehouse_store import Warehouse, no_rows

INT_MAX = 2147483647


def empty(spark: SparkSession, name: str) -> DataFrame:
    schema = {**TABLES, "load_rejects": LOAD_REJECTS}[name]
    return no_rows(spark, schema)


def _fits(c: str | Column, width: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.length(c) <= width


def _cut(c: str, width: int) -> Column:
    return F.substring(F.col(c), 1, width)


def _money(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(fits_decimal(c, 12, 2), F.round(c, 2).cast(MONEY))


# ------------------------------------------------------------------ dimensions


def date_members(*dates: DataFrame) -> DataFrame:
    """Calendar rows for every distinct date in the given single-column frames."""
    d = dates[0]
    for other in dates[1:]:
        d = d.unionByName(other)
    d = d.filter(F.col("full_date").isNotNull()).distinct()
    return d.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date"))
        .cast("bigint")
        .alias("date_id"),
        "full_date",
        F.year("full_date").alias("year_num"),
        F.month("full_date").alias("month_num"),
        F.dayofmonth("full_date").alias("day_num"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.date_format("full_date", "yyyy-MM").alias("yearmonth"),
    )


def extend_dim_date(stored: DataFrame, *dates: DataFrame) -> DataFrame:
    """New dim_date members: dates not stored yet."""
    members = date_members(*dates)
    return members.join(stored.select("full_date"), "full_date", "left_anti").select(
        *DIMENSIONS["dim_date"].fieldNames()
    )


def _first_seen(rows: DataFrame, keys: list[str], attrs: list[str]) -> DataFrame:
    """First row in file order per key, with ``attrs`` and the order columns."""
    return keep_first(rows.select(*keys, *attrs, *ORDER_COLS), keys, ORDER_COLS)


def _new_members(
    firsts: DataFrame, stored: DataFrame, keys: list[str], id_col: str, columns: list[str]
) -> DataFrame:
    fresh = firsts.join(stored.select(*keys), keys, "left_anti")
    numbered = assign_surrogate_keys(fresh, id_col, list(ORDER_COLS) + keys, stored_max(stored, id_col))
    return numbered.select(*columns)


def extend_dim_account(stored: DataFrame, clean_txn: DataFrame) -> DataFrame:
    rows = clean_txn.filter(
        F.col("account").isNotNull() & _fits("account", WIDTHS["account_name"])
    ).withColumnRenamed("account", "account_name")
    firsts = _first_seen(rows, ["account_name"], [])
    return _new_members(
        firsts, stored, ["account_name"], "account_id", ["account_id", "account_name"]
    ).withColumn("account_type", F.lit(None).cast("string"))


def extend_dim_vendor(stored: DataFrame, clean_txn: DataFrame) -> DataFrame:
    rows = clean_txn.filter(
        F.col("vendor").isNotNull() & _fits("vendor", WIDTHS["vendor_name"])
    ).withColumnRenamed("vendor", "vendor_name")
    firsts = _first_seen(rows, ["vendor_name"], [])
    return _new_members(firsts, stored, ["vendor_name"], "vendor_id", ["vendor_id", "vendor_name"])


def extend_dim_category(stored: DataFrame, clean_txn: DataFrame) -> DataFrame:
    """Category members with the type of their first income/expense row."""
    rows = clean_txn.filter(
        F.col("category").isNotNull()
        & F.col("type").isin("income", "expense")
        & _fits("category", WIDTHS["category_name"])
    ).select(
        F.col("category").alias("category_name"),
        F.initcap("type").alias("category_type"),
        *ORDER_COLS,
    )
    firsts = _first_seen(rows, ["category_name"], ["category_type"])
    return _new_members(
        firsts,
        stored,
        ["category_name"],
        "category_id",
        ["category_id", "category_name", "category_type"],
    )


def extend_dim_customer(stored: DataFrame, clean_leads: DataFrame) -> DataFrame:
    """One member per (customer_name, region) pair with both parts present."""
    rows = clean_leads.filter(
        F.col("customer_name").isNotNull()
        & F.col("region").isNotNull()
        & _fits("customer_name", WIDTHS["customer_name"])
        & _fits("region", WIDTHS["region"])
    )
    firsts = _first_seen(rows, ["customer_name", "region"], [])
    return _new_members(
        firsts,
        stored,
        ["customer_name", "region"],
        "customer_id",
        ["customer_id", "customer_name", "region"],
    ).withColumn("customer_type", F.lit(None).cast("string"))


def extend_dim_product(stored: DataFrame, clean_moves: DataFrame) -> DataFrame:
    """Products; the first kept row fixes category (Unknown if null) and list price."""
    rows = clean_moves.filter(
        F.col("product_name").isNotNull() & _fits("product_name", WIDTHS["product_name"])
    )
    firsts = _first_seen(rows, ["product_name"], ["product_category", "unit_price"]).select(
        "product_name",
        F.coalesce("product_category", F.lit("Unknown")).alias("product_category"),
        _money("unit_price").alias("unit_price"),
        *ORDER_COLS,
    )
    return _new_members(
        firsts,
        stored,
        ["product_name"],
        "product_id",
        ["product_id", "product_name", "product_category", "unit_price"],
    )


# ----------------------------------------------------------------------- facts


def _reject_rows(rows: DataFrame, fact: str, id_col: str, reason: Column) -> DataFrame:
    return rows.select(
        F.lit(fact).alias("fact"),
        F.col(id_col).alias("record_id"),
        "file_name",
        "row_num",
        reason.alias("reason"),
    )


def _split(rows: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = rows.withColumn("_reason", reason)
    return tagged.filter(F.col("_reason").isNull()).drop("_reason"), tagged.filter(
        F.col("_reason").isNotNull()
    )


def _id_reason(id_col: str) -> Column:
    return F.when(F.col(id_col).isNull(), "null_id").when(
        ~_fits(id_col, WIDTHS["txn_id"]), "id_too_long"
    )


def transactions_fact(
    clean_txn: DataFrame,
    dims: Mapping[str, DataFrame],
    stored_fact: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejects) for the transactions fact."""
    reason = (
        _id_reason("transaction_id")
        .when(~F.coalesce(F.col("type").isin("income", "expense"), F.lit(False)), "bad_type")
        .when(~fits_decimal("amount", 12, 2), "value_overflow")
    )
    ok, bad = _split(clean_txn, reason)
    rejects = _reject_rows(bad, "fact_transactions", "transaction_id", F.col("_reason"))
    d = dims
    rows = (
        ok.join(d["dim_date"].select("date_id", F.col("full_date").alias("date")), "date", "left")
        .join(
            d["dim_account"].select("account_id", F.col("account_name").alias("account")),
            "account",
            "left",
        )
        .join(
            d["dim_category"].select("category_id", F.col("category_name").alias("category")),
            "category",
            "left",
        )
        .join(
            d["dim_vendor"].select("vendor_id", F.col("vendor_name").alias("vendor")), "vendor", "left"
        )
        .select(
            F.col("transaction_id").alias("txn_id"),
            "date_id",
            "account_id",
            "category_id",
            "vendor_id",
            _cut("description", WIDTHS["description"]).alias("description"),
            F.round("amount", 2).cast(MONEY).alias("amount"),
            F.initcap("type").alias("txn_type"),
            _cut("payment_method", WIDTHS["payment_method"]).alias("payment_method"),
            "is_recurring",
            F.current_timestamp().alias("created_at"),
        )
    )
    return rows.join(stored_fact.select("txn_id"), "txn_id", "left_anti"), rejects


def sales_fact(
    clean_leads: DataFrame, dims: Mapping[str, DataFrame], stored_fact: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejects) for the sales-funnel fact."""
    reason = _id_reason("lead_id").when(
        ~(
            F.coalesce(fits_decimal("expected_value", 12, 2), F.lit(True))
            & F.coalesce(fits_decimal("actual_value", 12, 2), F.lit(True))
        ),
        "value_overflow",
    )
    ok, bad = _split(clean_leads, reason)
    rejects = _reject_rows(bad, "fact_sales_funnel", "lead_id", F.col("_reason"))
    rows = ok.join(
        dims["dim_customer"].select("customer_id", "customer_name", "region"),
        ["customer_name", "region"],
        "left",
    ).select(
        "lead_id",
        "customer_id",
        _cut("source", WIDTHS["source"]).alias("source"),
        "stage",
        "stage_date",
        F.round("expected_value", 2).cast(MONEY).alias("expected_value"),
        F.round("actual_value", 2).cast(MONEY).alias("actual_value"),
        _cut("sales_rep", WIDTHS["sales_rep"]).alias("sales_rep"),
        F.current_timestamp().alias("created_at"),
    )
    return rows.join(stored_fact.select("lead_id"), "lead_id", "left_anti"), rejects


def inventory_fact(
    clean_moves: DataFrame, dims: Mapping[str, DataFrame], stored_fact: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(rows to append, rejects) for the inventory fact; each move keeps its own price."""
    with_ids = clean_moves.join(
        dims["dim_product"].select("product_id", "product_name"), "product_name", "left"
    )
    reason = (
        _id_reason("move_id")
        .when(F.col("product_id").isNull(), "no_product")
        .when(F.round("quantity", 0) > INT_MAX, "value_overflow")
    )
    ok, bad = _split(with_ids, reason)
    rejects = _reject_rows(bad, "fact_inventory_moves", "move_id", F.col("_reason"))
    rows = ok.join(
        dims["dim_date"].select("date_id", F.col("full_date").alias("date")), "date", "left"
    ).select(
        "move_id",
        "product_id",
        "date_id",
        F.round("quantity", 0).cast("int").alias("quantity"),
        "move_type",
        _money("unit_price").alias("unit_price"),
        _cut("warehouse", WIDTHS["warehouse"]).alias("warehouse"),
        F.current_timestamp().alias("created_at"),
    )
    return rows.join(stored_fact.select("move_id"), "move_id", "left_anti"), rejects


# ------------------------------------------------------------- whole loads


class Feeds:
    """The three clean feeds of one input folder, cleaned lazily and once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def _get(self, name: str, fn, spec) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = fn(read_feed(self.spark, self.data_dir, spec))
        return self._cache[name]

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions", clean_transactions, TRANSACTIONS)

    @property
    def sales(self) -> DataFrame:
        return self._get("sales_funnel", clean_sales, SALES)

    @property
    def inventory(self) -> DataFrame:
        return self._get("inventory", clean_inventory, INVENTORY)


DATE_COLUMNS = {"transactions": "date", "sales_funnel": "stage_date", "inventory": "date"}


def load_dates(tables: dict[str, DataFrame], clean: Mapping[str, DataFrame], append) -> None:
    """Extend the calendar, which the facts share, by the dates of all ``clean`` feeds."""
    dates = [clean[f].select(F.col(c).alias("full_date")) for f, c in DATE_COLUMNS.items() if f in clean]
    if dates:
        tables["dim_date"] = append("dim_date", extend_dim_date(tables["dim_date"], *dates))


def load_transactions(tables: dict[str, DataFrame], clean_txn: DataFrame, append) -> DataFrame:
    """Extend account, vendor and category, then append unseen transactions. The dates must be loaded.

    ``tables`` maps names to the stored tables and is updated in place;
    ``append(name, rows)`` persists new rows and returns the table as stored.
    Returns the rejects.
    """
    tables["dim_account"] = append("dim_account", extend_dim_account(tables["dim_account"], clean_txn))
    tables["dim_vendor"] = append("dim_vendor", extend_dim_vendor(tables["dim_vendor"], clean_txn))
    tables["dim_category"] = append(
        "dim_category", extend_dim_category(tables["dim_category"], clean_txn)
    )
    rows, rejects = transactions_fact(clean_txn, tables, tables["fact_transactions"])
    tables["fact_transactions"] = append("fact_transactions", rows)
    return rejects


def load_sales(tables: dict[str, DataFrame], clean_leads: DataFrame, append) -> DataFrame:
    """Extend customers, then append unseen leads (remarks are not loaded)."""
    tables["dim_customer"] = append(
        "dim_customer", extend_dim_customer(tables["dim_customer"], clean_leads)
    )
    rows, rejects = sales_fact(clean_leads, tables, tables["fact_sales_funnel"])
    tables["fact_sales_funnel"] = append("fact_sales_funnel", rows)
    return rejects


def load_inventory(tables: dict[str, DataFrame], clean_moves: DataFrame, append) -> DataFrame:
    """Extend products, then append unseen moves. The dates must be loaded."""
    tables["dim_product"] = append(
        "dim_product", extend_dim_product(tables["dim_product"], clean_moves)
    )
    rows, rejects = inventory_fact(clean_moves, tables, tables["fact_inventory_moves"])
    tables["fact_inventory_moves"] = append("fact_inventory_moves", rows)
    return rejects


def stage_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Clean the three raw feeds once and write them as staged Parquet tables.

    The load reads each clean feed five or more times (dimensions, fact,
    rejects); staging it cuts that lineage so the cleaning runs once.
    """
    from tallyhouse.plans.cleaning import stage_table

    staging = scratch_path(spark, "staged-feeds")
    feeds = Feeds(spark, data_dir)
    clean = {"transactions": feeds.transactions, "sales_funnel": feeds.sales, "inventory": feeds.inventory}
    staged = run_together(spark, [partial(stage_table, df, f"{staging}/{name}") for name, df in clean.items()])
    return dict(zip(clean, staged, strict=True))


def run_loads(wh, clean: Mapping[str, DataFrame], tag: str | None = None) -> DataFrame:
    """Load the clean feeds into a stored warehouse; returns this run's rejects.

    The feeds share only the calendar, which comes first; then they load side
    by side. Dimensions are committed and read back before the fact that uses
    them, so a restart after any table write resumes where the load stopped:
    every append is anti-joined against what is stored.
    """
    tables = wh.tables()

    def append(name: str, rows: DataFrame) -> DataFrame:
        wh.append(name, rows, tag)
        return wh.table(name)

    load_dates(tables, clean, append)
    loaders = {"transactions": load_transactions, "sales_funnel": load_sales, "inventory": load_inventory}
    loads = [partial(load, tables, clean[feed], append) for feed, load in loaders.items() if feed in clean]
    return reduce(DataFrame.unionByName, run_together(wh.spark, loads), empty(wh.spark, "load_rejects"))


def load_into(spark: SparkSession, data_dir: str, root: str):
    """Clean ``data_dir`` and load it into the warehouse at ``root``; returns the Warehouse."""
    wh = Warehouse(spark, root)
    clean = stage_feeds(spark, data_dir)
    rejects = run_loads(wh, clean)
    wh.append("load_rejects", rejects)
    return wh


_LOADED: dict[tuple[str, str], object] = {}


def loaded_warehouse(spark: SparkSession, data_dir: str):
    """The warehouse loaded from ``data_dir`` in this application, loading it on first use.

    Reports read committed tables, like any reader of a production warehouse;
    the load runs once per input folder and application.
    """
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _LOADED:
        _LOADED[key] = load_into(spark, data_dir, scratch_path(spark, "warehouse"))
    wh = _LOADED[key]
    assert isinstance(wh, Warehouse)
    return wh


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    wh = loaded_warehouse(spark, data_dir)
    out = wh.tables()
    out["load_rejects"] = wh.table("load_rejects")
    return out
