"""Cleaning of the three raw feeds into staged, typed feeds.

Each cleaner is one lazy plan: a narrow projection that normalises every
column (native expressions, whole-stage codegen), then a single shuffle for
the keep-first deduplication. The order of validation and deduplication
differs by feed and is kept on purpose:

* transactions keep the first row per id *before* validating, so an invalid
  first copy removes that id altogether;
* leads and stock moves validate first, so the first *valid* copy survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import (
    is_missing_trimmed,
    map_category_synonyms,
    map_stage,
    number_of_trimmed,
    strip_ws_each,
    title_of_trimmed,
    date_of_trimmed,
)
from tallyhouse.operators.dedupe import keep_first
from tallyhouse.sources.feeds import (
    INVENTORY,
    ORDER_COLS,
    SALES,
    TRANSACTIONS,
    FeedSpec,
    distinct_rows,
    read_feed,
)
from tallyhouse.session import scratch_path, stored_path
from tallyhouse.sources.warehouse_store import Warehouse

FILE_TAIL = ["file_time", "file_name", "row_num"]

CLEAN_TRANSACTION_COLS = [
    "transaction_id",
    "date",
    "description",
    "amount",
    "type",
    "category",
    "account",
    "payment_method",
    "vendor",
    "is_recurring",
    *FILE_TAIL,
]
CLEAN_SALES_COLS = [
    "lead_id",
    "customer_name",
    "region",
    "source",
    "stage",
    "stage_date",
    "expected_value",
    "actual_value",
    "sales_rep",
    "remarks",
    *FILE_TAIL,
]
CLEAN_INVENTORY_COLS = [
    "move_id",
    "date",
    "product_name",
    "product_category",
    "move_type",
    "quantity",
    "unit_price",
    "warehouse",
    *FILE_TAIL,
]

# Name columns put in title form, per feed.
TITLE_COLUMNS = {
    "transactions": ("category", "account", "payment_method", "vendor", "is_recurring"),
    "sales_funnel": ("customer_name", "region", "source", "sales_rep"),
    "inventory": ("product_name", "product_category", "warehouse"),
}


def _title_of_present(t: Column) -> Column:
    """Title form of a trimmed text, null for a missing cell."""
    return F.when(~is_missing_trimmed(t), title_of_trimmed(t))


def _trimmed(raw: DataFrame, spec: FeedSpec, distinct: bool) -> DataFrame:
    """Raw rows with every value column trimmed once into ``_t_<col>``, and names in title form in ``_title_<col>``.

    The cleaners do not need a separate pass for exact repeats: copies of a
    row are identical, so the keep-first aggregate collapses them anyway and
    one shuffle is saved. Reports that count distinct rows ask for them.

    Cells are trimmed, and names put in title form, as arrays: one expression
    serves all columns. One expression per column makes generated code so long
    that the JVM no longer compiles it, which takes up to twice the time.

    A missing cell (blank or a missing token) becomes null in the raw column.
    Dates, numbers, stages and move types are parsed from the twin directly,
    since no missing token parses as a valid value.
    """
    d = distinct_rows(raw) if distinct else raw
    names = TITLE_COLUMNS[spec.name]
    d = d.withColumn("_cells", strip_ws_each(F.array(*spec.value_cols)))
    d = d.withColumns({"_t_" + c: F.col("_cells")[i] for i, c in enumerate(spec.value_cols)})
    d = d.withColumn("_names", F.transform(F.array(*[_t(c) for c in names]), _title_of_present))
    d = d.withColumns({"_title_" + c: F.col("_names")[i] for i, c in enumerate(names)})
    return d.withColumns({c: F.when(~is_missing_trimmed(_t(c)), F.col(c)) for c in spec.value_cols})


def _t(c: str) -> Column:
    return F.col("_t_" + c)


def _present(c: str) -> Column:
    return _t(c).isNotNull() & ~is_missing_trimmed(_t(c))


def _title(c: str) -> Column:
    return F.col("_title_" + c).alias(c)


def _number(c: str) -> Column:
    return number_of_trimmed(_t(c)).alias(c)


# ---------------------------------------------------------------- transactions


def prepare_transactions(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct raw rows with every column normalised; nothing dropped yet."""
    d = _trimmed(raw, TRANSACTIONS, distinct)
    return d.select(
        "transaction_id",
        date_of_trimmed(_t("date")).alias("date"),
        "description",
        _number("amount"),
        F.when(_present("type"), F.lower(_t("type"))).alias("type"),
        map_category_synonyms(_title("category")).alias("category"),
        _title("account"),
        _title("payment_method"),
        _title("vendor"),
        F.coalesce(_title("is_recurring") == "Yes", F.lit(False)).alias("is_recurring"),
        *FILE_TAIL,
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """First row per transaction id in file order, then rows with a date and amount."""
    first = keep_first(prepare_transactions(raw, distinct=False), ["transaction_id"], ORDER_COLS)
    return first.filter(F.col("date").isNotNull() & F.col("amount").isNotNull()).select(
        CLEAN_TRANSACTION_COLS
    )


# ----------------------------------------------------------------------- leads


def prepare_sales(raw: DataFrame, distinct: bool = True) -> DataFrame:
    d = _trimmed(raw, SALES, distinct)
    return d.select(
        "lead_id",
        _title("customer_name"),
        _title("region"),
        _title("source"),
        map_stage(_t("stage")).alias("stage"),
        date_of_trimmed(_t("stage_date")).alias("stage_date"),
        _number("expected_value"),
        _number("actual_value"),
        _title("sales_rep"),
        "remarks",
        *FILE_TAIL,
    )


def sales_is_valid() -> Column:
    return F.col("stage").isNotNull() & F.col("stage_date").isNotNull()


def valid_sales(prepared: DataFrame) -> DataFrame:
    return prepared.filter(sales_is_valid())


def clean_sales(raw: DataFrame) -> DataFrame:
    """Valid observations only, then the first one per lead id in file order."""
    prepared = prepare_sales(raw, False)
    return keep_first(prepared, ["lead_id"], ORDER_COLS, where=sales_is_valid()).select(
        CLEAN_SALES_COLS
    )


# ----------------------------------------------------------------- stock moves


def prepare_inventory(raw: DataFrame, distinct: bool = True) -> DataFrame:
    d = _trimmed(raw, INVENTORY, distinct)
    return d.select(
        "move_id",
        date_of_trimmed(_t("date")).alias("date"),
        _title("product_name"),
        _title("product_category"),
        F.when(_present("move_type"), F.upper(_t("move_type"))).alias("move_type"),
        _number("quantity"),
        _number("unit_price"),
        _title("warehouse"),
        *FILE_TAIL,
    )


def inventory_is_valid() -> Column:
    return (
        F.col("date").isNotNull()
        & F.col("move_type").isin("IN", "OUT")
        & F.col("quantity").isNotNull()
        & (F.col("quantity") > 0)
    )


def valid_inventory(prepared: DataFrame) -> DataFrame:
    return prepared.filter(inventory_is_valid())


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Valid moves only, then the first one per move id in file order."""
    prepared = prepare_inventory(raw, False)
    return keep_first(prepared, ["move_id"], ORDER_COLS, where=inventory_is_valid()).select(
        CLEAN_INVENTORY_COLS
    )


CLEANERS = {
    "transactions": clean_transactions,
    "sales_funnel": clean_sales,
    "inventory": clean_inventory,
}
PREPARERS = {
    "transactions": prepare_transactions,
    "sales_funnel": prepare_sales,
    "inventory": prepare_inventory,
}


# --------------------------------------------------------------------- rejects


def feed_rejects(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every distinct raw row that cleaning removes, with the first rule it failed.

    Per feed, clean rows plus rejects equal distinct raw rows. The row each
    cleaner keeps per id is found from a per-id aggregate of the file-order
    key, which reads only the id, order and validity columns (a partial
    aggregate, so a hot id collapses map-side); the full parsing then runs
    once, on the rows matched back to their id.
    """
    id_col = spec.id_col
    valid = {
        "transactions": None,
        "sales_funnel": sales_is_valid(),
        "inventory": inventory_is_valid(),
    }[spec.name]
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    firsts = (
        PREPARERS[spec.name](raw, distinct=False)
        .groupBy(id_col)
        .agg(F.min(order if valid is None else F.when(valid, order)).alias("_first"))
        .withColumnRenamed(id_col, "_first_id")
    )
    prepared = PREPARERS[spec.name](raw)
    rows = prepared.join(firsts, prepared[id_col].eqNullSafe(F.col("_first_id")), "left")
    is_first = F.col("_first").isNotNull()
    for c in ORDER_COLS:
        is_first = is_first & F.col(c).eqNullSafe(F.col("_first." + c))
    if spec.name == "transactions":
        kept = is_first & F.col("date").isNotNull() & F.col("amount").isNotNull()
        reason = (
            F.when(~is_first, "duplicate_id")
            .when(F.col("date").isNull(), "bad_date")
            .otherwise("bad_amount")
        )
    elif spec.name == "sales_funnel":
        kept = is_first
        reason = (
            F.when(F.col("stage").isNull(), "bad_stage")
            .when(F.col("stage_date").isNull(), "bad_date")
            .otherwise("duplicate_id")
        )
    else:
        kept = is_first
        reason = (
            F.when(F.col("date").isNull(), "bad_date")
            .when(~F.coalesce(F.col("move_type").isin("IN", "OUT"), F.lit(False)), "bad_move_type")
            .when(
                F.col("quantity").isNull() | ~(F.col("quantity") > 0),
                "bad_quantity",
            )
            .otherwise("duplicate_id")
        )
    return rows.filter(~kept).select(
        F.lit(spec.name).alias("feed"),
        "file_name",
        "row_num",
        F.col(id_col).alias("record_id"),
        reason.alias("reason"),
    )


# -------------------------------------------------------------------- staging


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Write a staged table to a new folder and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _clean_and_stage(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """Store the clean feed as the current version of its staged table; readers never see half a version."""
    clean = CLEANERS[spec.name](read_feed(spark, data_dir, spec))
    staged = Warehouse(spark, stored_path(spark, data_dir, "staged-feeds"))
    staged.replace(spec.name, clean)
    return staged.current(spec.name, clean.schema)


def clean_transactions_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the finance feed and write it as a staged table."""
    return _clean_and_stage(spark, data_dir, TRANSACTIONS)


def clean_sales_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales-funnel feed and write it as a staged table."""
    return _clean_and_stage(spark, data_dir, SALES)


def clean_inventory_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stock-movement feed and write it as a staged table."""
    return _clean_and_stage(spark, data_dir, INVENTORY)


def quarantine_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by cleaning in all three feeds, written to a quarantine table."""
    parts = [feed_rejects(read_feed(spark, data_dir, s), s) for s in (TRANSACTIONS, SALES, INVENTORY)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stage_table(out, scratch_path(spark, "quarantine"))


def _row_digests(df: DataFrame) -> DataFrame:
    """128 bits per row that tell rows apart; empty text counts as null.

    The hash functions skip nulls, so the digest also covers which columns are null.
    """
    values = [
        F.when(F.col(f.name) != "", F.col(f.name)) if f.dataType.simpleString() == "string" else F.col(f.name)
        for f in df.schema.fields
    ]
    content = [*[v.isNull() for v in values], *values]
    return df.select(F.xxhash64(*content).alias("_a"), F.xxhash64(F.lit("second"), *content).alias("_b"))


def compared_rows(written: DataFrame, read: DataFrame) -> DataFrame:
    """One row: the rows of both sides, and how many written rows were not read back, counting copies.

    Only digests of the rows are shuffled, not the rows.
    """
    sides = _row_digests(written).withColumn("_w", F.lit(1)).unionByName(
        _row_digests(read).withColumn("_w", F.lit(0))
    )
    copies = sides.groupBy("_a", "_b").agg(
        F.count_if(F.col("_w") == 1).alias("_written"), F.count_if(F.col("_w") == 0).alias("_read")
    )
    total = copies.agg(
        F.sum("_written").alias("rows_written"),
        F.sum("_read").alias("rows_read"),
        F.sum(F.greatest(F.col("_written") - F.col("_read"), F.lit(0))).alias("mismatches"),
    )
    return total.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in total.columns])


def staged_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each clean feed as CSV, read it back with its schema and count mismatches.

    Empty text and null are one value on the CSV side, so both sides map
    empty strings to null before comparing; everything else must be equal.
    """
    from tallyhouse.sources.staged_csv import read_staged_csv, write_staged_csv

    root = scratch_path(spark, "staged-csv")
    parts = []
    for spec in (TRANSACTIONS, SALES, INVENTORY):
        clean = stage_table(CLEANERS[spec.name](read_feed(spark, data_dir, spec)), f"{root}/{spec.name}.parquet")
        handed_over = stored_path(spark, data_dir, f"staged-csv-{spec.name}")
        write_staged_csv(clean, handed_over)
        back = read_staged_csv(spark, handed_over, clean.schema)
        parts.append(compared_rows(clean, back).select(F.lit(spec.name).alias("feed"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
