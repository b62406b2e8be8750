"""Workbook jobs: long-form cells with standardized headers, a header report, and the load into the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.plans import finance, inventory, sales
from tallyhouse.plans.cleaning import CLEANERS, stage_table
from tallyhouse.plans.warehouse import run_loads
from tallyhouse.session import scratch_path
from tallyhouse.sources.feeds import FEEDS, FeedSpec, read_table
from tallyhouse.sources.warehouse_store import Warehouse
from tallyhouse.sources.workbooks import (
    decode_workbooks,
    read_sheet_rows,
    workbook_cells,
    workbook_errors,
    workbook_headers,
)

#: Feed columns that a workbook may lack.
OPTIONAL_COLUMNS = ("remarks",)


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first sheet of every upload; unreadable files go to a quarantine table."""
    root = scratch_path(spark, "workbooks")
    decoded = stage_table(decode_workbooks(read_table(spark, data_dir, "raw_workbooks")), f"{root}/decoded")
    workbook_errors(decoded).write.parquet(f"{root}/quarantine")
    return workbook_cells(decoded)


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each header cell with its standardized name, collisions and whether the feed knows it."""
    decoded = decode_workbooks(read_table(spark, data_dir, "raw_workbooks"))
    h = workbook_headers(decoded)
    known = spark.createDataFrame(
        [(f.name, c) for f in FEEDS for c in f.value_cols], "feed string, column_name string"
    ).withColumn("known", F.lit(True))
    same = Window.partitionBy("path", "column_name")
    return (
        h.withColumn("collision", F.count(F.lit(1)).over(same) > 1)
        .join(F.broadcast(known), ["feed", "column_name"], "left")
        .select(
            "path",
            F.col("position").cast("int").alias("position"),
            "raw_header",
            "column_name",
            "collision",
            F.coalesce("known", F.lit(False)).alias("known"),
        )
    )


def feed_from_sheets(sheet_rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Sheet rows of one feed in the layout of its landing table."""
    return sheet_rows.filter((F.col("feed") == spec.name) & F.col("error").isNull()).select(
        *[F.col("cells")[c].alias(c) for c in spec.value_cols],
        F.col("path").alias("file_name"), F.col("received_at").alias("file_time"), "row_num",
    )


def load_uploads(wh: Warehouse, uploads: DataFrame, staging: str) -> dict[str, DataFrame]:
    """Decode, clean and load workbooks into ``wh``; returns the clean feeds.

    Files that can't be used are written to ``<staging>/quarantine`` with their
    error, and rows that break a rule of the warehouse go to its rejects.
    Loading the same workbooks again adds nothing.
    """
    required = {s.name: tuple(c for c in s.value_cols if c not in OPTIONAL_COLUMNS) for s in FEEDS}
    rows = stage_table(read_sheet_rows(uploads, required), f"{staging}/rows")
    rows.filter("error is not null").select("path", "feed", "error").write.parquet(f"{staging}/quarantine")
    clean = {
        s.name: stage_table(CLEANERS[s.name](feed_from_sheets(rows, s)), f"{staging}/{s.name}") for s in FEEDS
    }
    wh.append("load_rejects", run_loads(wh, clean))
    return clean


def loaded_from(wh: Warehouse, clean: dict[str, DataFrame]) -> DataFrame:
    """Every loaded fact row that came from ``clean``, with the sheet row it was read from."""
    t = wh.tables()
    facts = [
        ("fact_transactions", finance.transactions_loaded(t), "txn_id", "full_date", "txn_type", "vendor_name", "amount"),
        ("fact_sales_funnel", sales.leads_loaded(t), "lead_id", "stage_date", "stage", "customer_name", "expected_value"),
        ("fact_inventory_moves", inventory.moves_loaded(t), "move_id", "full_date", "move_type", "product_name", "unit_price"),
    ]
    parts = []
    for spec, (name, rows, record_id, date, kind, party, value) in zip(FEEDS, facts, strict=True):
        source = clean[spec.name].select(
            F.col(spec.id_col).alias("record_id"), F.col("file_name").alias("path"), "row_num"
        )
        named = rows.select(
            F.lit(name).alias("fact"), F.col(record_id).alias("record_id"), F.col(date).alias("full_date"),
            F.col(kind).alias("kind"), F.col(party).alias("name"), F.col(value).alias("value"),
        )
        parts.append(named.join(source, "record_id").select("fact", "record_id", *named.columns[2:], "path", "row_num"))
    return reduce(DataFrame.unionByName, parts)


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every uploaded workbook into a new warehouse and list what was loaded from where."""
    root = scratch_path(spark, "workbook-warehouse")
    wh = Warehouse(spark, root)
    clean = load_uploads(wh, read_table(spark, data_dir, "raw_workbooks"), f"{root}/_staged")
    return loaded_from(wh, clean)
