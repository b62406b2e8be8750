"""Raw landing feeds: one table per feed, one row per exported spreadsheet row.

Every feed table carries the value columns (text as typed) plus ``file_name``,
``file_time`` and ``row_num``. Those three give the total *file order*
(file_time, file_name, row_num) that "first" means throughout the jobs, and
``(file_name, row_num)`` identifies a delivered row: rows equal in both are
copies of one row that landed twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


FILE_COLS = ("file_name", "file_time", "row_num")
ORDER_COLS = ("file_time", "file_name", "row_num")
ROW_KEY = ("file_name", "row_num")


@dataclass(frozen=True)
class FeedSpec:
    name: str  # feed label used in reports
    table: str  # raw landing table
    id_col: str  # business id
    date_col: str  # business date
    value_cols: tuple[str, ...]  # columns of the exported sheet, in sheet order


TRANSACTIONS = FeedSpec(
    "transactions",
    "raw_transactions",
    "transaction_id",
    "date",
    (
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
    ),
)
SALES = FeedSpec(
    "sales_funnel",
    "raw_leads",
    "lead_id",
    "stage_date",
    (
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
    ),
)
INVENTORY = FeedSpec(
    "inventory",
    "raw_stock_moves",
    "move_id",
    "date",
    (
        "move_id",
        "date",
        "product_name",
        "product_category",
        "move_type",
        "quantity",
        "unit_price",
        "warehouse",
    ),
)
FEEDS = (TRANSACTIONS, SALES, INVENTORY)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_feed(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    """The raw feed table, all rows (repeats included).

    A file with a single row group is a single split. Callers with few such
    files can set ``spark.tallyhouse.feedPartitions`` to deal the rows out to
    that many tasks first.
    """
    raw = read_table(spark, data_dir, spec.table)
    partitions = spark.conf.get("spark.tallyhouse.feedPartitions", None)
    return raw.repartition(int(partitions)) if partitions else raw


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per delivered row: exact repeats (same file and row number) once.

    Runs as a partial + final hash aggregate, so even a row repeated millions
    of times collapses map-side before the shuffle.
    """
    return raw.dropDuplicates(list(ROW_KEY))
