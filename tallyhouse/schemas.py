"""Warehouse table layouts: six dimensions and three facts (a star schema).

Widths and required columns are enforced by the loaders (Parquet has no
constraints), so every width here is also a rule in ``plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DIM_DATE = _s(
    ("date_id", LongType()),
    ("full_date", DateType()),
    ("year_num", IntegerType()),
    ("month_num", IntegerType()),
    ("day_num", IntegerType()),
    ("month_name", StringType()),
    ("yearmonth", StringType()),
)
DIM_CATEGORY = _s(
    ("category_id", LongType()), ("category_name", StringType()), ("category_type", StringType())
)
DIM_VENDOR = _s(("vendor_id", LongType()), ("vendor_name", StringType()))
DIM_ACCOUNT = _s(
    ("account_id", LongType()), ("account_name", StringType()), ("account_type", StringType())
)
DIM_CUSTOMER = _s(
    ("customer_id", LongType()),
    ("customer_name", StringType()),
    ("region", StringType()),
    ("customer_type", StringType()),
)
DIM_PRODUCT = _s(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("product_category", StringType()),
    ("unit_price", MONEY),
)
FACT_TRANSACTIONS = _s(
    ("txn_id", StringType()),
    ("date_id", LongType()),
    ("account_id", LongType()),
    ("category_id", LongType()),
    ("vendor_id", LongType()),
    ("description", StringType()),
    ("amount", MONEY),
    ("txn_type", StringType()),
    ("payment_method", StringType()),
    ("is_recurring", BooleanType()),
    ("created_at", TimestampType()),
)
FACT_SALES_FUNNEL = _s(
    ("lead_id", StringType()),
    ("customer_id", LongType()),
    ("source", StringType()),
    ("stage", StringType()),
    ("stage_date", DateType()),
    ("expected_value", MONEY),
    ("actual_value", MONEY),
    ("sales_rep", StringType()),
    ("created_at", TimestampType()),
)
FACT_INVENTORY_MOVES = _s(
    ("move_id", StringType()),
    ("product_id", LongType()),
    ("date_id", LongType()),
    ("quantity", IntegerType()),
    ("move_type", StringType()),
    ("unit_price", MONEY),
    ("warehouse", StringType()),
    ("created_at", TimestampType()),
)
LOAD_REJECTS = _s(
    ("fact", StringType()),
    ("record_id", StringType()),
    ("file_name", StringType()),
    ("row_num", LongType()),
    ("reason", StringType()),
)

DIMENSIONS = {
    "dim_date": DIM_DATE,
    "dim_category": DIM_CATEGORY,
    "dim_vendor": DIM_VENDOR,
    "dim_account": DIM_ACCOUNT,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
}
FACTS = {
    "fact_transactions": FACT_TRANSACTIONS,
    "fact_sales_funnel": FACT_SALES_FUNNEL,
    "fact_inventory_moves": FACT_INVENTORY_MOVES,
}
TABLES = {**DIMENSIONS, **FACTS}
SIDE_TABLES = {"load_rejects": LOAD_REJECTS}

# Declared text widths (characters) of the warehouse columns.
WIDTHS = {
    "txn_id": 30,
    "lead_id": 30,
    "move_id": 30,
    "description": 255,
    "payment_method": 50,
    "source": 100,
    "sales_rep": 100,
    "warehouse": 100,
    "account_name": 100,
    "category_name": 100,
    "vendor_name": 150,
    "customer_name": 150,
    "region": 100,
    "product_name": 150,
}

# Natural (business) key of each table.
NATURAL_KEYS = {
    "dim_date": ["full_date"],
    "dim_category": ["category_name"],
    "dim_vendor": ["vendor_name"],
    "dim_account": ["account_name"],
    "dim_customer": ["customer_name", "region"],
    "dim_product": ["product_name"],
    "fact_transactions": ["txn_id"],
    "fact_sales_funnel": ["lead_id"],
    "fact_inventory_moves": ["move_id"],
}
SURROGATE_IDS = {
    "dim_date": "date_id",
    "dim_category": "category_id",
    "dim_vendor": "vendor_id",
    "dim_account": "account_id",
    "dim_customer": "customer_id",
    "dim_product": "product_id",
}


def struct(spec: str) -> StructType:
    """A StructType from ``"name type, name type"`` text, without needing a session."""
    import re

    from pyspark.sql.types import DoubleType, TimestampNTZType

    simple = {
        "string": StringType(),
        "bigint": LongType(),
        "int": IntegerType(),
        "date": DateType(),
        "timestamp": TimestampType(),
        "timestamp_ntz": TimestampNTZType(),
        "boolean": BooleanType(),
        "double": DoubleType(),
    }
    fields = []
    for name, kind in re.findall(r"(\w+)\s+(decimal\(\d+,\s*\d+\)|\w+)", spec):
        if kind.startswith("decimal"):
            p, s = re.findall(r"\d+", kind)
            dtype = DecimalType(int(p), int(s))
        else:
            dtype = simple[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)
