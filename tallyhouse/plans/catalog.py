"""The star schema as named catalog tables, for analysts and BI tools.

Each table is an external Parquet table over the warehouse's own files, with one
partition per committed batch. Nothing is copied. Once published, each later
write to the warehouse shows at once, and one that never committed stays invisible.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.warehouse import loaded_warehouse
from tallyhouse.schemas import TABLES
from tallyhouse.sources.warehouse_store import Warehouse


def publish_tables(wh: Warehouse, database: str) -> None:
    """Create the nine tables in ``database`` where absent, with all rows stored now and later."""
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/_catalog'")
    for name, schema in TABLES.items():
        table = f"`{database}`.`{name}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, load_batch string) USING parquet"
            f" PARTITIONED BY (load_batch) LOCATION '{wh.root}/{name}'"
        )
    wh.publish_in(database)


def column_report(spark: SparkSession, database: str) -> DataFrame:
    """Rows and nulls of every published column, in one pass per table."""
    reports = []
    for name, schema in TABLES.items():
        counts = spark.table(f"`{database}`.`{name}`").agg(
            F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"n_{c}") for c in schema.fieldNames()]
        )
        columns = F.array(*[
            F.struct(
                F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col("row_count"),
                (F.col("row_count") - F.col(f"n_{c}")).alias("null_rows"),
            )
            for i, c in enumerate(schema.fieldNames(), 1)
        ])
        reports.append(counts.select(F.lit(name).alias("table_name"), F.inline(columns)))
    return reduce(DataFrame.unionByName, reports)


def publish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the loaded warehouse as catalog tables and describe their columns."""
    wh = loaded_warehouse(spark, data_dir)
    database = "warehouse_" + wh.root.rsplit("-", 1)[-1]
    publish_tables(wh, database)
    return column_report(spark, database)
