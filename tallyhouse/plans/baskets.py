"""Products that leave a warehouse together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.itemsets import numbered_baskets, top_itemsets
from tallyhouse.plans.inventory import Tables, moves_loaded
from tallyhouse.plans.warehouse import warehouse_tables

SIZES = (2, 3, 4)


def product_sets(t: Tables, n: int = 100) -> DataFrame:
    """The ``n`` sets of two, three and four products issued most often on one day from one warehouse.

    Ties go by the names of the products. ``basket_share`` is the share of all
    days and warehouses with an issue.
    """
    issued = moves_loaded(t).filter("move_type = 'OUT' and warehouse is not null and product_name is not null")
    baskets, names = numbered_baskets(issued, ["full_date", "warehouse"], "product_name")
    total = baskets.count()
    usual = names.orderBy(F.desc("baskets")).limit(n).agg(F.min("baskets")).first()[0] or 1
    rows = []
    for size in SIZES:
        found = top_itemsets(baskets, names, size, n, usual)
        rows += [(size, rank, numbers, count, count / total) for rank, (numbers, count) in enumerate(found, 1)]
        usual = found[-1][1] if found else 1
    schema = "set_size int, rank int, numbers array<bigint>, baskets bigint, basket_share double"
    sets = t["fact_inventory_moves"].sparkSession.createDataFrame(rows, schema)
    named = sets.withColumn("number", F.explode("numbers")).join(names.select("number", "product_name"), "number")
    return named.groupBy("set_size", "rank", "baskets", "basket_share").agg(
        F.sort_array(F.collect_list("product_name")).alias("products")
    ).select("set_size", "rank", "products", "baskets", "basket_share")


def products_issued_together(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The product sets most often issued together."""
    return product_sets(warehouse_tables(spark, data_dir), n)
