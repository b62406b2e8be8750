"""Take wrongly delivered files back out of a warehouse.

Only ids that occur in a withdrawn file can change. Their facts are removed,
and their rows in the other files are loaded as if they were new: a copy that
a withdrawn row had blocked now counts. Dimension members keep their ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import missing_to_null
from tallyhouse.plans.batch_loads import IDS, clean_batch, fact_views
from tallyhouse.plans.warehouse import loaded_warehouse, run_loads
from tallyhouse.session import checkpoint_root, scratch_path
from tallyhouse.sources.feeds import FEEDS, INVENTORY, SALES, TRANSACTIONS, read_feed
from tallyhouse.sources.warehouse_store import Warehouse

#: Per feed its fact, the fact's id, and the table of ids that earlier loads have seen.
TARGETS = {
    TRANSACTIONS.name: ("fact_transactions", "txn_id", "seen_transaction_ids"),
    SALES.name: ("fact_sales_funnel", "lead_id", "kept_lead_ids"),
    INVENTORY.name: ("fact_inventory_moves", "move_id", "kept_move_ids"),
}


def fullest_file(raw: DataFrame) -> str | None:
    """The file with the most distinct rows, the first by name among equals."""
    counts = raw.filter("file_name is not null").distinct().groupBy("file_name").count()
    top = counts.orderBy(F.desc("count"), "file_name").first()
    return top["file_name"] if top else None


def _changed_facts(before: DataFrame, after: DataFrame, fact: str, key: str, files: DataFrame) -> DataFrame:
    """Ids whose rows differ, with the outcome and the file behind the new row."""
    row = F.struct(*[c for c in before.columns if c != key])
    sides = before.select(F.col(key).alias("record_id"), F.lit(True).alias("old"), row.alias("row")).unionByName(
        after.select(F.col(key).alias("record_id"), F.lit(False).alias("old"), row.alias("row"))
    )
    both = sides.groupBy("record_id").agg(
        F.max(F.when(F.col("old"), F.col("row"))).alias("was"), F.max(F.when(~F.col("old"), F.col("row"))).alias("now")
    )
    outcome = F.when(F.col("now").isNull(), "removed").when(F.col("was").isNull(), "added").otherwise("replaced")
    return both.filter(~F.col("was").eqNullSafe(F.col("now"))).join(files, "record_id", "left").select(
        F.lit(fact).alias("fact"), "record_id", outcome.alias("outcome"),
        F.when(F.col("now").isNotNull(), F.col("file_name")).alias("new_file_name"),
    )


def withdraw_files(wh: Warehouse, raw: dict[str, DataFrame], files: list[str]) -> DataFrame:
    """Correct the facts as if ``files`` had never arrived; returns every fact row that this changes.

    ``raw`` maps feeds to the rows of all files that the warehouse holds. The
    corrected facts and a record of the withdrawn files, which later loads
    skip, are one commit.
    """
    checkpoint_root(wh.spark)
    withdrawn = F.coalesce(F.col("file_name").isin(files), F.lit(False))
    gone, left = {}, {}
    for spec in (s for s in FEEDS if s.name in raw):
        rows = raw[spec.name].withColumn("_id", missing_to_null(spec.id_col))
        gone[spec.name] = rows.filter(withdrawn & F.col("_id").isNotNull()).select("_id").distinct().checkpoint()
        left[spec.name] = rows.filter(~withdrawn).join(gone[spec.name], "_id", "left_semi").drop("_id")
    before = fact_views(wh.tables())
    with wh.transaction():
        for feed, ids in gone.items():
            fact, key, seen = TARGETS[feed]
            wh.rewrite(fact, wh.table(fact).join(ids, F.col(key) == F.col("_id"), "left_anti"))
            wh.rewrite(seen, wh.rows(seen, IDS).join(ids, F.col("record_id") == F.col("_id"), "left_anti"))
        clean = clean_batch(wh, left)
        wh.append_rows("load_rejects_incremental", run_loads(wh, clean))
        names = wh.spark.createDataFrame([(feed, f) for feed in raw for f in files], "feed string, file_name string")
        wh.record_loaded_files(names)
    after = fact_views(wh.tables())
    changed, ids_of = [], {s.name: s.id_col for s in FEEDS}
    for feed, ids in gone.items():
        fact, key, _ = TARGETS[feed]
        was, now = (side[fact].join(ids, F.col(key) == F.col("_id"), "left_semi") for side in (before, after))
        source = clean[feed].select(F.col(ids_of[feed]).alias("record_id"), "file_name")
        changed.append(_changed_facts(was, now, fact, key, source))
    return reduce(DataFrame.unionByName, changed)


def withdraw_feed_files(spark: SparkSession, data_dir: str, files: list[str] | None = None) -> DataFrame:
    """Withdraw ``files``, by default the fullest of each feed, from a branch of the loaded warehouse."""
    raw = {s.name: read_feed(spark, data_dir, s) for s in FEEDS}
    if files is None:
        files = [f for f in map(fullest_file, raw.values()) if f is not None]
    wh = loaded_warehouse(spark, data_dir).branch(scratch_path(spark, "warehouse-corrected"))
    return withdraw_files(wh, raw, files)
