"""What one application stores, the next one finds, merges into and replaces."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest
from rows import  TXN, lead, raw, txn

from tallyhouse.plans.catalog import publish_tables
from tallyhouse.plans.cleaning import clean_transactions, clean_transactions_feed, staged_csv_roundtrip
from tallyhouse.plans.warehouse import run_loads
from tallyhouse.session import scratch_path
from tallyhouse.sources.warehouse_store import Warehouse

FIRST = """
import sys
from pyspark.sql import SparkSession
from tallyhouse.plans.cleaning import clean_transactions_feed, staged_csv_roundtrip
from tallyhouse.plans.leads import upsert_lead_latest_stage
from tallyhouse.plans.price_history import product_price_history
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
spark = spark.config("spark.tallyhouse.storageDir", sys.argv[2]).getOrCreate()
for job in (clean_transactions_feed, staged_csv_roundtrip, upsert_lead_latest_stage, product_price_history):
    job(spark, sys.argv[1]).collect()
"""


@pytest.fixture()
def storage(spark, tmp_path):
    spark.conf.set("spark.tallyhouse.storageDir", f"{tmp_path}/stored")
    yield tmp_path
    spark.conf.unset("spark.tallyhouse.storageDir")


def test_catalog_tables_show_each_load_at_once(spark):
    wh = Warehouse(spark, scratch_path(spark, "published-test"))
    database = "shown_at_once"
    publish_tables(wh, database)
    for i in (1, 2):
        # A handle of its own, as another job would have.
        run_loads(Warehouse(spark, wh.root), {TXN.name: clean_transactions(raw(spark, TXN, [txn(transaction_id=f"T{i}")]))})
        assert spark.table(f"{database}.fact_transactions").count() == i
        assert spark.table(f"{database}.dim_vendor").count() == 1
