"""Watches over arriving files: bursts of payments, stalled leads and overdrawn accounts.

Results depend on the files alone, not on how micro-batches divide them or when
a stream restarts. As in ``streaming.jobs``, a micro-batch is one commit, and a
replay of it is skipped.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import fits_decimal
from tallyhouse.plans.cleaning import prepare_transactions
from tallyhouse.plans.finance import account_readings
from tallyhouse.plans.leads import LEAD_TABLE, combine_lead_tables, merge_lead_states, valid_observations
from tallyhouse.schemas import MONEY, WIDTHS, struct
from tallyhouse.sources.feeds import ORDER_COLS, SALES, TRANSACTIONS
from tallyhouse.sources.warehouse_store import Warehouse
from tallyhouse.streaming.jobs import first_ever, raw_schema, read_landing, start_stream


def expense_stream(spark: SparkSession, landing: str, files_per_trigger: int | None) -> DataFrame:
    """The expenses that a load would take from arriving files: first row per id, then the rules of the fact."""
    rows = prepare_transactions(read_landing(spark, landing, raw_schema(TRANSACTIONS), files_per_trigger), distinct=False)
    firsts = first_ever(
        rows.select("transaction_id", "date", "amount", "type", "vendor", "account", *ORDER_COLS), "transaction_id"
    )

    def within(column: str, width: str) -> Column:
        return F.when(F.length(column) <= WIDTHS[width], F.col(column))

    return firsts.filter(
        (F.col("type") == "expense") & F.col("date").isNotNull() & fits_decimal("amount", 12, 2)
        & within("transaction_id", "txn_id").isNotNull()
    ).select(
        F.col("transaction_id").alias("txn_id"), F.col("date").alias("full_date"),
        F.round("amount", 2).cast(MONEY).alias("amount"),
        within("vendor", "vendor_name").alias("vendor_name"), within("account", "account_name").alias("account_name"),
        "file_time",
    )


# -------------------------------------------------------------- payment bursts

BURSTS = struct(
    "vendor_name string, first_date date, last_date date, payments bigint, total_amount decimal(22,2)"
)


def join_bursts(parts: DataFrame, gap_days: int = 1) -> DataFrame:
    """One row for all rows of a vendor whose days lie at most ``gap_days`` apart.

    Rows that came out of an earlier join can be joined again with new ones.
    """
    by_day = Window.partitionBy("vendor_name").orderBy("first_date", "last_date", "payments", "total_amount")
    reached = F.max("last_date").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = (F.col("first_date") > F.date_add(reached, gap_days)).cast("int")
    in_burst = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = parts.withColumn("begins", F.coalesce(begins, F.lit(0))).withColumn("burst", F.sum("begins").over(in_burst))
    return numbered.groupBy("vendor_name", "burst").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("payments").cast("bigint").alias("payments"), F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
    ).drop("burst")


def start_bursts_stream(
    spark: SparkSession, landing: str, checkpoint: str, state_root: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Group each vendor's payments into bursts of neighbouring days.

    A micro-batch adds its own bursts. Those that a late payment extends or
    connects become one wherever parts are merged.
    """
    wh = Warehouse(spark, state_root)

    def write(expenses: DataFrame, tag: str) -> None:
        days = expenses.filter("vendor_name is not null").groupBy("vendor_name", "full_date").agg(
            F.count(F.lit(1)).alias("payments"), F.sum(F.abs("amount")).cast("decimal(22,2)").alias("total_amount")
        )
        part = days.select("vendor_name", F.col("full_date").alias("first_date"), F.col("full_date").alias("last_date"),
                           "payments", "total_amount")
        wh.add_part("payment_bursts", join_bursts(part), join_bursts, tag)

    return start_stream(expense_stream(spark, landing, files_per_trigger), wh, write, checkpoint, "payment_burst_watch")


def payment_bursts(wh: Warehouse, least: int = 3) -> DataFrame:
    """Bursts of at least ``least`` payments."""
    return wh.merged("payment_bursts", BURSTS, join_bursts).filter(F.col("payments") >= least)


# --------------------------------------------------------------- stalled leads

OPEN_STAGES = ("Lead", "Qualified", "Proposal")
CLOCK = struct("file_time timestamp_ntz")
STALLED = struct(
    "lead_id string, stage string, stage_date date, reported_at timestamp_ntz, sales_rep string, "
    "expected_value decimal(38,10)"
)


def _find_stalled(leads: DataFrame, rows: DataFrame, before, idle_days: int) -> DataFrame:
    """Leads found stalled as the files of ``rows`` arrive, one file time after the other.

    ``leads`` is the lead table up to ``before``, the last file time (null at the
    start). A lead without news is only looked at when its time runs out, so
    most of the table is skipped by the range of its stage dates.
    """
    times = sorted(r[0] for r in rows.select("file_time").distinct().collect())
    if not times:
        return rows.sparkSession.createDataFrame([], STALLED)
    news = valid_observations(rows)
    current = F.struct("stage_date", *ORDER_COLS, "stage", "sales_rep", "expected_value")
    arrived = news.groupBy("lead_id", F.col("file_time").alias("since")).agg(F.max(current).alias("current"))
    due = F.date_add("stage_date", idle_days) < F.lit(times[-1]).cast("date")
    if before is not None:
        due = due & (F.date_add("stage_date", idle_days) >= F.lit(before).cast("date"))
    heard = arrived.select("lead_id").distinct()
    known = leads.join(heard, "lead_id", "left_semi").unionByName(leads.filter(due).join(heard, "lead_id", "left_anti"))
    known = known.select("lead_id", F.lit(None).cast("timestamp_ntz").alias("since"), current.alias("current"))
    # One row per lead and file time, so windows stay short.
    by_time = Window.partitionBy("lead_id").orderBy(F.col("since").asc_nulls_first())
    spans = known.unionByName(arrived).select(
        "lead_id", "since", F.lead("since").over(by_time).alias("until"), F.max("current").over(by_time).alias("current")
    )
    # The first file time on or after each day, by the day's distance from the first one.
    begin = times[0].date()
    days = [begin + dt.timedelta(d) for d in range((times[-1].date() - begin).days + 1)]
    next_times = F.lit([times[bisect_left(times, dt.datetime.combine(d, dt.time()))] for d in days]).cast("array<timestamp_ntz>")
    overdue = F.datediff(F.date_add("current.stage_date", idle_days + 1), F.lit(begin))
    reported = F.greatest("since", F.get(next_times, F.greatest(overdue, F.lit(0))))
    return spans.filter(overdue < len(days)).withColumn("reported_at", reported).filter(
        (F.col("until").isNull() | (F.col("reported_at") < F.col("until"))) & F.col("current.stage").isin(*OPEN_STAGES)
    ).select(
        "lead_id", "current.stage", "current.stage_date", "reported_at", "current.sales_rep", "current.expected_value"
    )


def _last_time(wh: Warehouse):
    row = wh.current("lead_clock", CLOCK).first()
    return row.file_time if row else None


def start_stalled_leads_stream(
    spark: SparkSession, landing: str, checkpoint: str, state_root: str, files_per_trigger: int | None = None, idle_days: int = 60
) -> StreamingQuery:
    """Report each open lead that has stood in one stage for more than ``idle_days``.

    Files of one time arrive together. The last file time of a micro-batch may
    go on in the next, so its rows wait until a later file comes.
    """
    wh = Warehouse(spark, state_root)

    def write(batch: DataFrame, tag: str) -> None:
        rows = wh.current("waiting_leads", raw_schema(SALES)).unionByName(batch).checkpoint(eager=True)
        latest = rows.agg(F.max("file_time")).first()[0]
        ready = rows.filter(F.col("file_time") < F.lit(latest).cast("timestamp_ntz"))
        times = ready.agg(F.max("file_time")).first()[0]
        if times is not None:
            leads = wh.merged("watched_leads", LEAD_TABLE, combine_lead_tables)
            wh.append_rows("stalled_leads", _find_stalled(leads, ready, _last_time(wh), idle_days), tag)
            wh.add_part("watched_leads", merge_lead_states(None, valid_observations(ready)), combine_lead_tables, tag)
            wh.replace("lead_clock", spark.createDataFrame([(times,)], CLOCK), tag)
        wh.replace("waiting_leads", rows.filter(F.col("file_time") == F.lit(latest).cast("timestamp_ntz")), tag)

    stream = read_landing(spark, landing, raw_schema(SALES), files_per_trigger)
    return start_stream(stream, wh, write, checkpoint, "stalled_lead_watch")


def stalled_leads(wh: Warehouse, idle_days: int = 60) -> DataFrame:
    """Every lead, stage and stage date ever found stalled, with the first report of it."""
    leads = wh.merged("watched_leads", LEAD_TABLE, combine_lead_tables)
    last = _find_stalled(leads, wh.current("waiting_leads", raw_schema(SALES)), _last_time(wh), idle_days)
    first = F.min(F.struct("reported_at", "sales_rep", "expected_value")).alias("first")
    found = wh.rows("stalled_leads", STALLED).unionByName(last).groupBy("lead_id", "stage", "stage_date").agg(first)
    return found.select("lead_id", "stage", "stage_date", "first.*")


# ---------------------------------------------------------- overdrawn accounts

READING = struct(
    "file_name string, row_num bigint, account_name string, balance_date date, balance decimal(38,10), file_time timestamp_ntz"
)
EXPENSE = struct("txn_id string, full_date date, amount decimal(12,2), account_name string, file_time timestamp_ntz")
SIDE = struct("side string, file_time timestamp_ntz")
RAW_READING = struct(
    "account string, date string, balance string, file_name string, file_time timestamp_ntz, row_num bigint"
)
OVERDRAFT_COLS = ["file_name", "row_num", "account_name", "balance_date", "balance", "txn_id", "full_date", "amount"]


def _explained(readings: DataFrame, expenses: DataFrame, days_before: int, days_apart: int) -> DataFrame:
    """Readings with the expenses of their account in the days before, if both arrived near each other."""
    days = F.transform(F.sequence(F.lit(0), F.lit(days_before)), lambda d: F.date_sub("balance_date", d))
    spent = expenses.withColumnRenamed("file_time", "spent_time")
    apart = F.expr(f"INTERVAL '{days_apart}' DAY")
    return readings.withColumn("full_date", F.explode(days)).join(spent, ["account_name", "full_date"]).filter(
        (F.col("spent_time") <= F.col("file_time") + apart) & (F.col("file_time") <= F.col("spent_time") + apart)
    ).select(*OVERDRAFT_COLS)


def start_overdraft_stream(
    spark: SparkSession, transactions: str, balances: str, checkpoint: str, state_root: str,
    files_per_trigger: int | None = None, days_before: int = 3, days_apart: int = 60,
) -> StreamingQuery:
    """Match overdrawn balances with the expenses just before them, from two landing folders.

    Rows of each side wait for the other. They are forgotten once the other
    side's files have passed the time in which a match could still arrive.
    """
    wh = Warehouse(spark, state_root)
    raw = read_landing(spark, balances, RAW_READING, files_per_trigger)
    readings = account_readings(raw).select(
        F.lit("balance").alias("side"), "file_time",
        F.struct("file_name", "row_num", "account_name", F.col("full_date").alias("balance_date"), "balance", "file_time")
        .alias("reading"), F.lit(None).cast(EXPENSE).alias("expense"),
    )
    expenses = expense_stream(spark, transactions, files_per_trigger).select(
        F.lit("expense").alias("side"), "file_time", F.lit(None).cast(READING).alias("reading"),
        F.struct(*EXPENSE.fieldNames()).alias("expense"),
    )

    def write(batch: DataFrame, tag: str) -> None:
        rows = batch.checkpoint(eager=True)
        new_readings = rows.filter("side = 'balance' and reading.balance < 0").select("reading.*").distinct()
        new_expenses = rows.filter("side = 'expense' and expense.account_name is not null").select("expense.*")
        old_readings, old_expenses = wh.current("open_readings", READING), wh.current("open_expenses", EXPENSE)
        all_readings = old_readings.unionByName(new_readings).distinct()
        found = _explained(all_readings, new_expenses, days_before, days_apart).unionByName(
            _explained(new_readings, old_expenses, days_before, days_apart)
        )
        wh.append_rows("overdraft_expenses", found, tag)
        seen = wh.current("overdraft_clock", SIDE).unionByName(rows.select("side", "file_time"))
        clock = {r[0]: r[1] for r in seen.groupBy("side").agg(F.max("file_time")).collect()}
        apart = F.expr(f"INTERVAL '{days_apart}' DAY")

        def waiting(side: DataFrame, other: str) -> DataFrame:
            return side.filter(F.col("file_time") + apart >= F.lit(clock[other]).cast("timestamp_ntz")) if other in clock else side

        wh.replace("open_readings", waiting(all_readings, "expense"), tag)
        wh.replace("open_expenses", waiting(old_expenses.unionByName(new_expenses), "balance"), tag)
        wh.replace("overdraft_clock", spark.createDataFrame(list(clock.items()), SIDE), tag)

    return start_stream(readings.unionByName(expenses), wh, write, checkpoint, "overdraft_watch")


def overdraft_expenses(wh: Warehouse) -> DataFrame:
    """Each overdrawn reading with each expense just before it, once."""
    schema = struct(
        "file_name string, row_num bigint, account_name string, balance_date date, balance decimal(38,10), "
        "txn_id string, full_date date, amount decimal(12,2)"
    )
    return wh.rows("overdraft_expenses", schema).distinct()
