"""Reference SQL (DuckDB dialect) for the core jobs, used to test the Spark plans.

The statements state what the cleaning, the first warehouse load and the
main reports return, written independently of the Spark code: row_number()
windows for keep-first, CASE expressions for the constraints, plain GROUP BY
for the reports. They run over the raw feed tables registered as views under
their own names (raw_transactions, raw_leads, raw_stock_moves).
"""

from __future__ import annotations

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '#N/A')"
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_ISO = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}(:\d{1,2}(\.\d+)?)?)?$"


def _trim(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {_trim(c)} NOT IN {_TOKENS})"


def _keep(c: str) -> str:
    return f"CASE WHEN {_present(c)} THEN {c} END"


def _title(c: str) -> str:
    t = _trim(c)
    runs = rf"regexp_extract_all({t}, '\p{{L}}+|[^\p{{L}}]+')"
    cap = r"lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END"
    return f"CASE WHEN {_present(c)} THEN array_to_string(list_transform({runs}, {cap}), '') END"


def _date(c: str) -> str:
    t = _trim(c)
    return (
        "COALESCE("
        f"CASE WHEN regexp_matches({t}, '{_ISO}') THEN "
        rf"try_strptime(regexp_extract({t}, '^(\d{{4}}-\d{{1,2}}-\d{{1,2}})', 1), '%Y-%m-%d')::DATE END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN try_strptime({t}, '%d/%m/%Y')::DATE END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN try_strptime({t}, '%m/%d/%Y')::DATE END, "
        rf"CASE WHEN regexp_matches({t}, '^\d{{1,2}}\.\d{{1,2}}\.\d{{4}}$') THEN try_strptime({t}, '%d.%m.%Y')::DATE END)"
    )


def _number(c: str) -> str:
    t = _trim(c)
    return f"CASE WHEN regexp_matches({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DECIMAL(38,10)) END"


_ORDER = "file_time, file_name, row_num"

CLEAN_FEEDS_SQL = f"""
txn_norm AS (
  SELECT {_keep('transaction_id')} AS transaction_id,
         {_date('date')} AS date,
         {_keep('description')} AS description,
         {_number('amount')} AS amount,
         CASE WHEN {_present('type')} THEN lower({_trim('type')}) END AS type,
         CASE WHEN {_title('category')} = 'Grocery' THEN 'Groceries' ELSE {_title('category')} END AS category,
         {_title('account')} AS account,
         {_title('payment_method')} AS payment_method,
         {_title('vendor')} AS vendor,
         coalesce({_title('is_recurring')} = 'Yes', false) AS is_recurring,
         file_time, file_name, row_num
  FROM (SELECT DISTINCT * FROM raw_transactions)),
clean_transactions AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) AS _rn FROM txn_norm)
  WHERE _rn = 1 AND date IS NOT NULL AND amount IS NOT NULL),
lead_norm AS (
  SELECT {_keep('lead_id')} AS lead_id,
         {_title('customer_name')} AS customer_name,
         {_title('region')} AS region,
         {_title('source')} AS source,
         CASE lower({_trim('stage')}) WHEN 'lead' THEN 'Lead' WHEN 'qualified' THEN 'Qualified'
              WHEN 'proposal' THEN 'Proposal' WHEN 'closed won' THEN 'Closed Won'
              WHEN 'closed lost' THEN 'Closed Lost' END AS stage,
         {_date('stage_date')} AS stage_date,
         {_number('expected_value')} AS expected_value,
         {_number('actual_value')} AS actual_value,
         {_title('sales_rep')} AS sales_rep,
         {_keep('remarks')} AS remarks,
         file_time, file_name, row_num
  FROM (SELECT DISTINCT * FROM raw_leads)),
clean_sales AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY {_ORDER}) AS _rn
    FROM lead_norm WHERE stage IS NOT NULL AND stage_date IS NOT NULL)
  WHERE _rn = 1),
move_norm AS (
  SELECT {_keep('move_id')} AS move_id,
         {_date('date')} AS date,
         {_title('product_name')} AS product_name,
         {_title('product_category')} AS product_category,
         CASE WHEN {_present('move_type')} THEN upper({_trim('move_type')}) END AS move_type,
         {_number('quantity')} AS quantity,
         {_number('unit_price')} AS unit_price,
         {_title('warehouse')} AS warehouse,
         file_time, file_name, row_num
  FROM (SELECT DISTINCT * FROM raw_stock_moves)),
clean_inventory AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY {_ORDER}) AS _rn
    FROM move_norm
    WHERE date IS NOT NULL AND move_type IN ('IN', 'OUT') AND quantity IS NOT NULL AND quantity > 0)
  WHERE _rn = 1)"""

REJECTS_SQL = f"""WITH {CLEAN_FEEDS_SQL},
txn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) AS _rn FROM txn_norm),
lead_ranked AS (
  SELECT *, CASE WHEN stage IS NOT NULL AND stage_date IS NOT NULL THEN
              row_number() OVER (PARTITION BY lead_id, stage IS NOT NULL AND stage_date IS NOT NULL
                                 ORDER BY {_ORDER}) END AS _rn
  FROM lead_norm),
move_ranked AS (
  SELECT *, CASE WHEN date IS NOT NULL AND move_type IN ('IN', 'OUT') AND quantity > 0 THEN
              row_number() OVER (PARTITION BY move_id,
                                 date IS NOT NULL AND move_type IN ('IN', 'OUT') AND quantity > 0
                                 ORDER BY {_ORDER}) END AS _rn
  FROM move_norm)
SELECT * FROM (
  SELECT 'transactions' AS feed, file_name, row_num, transaction_id AS record_id,
         CASE WHEN _rn > 1 THEN 'duplicate_id' WHEN date IS NULL THEN 'bad_date'
              WHEN amount IS NULL THEN 'bad_amount' END AS reason
  FROM txn_ranked
  UNION ALL
  SELECT 'sales_funnel', file_name, row_num, lead_id,
         CASE WHEN stage IS NULL THEN 'bad_stage' WHEN stage_date IS NULL THEN 'bad_date'
              WHEN _rn > 1 THEN 'duplicate_id' END
  FROM lead_ranked
  UNION ALL
  SELECT 'inventory', file_name, row_num, move_id,
         CASE WHEN date IS NULL THEN 'bad_date' WHEN move_type IS NULL OR move_type NOT IN ('IN', 'OUT') THEN 'bad_move_type'
              WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' WHEN _rn > 1 THEN 'duplicate_id' END
  FROM move_ranked)
WHERE reason IS NOT NULL"""

LOADED_FACTS_SQL = f"""{CLEAN_FEEDS_SQL},
txn_loaded AS (
  SELECT transaction_id AS txn_id, date AS full_date,
         CASE WHEN length(account) <= 100 THEN account END AS account_name,
         CASE WHEN length(category) <= 100 THEN category END AS category_name,
         CASE WHEN length(vendor) <= 150 THEN vendor END AS vendor_name,
         substr(description, 1, 255) AS description,
         round(amount, 2)::DECIMAL(12,2) AS amount,
         CASE WHEN type = 'income' THEN 'Income' ELSE 'Expense' END AS txn_type,
         substr(payment_method, 1, 50) AS payment_method,
         is_recurring
  FROM clean_transactions
  WHERE transaction_id IS NOT NULL AND length(transaction_id) <= 30
    AND type IN ('income', 'expense') AND abs(round(amount, 2)) < 10000000000),
lead_loaded AS (
  SELECT lead_id,
         CASE WHEN customer_name IS NOT NULL AND region IS NOT NULL AND length(customer_name) <= 150
                   AND length(region) <= 100 THEN customer_name END AS customer_name,
         CASE WHEN customer_name IS NOT NULL AND region IS NOT NULL AND length(customer_name) <= 150
                   AND length(region) <= 100 THEN region END AS region,
         substr(source, 1, 100) AS source, stage, stage_date,
         round(expected_value, 2)::DECIMAL(12,2) AS expected_value,
         round(actual_value, 2)::DECIMAL(12,2) AS actual_value,
         substr(sales_rep, 1, 100) AS sales_rep
  FROM clean_sales
  WHERE lead_id IS NOT NULL AND length(lead_id) <= 30
    AND coalesce(abs(round(expected_value, 2)) < 10000000000, true)
    AND coalesce(abs(round(actual_value, 2)) < 10000000000, true)),
product_first AS (
  SELECT product_name, coalesce(product_category, 'Unknown') AS product_category,
         CASE WHEN abs(round(unit_price, 2)) < 10000000000 THEN round(unit_price, 2)::DECIMAL(12,2) END AS unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY {_ORDER}) AS _rn
        FROM clean_inventory WHERE product_name IS NOT NULL AND length(product_name) <= 150)
  WHERE _rn = 1),
move_loaded AS (
  SELECT move_id, date AS full_date, product_name,
         round(quantity, 0)::INTEGER AS quantity, move_type,
         CASE WHEN abs(round(unit_price, 2)) < 10000000000 THEN round(unit_price, 2)::DECIMAL(12,2) END AS unit_price,
         substr(warehouse, 1, 100) AS warehouse
  FROM clean_inventory
  WHERE move_id IS NOT NULL AND length(move_id) <= 30
    AND product_name IS NOT NULL AND length(product_name) <= 150
    AND round(quantity, 0) <= 2147483647)"""

_CLEAN_TAIL = "file_time, file_name, row_num"

CLEAN_TRANSACTIONS_FEED_SQL = f"""WITH {CLEAN_FEEDS_SQL}
SELECT transaction_id, date, description, amount, type, category, account, payment_method,
       vendor, is_recurring, {_CLEAN_TAIL}
FROM clean_transactions"""

CLEAN_SALES_FEED_SQL = f"""WITH {CLEAN_FEEDS_SQL}
SELECT lead_id, customer_name, region, source, stage, stage_date, expected_value, actual_value,
       sales_rep, remarks, {_CLEAN_TAIL}
FROM clean_sales"""

CLEAN_INVENTORY_FEED_SQL = f"""WITH {CLEAN_FEEDS_SQL}
SELECT move_id, date, product_name, product_category, move_type, quantity, unit_price,
       warehouse, {_CLEAN_TAIL}
FROM clean_inventory"""

LOAD_TRANSACTIONS_FACT_SQL = f"WITH {LOADED_FACTS_SQL}\nSELECT * FROM txn_loaded"
LOAD_SALES_FACT_SQL = f"WITH {LOADED_FACTS_SQL}\nSELECT * FROM lead_loaded"
LOAD_INVENTORY_FACT_SQL = f"WITH {LOADED_FACTS_SQL}\nSELECT * FROM move_loaded"

MONTHLY_CASHFLOW_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT year(full_date)::INTEGER AS year_num, month(full_date)::INTEGER AS month_num,
       strftime(full_date, '%Y-%m') AS yearmonth,
       SUM(CASE WHEN txn_type = 'Income' THEN amount ELSE 0 END)::DECIMAL(22,2) AS total_income,
       SUM(CASE WHEN txn_type = 'Expense' THEN abs(amount) ELSE 0 END)::DECIMAL(22,2) AS total_expense,
       (SUM(CASE WHEN txn_type = 'Income' THEN amount ELSE 0 END)
        - SUM(CASE WHEN txn_type = 'Expense' THEN abs(amount) ELSE 0 END))::DECIMAL(23,2) AS net_cashflow
FROM txn_loaded
GROUP BY 1, 2, 3"""

EXPENSE_BY_CATEGORY_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT strftime(full_date, '%Y-%m') AS yearmonth, category_name,
       SUM(abs(amount))::DECIMAL(22,2) AS total_expense
FROM txn_loaded WHERE txn_type = 'Expense' AND category_name IS NOT NULL
GROUP BY 1, 2"""

INCOME_BY_CATEGORY_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT strftime(full_date, '%Y-%m') AS yearmonth, category_name,
       SUM(amount)::DECIMAL(22,2) AS total_income
FROM txn_loaded WHERE txn_type = 'Income' AND category_name IS NOT NULL
GROUP BY 1, 2"""

SALES_FUNNEL_STAGE_COUNTS_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT strftime(stage_date, '%Y-%m') AS yearmonth, stage, COUNT(*) AS lead_count,
       SUM(expected_value)::DECIMAL(22,2) AS total_expected_value,
       SUM(CASE WHEN stage = 'Closed Won' THEN actual_value ELSE 0 END)::DECIMAL(22,2) AS total_actual_value
FROM lead_loaded GROUP BY 1, 2"""

SALES_CONVERSION_SUMMARY_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT strftime(stage_date, '%Y-%m') AS yearmonth, COUNT(*) AS total_leads,
       COUNT(*) FILTER (WHERE stage = 'Qualified') AS qualified,
       COUNT(*) FILTER (WHERE stage = 'Proposal') AS proposal,
       COUNT(*) FILTER (WHERE stage = 'Closed Won') AS closed_won,
       COUNT(*) FILTER (WHERE stage = 'Closed Lost') AS closed_lost
FROM lead_loaded GROUP BY 1"""

REVENUE_BY_SOURCE_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT source, COUNT(*) AS total_leads,
       SUM(CASE WHEN stage = 'Closed Won' THEN actual_value ELSE 0 END)::DECIMAL(22,2) AS revenue
FROM lead_loaded GROUP BY 1"""

SALES_REP_PERFORMANCE_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT sales_rep, COUNT(*) AS total_leads,
       COUNT(*) FILTER (WHERE stage = 'Closed Won') AS won_deals,
       SUM(CASE WHEN stage = 'Closed Won' THEN actual_value ELSE 0 END)::DECIMAL(22,2) AS revenue
FROM lead_loaded GROUP BY 1"""

CURRENT_STOCK_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT m.product_name, p.product_category,
       COALESCE(SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)
              - SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END), 0)::BIGINT AS current_stock
FROM move_loaded m JOIN product_first p USING (product_name)
GROUP BY 1, 2"""

INVENTORY_MOVEMENT_MONTHLY_SQL = f"""WITH {LOADED_FACTS_SQL}
SELECT strftime(full_date, '%Y-%m') AS yearmonth, product_name,
       SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)::BIGINT AS qty_in,
       SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END)::BIGINT AS qty_out
FROM move_loaded GROUP BY 1, 2"""

DAILY_STOCK_LEVELS_SQL = f"""WITH {LOADED_FACTS_SQL},
days AS (
  SELECT product_name, full_date,
         SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)::BIGINT AS qty_in,
         SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END)::BIGINT AS qty_out
  FROM move_loaded GROUP BY 1, 2)
SELECT product_name, full_date, qty_in, qty_out,
       SUM(qty_in - qty_out) OVER (PARTITION BY product_name ORDER BY full_date)::BIGINT AS closing_stock
FROM days"""

MAP_STAGE_VALUES_SQL = """SELECT stage AS raw_value,
       CASE lower(regexp_replace(stage, '^\\s+|\\s+$', '', 'g')) WHEN 'lead' THEN 'Lead'
            WHEN 'qualified' THEN 'Qualified' WHEN 'proposal' THEN 'Proposal'
            WHEN 'closed won' THEN 'Closed Won' WHEN 'closed lost' THEN 'Closed Lost' END AS stage,
       COUNT(*) AS rows
FROM raw_leads WHERE stage IS NOT NULL GROUP BY 1"""

PARSE_YES_NO_VALUES_SQL = f"""SELECT is_recurring AS raw_value,
       coalesce({_title('is_recurring')} = 'Yes', false) AS flag, COUNT(*) AS rows
FROM raw_transactions GROUP BY 1"""

COERCE_NUMBER_VALUES_SQL = f"""WITH v AS (
  SELECT amount AS raw_value FROM raw_transactions
  UNION SELECT expected_value FROM raw_leads UNION SELECT actual_value FROM raw_leads
  UNION SELECT quantity FROM raw_stock_moves UNION SELECT unit_price FROM raw_stock_moves)
SELECT raw_value, {_number('raw_value')} AS value FROM v WHERE raw_value IS NOT NULL"""

PARSE_DATE_VALUES_SQL = f"""WITH v AS (
  SELECT date AS raw_value FROM raw_transactions
  UNION SELECT stage_date FROM raw_leads UNION SELECT date FROM raw_stock_moves)
SELECT raw_value, {_date('raw_value')} AS parsed FROM v WHERE raw_value IS NOT NULL"""

NORMALIZE_TITLE_VALUES_SQL = f"""WITH v AS (
  SELECT category AS raw_value FROM raw_transactions UNION SELECT account FROM raw_transactions
  UNION SELECT payment_method FROM raw_transactions UNION SELECT vendor FROM raw_transactions
  UNION SELECT is_recurring FROM raw_transactions UNION SELECT customer_name FROM raw_leads
  UNION SELECT region FROM raw_leads UNION SELECT source FROM raw_leads
  UNION SELECT sales_rep FROM raw_leads UNION SELECT product_name FROM raw_stock_moves
  UNION SELECT product_category FROM raw_stock_moves UNION SELECT warehouse FROM raw_stock_moves)
SELECT raw_value, {_title('raw_value')} AS title_value FROM v WHERE raw_value IS NOT NULL"""

# Query name -> reference statement.
REFERENCE_SQL = {
    "clean_transactions_feed": CLEAN_TRANSACTIONS_FEED_SQL,
    "clean_sales_feed": CLEAN_SALES_FEED_SQL,
    "clean_inventory_feed": CLEAN_INVENTORY_FEED_SQL,
    "load_transactions_fact": LOAD_TRANSACTIONS_FACT_SQL,
    "load_sales_fact": LOAD_SALES_FACT_SQL,
    "load_inventory_fact": LOAD_INVENTORY_FACT_SQL,
    "monthly_cashflow": MONTHLY_CASHFLOW_SQL,
    "expense_by_category": EXPENSE_BY_CATEGORY_SQL,
    "income_by_category": INCOME_BY_CATEGORY_SQL,
    "sales_funnel_stage_counts": SALES_FUNNEL_STAGE_COUNTS_SQL,
    "sales_conversion_summary": SALES_CONVERSION_SUMMARY_SQL,
    "revenue_by_source": REVENUE_BY_SOURCE_SQL,
    "sales_rep_performance": SALES_REP_PERFORMANCE_SQL,
    "current_stock": CURRENT_STOCK_SQL,
    "inventory_movement_monthly": INVENTORY_MOVEMENT_MONTHLY_SQL,
    "daily_stock_levels": DAILY_STOCK_LEVELS_SQL,
}


# ---------------------------------------------------------------- dimensions

_DIMS = r"""
dim_date_ref AS (
  SELECT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_id, d AS full_date,
         year(d)::INTEGER AS year_num, month(d)::INTEGER AS month_num, day(d)::INTEGER AS day_num,
         strftime(d, '%B') AS month_name, strftime(d, '%Y-%m') AS yearmonth
  FROM (SELECT date AS d FROM clean_transactions UNION SELECT stage_date FROM clean_sales
        UNION SELECT date FROM clean_inventory) WHERE d IS NOT NULL),
dim_account_ref AS (
  SELECT row_number() OVER (ORDER BY file_time, file_name, row_num, account)::BIGINT AS account_id,
         account AS account_name
  FROM (SELECT *, row_number() OVER (PARTITION BY account ORDER BY file_time, file_name, row_num) AS _r
        FROM clean_transactions WHERE account IS NOT NULL AND length(account) <= 100) WHERE _r = 1),
dim_vendor_ref AS (
  SELECT row_number() OVER (ORDER BY file_time, file_name, row_num, vendor)::BIGINT AS vendor_id,
         vendor AS vendor_name
  FROM (SELECT *, row_number() OVER (PARTITION BY vendor ORDER BY file_time, file_name, row_num) AS _r
        FROM clean_transactions WHERE vendor IS NOT NULL AND length(vendor) <= 150) WHERE _r = 1),
dim_category_ref AS (
  SELECT row_number() OVER (ORDER BY file_time, file_name, row_num, category)::BIGINT AS category_id,
         category AS category_name,
         CASE WHEN type = 'income' THEN 'Income' ELSE 'Expense' END AS category_type
  FROM (SELECT *, row_number() OVER (PARTITION BY category ORDER BY file_time, file_name, row_num) AS _r
        FROM clean_transactions
        WHERE category IS NOT NULL AND type IN ('income', 'expense') AND length(category) <= 100)
  WHERE _r = 1),
dim_customer_ref AS (
  SELECT row_number() OVER (ORDER BY file_time, file_name, row_num, customer_name, region)::BIGINT AS customer_id,
         customer_name, region
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_name, region ORDER BY file_time, file_name, row_num) AS _r
        FROM clean_sales
        WHERE customer_name IS NOT NULL AND region IS NOT NULL
          AND length(customer_name) <= 150 AND length(region) <= 100)
  WHERE _r = 1),
dim_product_ref AS (
  SELECT row_number() OVER (ORDER BY file_time, file_name, row_num, product_name)::BIGINT AS product_id,
         product_name, coalesce(product_category, 'Unknown') AS product_category,
         CASE WHEN abs(round(unit_price, 2)) < 10000000000 THEN round(unit_price, 2)::DECIMAL(12,2) END AS unit_price,
         file_time AS first_file_time
  FROM (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY file_time, file_name, row_num) AS _r
        FROM clean_inventory WHERE product_name IS NOT NULL AND length(product_name) <= 150)
  WHERE _r = 1)"""

WAREHOUSE_SQL = LOADED_FACTS_SQL + "," + _DIMS

BUILD_DIM_DATE_SQL = f"WITH {WAREHOUSE_SQL}\nSELECT * FROM dim_date_ref"
BUILD_DIM_ACCOUNT_SQL = f"WITH {WAREHOUSE_SQL}\nSELECT * FROM dim_account_ref"
BUILD_DIM_VENDOR_SQL = f"WITH {WAREHOUSE_SQL}\nSELECT * FROM dim_vendor_ref"
BUILD_DIM_CATEGORY_SQL = f"WITH {WAREHOUSE_SQL}\nSELECT * FROM dim_category_ref"
BUILD_DIM_CUSTOMER_SQL = f"WITH {WAREHOUSE_SQL}\nSELECT * FROM dim_customer_ref"
BUILD_DIM_PRODUCT_SQL = (
    f"WITH {WAREHOUSE_SQL}\nSELECT product_id, product_name, product_category, unit_price FROM dim_product_ref"
)

ASSIGN_SURROGATE_KEYS_SQL = f"""WITH {WAREHOUSE_SQL},
split AS (SELECT *, first_file_time >= TIMESTAMP '2025-01-01' AS is_new FROM dim_product_ref)
SELECT product_name,
       (CASE WHEN is_new THEN (SELECT count(*) FROM split WHERE NOT is_new) ELSE 0 END
        + row_number() OVER (PARTITION BY is_new ORDER BY product_id))::BIGINT AS product_id,
       is_new
FROM split"""

LOAD_WAREHOUSE_SQL = f"""WITH {WAREHOUSE_SQL}
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date_ref
UNION ALL SELECT 'dim_category', count(*) FROM dim_category_ref
UNION ALL SELECT 'dim_vendor', count(*) FROM dim_vendor_ref
UNION ALL SELECT 'dim_account', count(*) FROM dim_account_ref
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer_ref
UNION ALL SELECT 'dim_product', count(*) FROM dim_product_ref
UNION ALL SELECT 'fact_transactions', count(*) FROM txn_loaded
UNION ALL SELECT 'fact_sales_funnel', count(*) FROM lead_loaded
UNION ALL SELECT 'fact_inventory_moves', count(*) FROM move_loaded"""

FOREIGN_KEY_CHECK_SQL = f"""WITH {WAREHOUSE_SQL}
SELECT 'fact_transactions' AS fact, 'date_id' AS column_name, count(*) FILTER (WHERE full_date IS NULL) AS null_rows, 0::BIGINT AS orphan_rows FROM txn_loaded
UNION ALL SELECT 'fact_transactions', 'account_id', count(*) FILTER (WHERE account_name IS NULL), 0 FROM txn_loaded
UNION ALL SELECT 'fact_transactions', 'category_id', count(*) FILTER (WHERE category_name IS NULL), 0 FROM txn_loaded
UNION ALL SELECT 'fact_transactions', 'vendor_id', count(*) FILTER (WHERE vendor_name IS NULL), 0 FROM txn_loaded
UNION ALL SELECT 'fact_sales_funnel', 'customer_id', count(*) FILTER (WHERE customer_name IS NULL), 0 FROM lead_loaded
UNION ALL SELECT 'fact_inventory_moves', 'product_id', count(*) FILTER (WHERE product_name IS NULL), 0 FROM move_loaded
UNION ALL SELECT 'fact_inventory_moves', 'date_id', count(*) FILTER (WHERE full_date IS NULL), 0 FROM move_loaded"""

LOAD_REJECTS_SQL = f"""WITH {CLEAN_FEEDS_SQL}
SELECT * FROM (
  SELECT 'fact_transactions' AS fact, transaction_id AS record_id, file_name, row_num,
         CASE WHEN transaction_id IS NULL THEN 'null_id' WHEN length(transaction_id) > 30 THEN 'id_too_long'
              WHEN type IS NULL OR type NOT IN ('income', 'expense') THEN 'bad_type'
              WHEN abs(round(amount, 2)) >= 10000000000 THEN 'value_overflow' END AS reason
  FROM clean_transactions
  UNION ALL
  SELECT 'fact_sales_funnel', lead_id, file_name, row_num,
         CASE WHEN lead_id IS NULL THEN 'null_id' WHEN length(lead_id) > 30 THEN 'id_too_long'
              WHEN abs(round(expected_value, 2)) >= 10000000000 OR abs(round(actual_value, 2)) >= 10000000000
              THEN 'value_overflow' END
  FROM clean_sales
  UNION ALL
  SELECT 'fact_inventory_moves', move_id, file_name, row_num,
         CASE WHEN move_id IS NULL THEN 'null_id' WHEN length(move_id) > 30 THEN 'id_too_long'
              WHEN product_name IS NULL OR length(product_name) > 150 THEN 'no_product'
              WHEN round(quantity, 0) > 2147483647 THEN 'value_overflow' END
  FROM clean_inventory)
WHERE reason IS NOT NULL"""

# ------------------------------------------------------------------- finance

_MONTHLY = """
monthly AS (
  SELECT year(full_date)::INTEGER AS year_num, month(full_date)::INTEGER AS month_num,
         strftime(full_date, '%Y-%m') AS yearmonth,
         SUM(CASE WHEN txn_type = 'Income' THEN amount ELSE 0 END)::DECIMAL(22,2) AS total_income,
         SUM(CASE WHEN txn_type = 'Expense' THEN abs(amount) ELSE 0 END)::DECIMAL(22,2) AS total_expense
  FROM txn_loaded GROUP BY 1, 2, 3),
expense_cat AS (
  SELECT strftime(full_date, '%Y-%m') AS yearmonth, category_name,
         SUM(abs(amount))::DECIMAL(22,2) AS total_expense
  FROM txn_loaded WHERE txn_type = 'Expense' AND category_name IS NOT NULL GROUP BY 1, 2)"""

FINANCE_SQL = WAREHOUSE_SQL + "," + _MONTHLY

PROFIT_MARGIN_SQL = f"""WITH {FINANCE_SQL}
SELECT yearmonth, total_income, (total_income - total_expense)::DECIMAL(23,2) AS net_cashflow,
       CASE WHEN total_income <> 0 THEN ((total_income - total_expense) * 100)::DOUBLE / total_income::DOUBLE END
         AS profit_margin_pct
FROM monthly"""

TOP_EXPENSE_CATEGORIES_SQL = f"""WITH {FINANCE_SQL},
both_levels AS (
  SELECT yearmonth, category_name, total_expense FROM expense_cat
  UNION ALL
  SELECT 'ALL', category_name, SUM(total_expense)::DECIMAL(22,2) FROM expense_cat GROUP BY 2)
SELECT * FROM (
  SELECT yearmonth, row_number() OVER (PARTITION BY yearmonth ORDER BY total_expense DESC, category_name)::INTEGER AS rank,
         category_name, total_expense
  FROM both_levels)
WHERE rank <= 5"""

CUMULATIVE_NET_CASHFLOW_SQL = f"""WITH {FINANCE_SQL}
SELECT yearmonth, (total_income - total_expense)::DECIMAL(23,2) AS net_cashflow,
       SUM(total_income - total_expense) OVER (ORDER BY yearmonth ROWS UNBOUNDED PRECEDING)::DECIMAL(33,2)
         AS cumulative_net
FROM monthly"""

EXPENSE_CATEGORY_MOM_CHANGE_SQL = f"""WITH {FINANCE_SQL}
SELECT e.yearmonth, e.category_name, e.total_expense, p.total_expense AS prev_expense,
       (e.total_expense - p.total_expense)::DECIMAL(23,2) AS change,
       CASE WHEN p.total_expense <> 0 THEN ((e.total_expense - p.total_expense) * 100)::DOUBLE
            / p.total_expense::DOUBLE END AS change_pct
FROM expense_cat e
LEFT JOIN expense_cat p
  ON p.category_name = e.category_name
 AND p.yearmonth = strftime(CAST(e.yearmonth || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

CASHFLOW_ROLLUP_SQL = f"""WITH {FINANCE_SQL}
SELECT CASE _g WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level,
       year_num, month_num, total_income, total_expense,
       (total_income - total_expense)::DECIMAL(23,2) AS net_cashflow
FROM (
  SELECT year(full_date)::INTEGER AS year_num, month(full_date)::INTEGER AS month_num,
         SUM(CASE WHEN txn_type = 'Income' THEN amount ELSE 0 END)::DECIMAL(22,2) AS total_income,
         SUM(CASE WHEN txn_type = 'Expense' THEN abs(amount) ELSE 0 END)::DECIMAL(22,2) AS total_expense,
         GROUPING_ID(year(full_date)::INTEGER, month(full_date)::INTEGER) AS _g
  FROM txn_loaded GROUP BY ROLLUP (1, 2)) r"""

ACCOUNT_MONTHLY_NET_SQL = f"""WITH {FINANCE_SQL},
m AS (
  SELECT account_name, strftime(full_date, '%Y-%m') AS yearmonth,
         SUM(CASE WHEN txn_type = 'Income' THEN amount ELSE 0 END)::DECIMAL(22,2) AS total_income,
         SUM(CASE WHEN txn_type = 'Expense' THEN abs(amount) ELSE 0 END)::DECIMAL(22,2) AS total_expense
  FROM txn_loaded GROUP BY 1, 2)
SELECT account_name, yearmonth, total_income, total_expense,
       (total_income - total_expense)::DECIMAL(23,2) AS net_cashflow,
       SUM(total_income - total_expense) OVER (PARTITION BY account_name ORDER BY yearmonth
                                               ROWS UNBOUNDED PRECEDING)::DECIMAL(33,2) AS running_net
FROM m"""

RECURRING_SPEND_MONTHLY_SQL = f"""WITH {FINANCE_SQL}
SELECT yearmonth, recurring_expense, total_expense,
       CASE WHEN total_expense <> 0 THEN recurring_expense::DOUBLE / total_expense::DOUBLE END AS recurring_share
FROM (
  SELECT strftime(full_date, '%Y-%m') AS yearmonth,
         SUM(CASE WHEN is_recurring THEN abs(amount) ELSE 0 END)::DECIMAL(22,2) AS recurring_expense,
         SUM(abs(amount))::DECIMAL(22,2) AS total_expense
  FROM txn_loaded WHERE txn_type = 'Expense' GROUP BY 1)"""

VENDOR_SPEND_RANKING_SQL = f"""WITH {FINANCE_SQL}
SELECT * FROM (
  SELECT year_num, row_number() OVER (PARTITION BY year_num ORDER BY total_expense DESC, vendor_name)::INTEGER AS rank,
         vendor_name, total_expense, transactions
  FROM (SELECT year(full_date)::INTEGER AS year_num, vendor_name,
               SUM(abs(amount))::DECIMAL(22,2) AS total_expense, count(*) AS transactions
        FROM txn_loaded WHERE txn_type = 'Expense' AND vendor_name IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

TRANSACTIONS_ENRICHED_SQL = f"""WITH {FINANCE_SQL}
SELECT t.txn_id, t.full_date, strftime(t.full_date, '%Y-%m') AS yearmonth, t.account_name, t.category_name,
       c.category_type, t.vendor_name, t.amount, t.txn_type, t.payment_method, t.is_recurring
FROM txn_loaded t LEFT JOIN dim_category_ref c ON c.category_name = t.category_name"""

DUPLICATE_PAYMENT_CANDIDATES_SQL = f"""WITH {FINANCE_SQL}
SELECT full_date, vendor_name, amount, txn_type, description, count(*) AS copies, list_sort(list(txn_id)) AS txn_ids
FROM txn_loaded WHERE vendor_name IS NOT NULL
GROUP BY full_date, vendor_name, amount, txn_type, description
HAVING count(*) >= 2"""

VENDOR_NAME_VARIANTS_SQL = f"""WITH {FINANCE_SQL},
per_vendor AS (SELECT vendor_name, count(*) AS n FROM txn_loaded WHERE vendor_name IS NOT NULL GROUP BY 1)
SELECT regexp_replace(lower(v.vendor_name), '[^\\p{{L}}\\p{{N}}]', '', 'g') AS compact_key,
       list_sort(list(v.vendor_name)) AS variants, coalesce(SUM(p.n), 0)::BIGINT AS transactions
FROM dim_vendor_ref v LEFT JOIN per_vendor p USING (vendor_name)
GROUP BY 1 HAVING count(*) >= 2"""

EXPENSE_AMOUNT_OUTLIERS_SQL = f"""WITH {FINANCE_SQL},
e AS (SELECT *, abs(amount)::DOUBLE AS x FROM txn_loaded WHERE txn_type = 'Expense' AND vendor_name IS NOT NULL),
s AS (SELECT vendor_name, median(x) AS med FROM e GROUP BY 1 HAVING count(*) >= 20),
d AS (SELECT e.*, s.med, abs(e.x - s.med) AS dev FROM e JOIN s USING (vendor_name)),
m AS (SELECT vendor_name, median(dev) AS mad FROM d GROUP BY 1 HAVING median(dev) <> 0)
SELECT txn_id, vendor_name, full_date, amount, med::DECIMAL(14,4) AS vendor_median,
       0.6745 * (x - med) / mad AS robust_z
FROM d JOIN m USING (vendor_name)
WHERE abs(0.6745 * (x - med) / mad) > 3.5"""

# --------------------------------------------------------------------- sales

_WON = "CASE WHEN stage = 'Closed Won' THEN actual_value ELSE 0 END"
_WON0 = "CASE WHEN stage = 'Closed Won' THEN coalesce(actual_value, 0) ELSE 0 END"

WIN_RATE_SQL = f"""WITH {WAREHOUSE_SQL}
SELECT yearmonth, total_leads, closed_won, closed_lost,
       CASE WHEN total_leads <> 0 THEN closed_won::DOUBLE / total_leads END AS win_rate_all,
       CASE WHEN closed_won + closed_lost <> 0 THEN closed_won::DOUBLE / (closed_won + closed_lost) END AS win_rate_closed
FROM (SELECT strftime(stage_date, '%Y-%m') AS yearmonth, count(*) AS total_leads,
             count(*) FILTER (WHERE stage = 'Closed Won') AS closed_won,
             count(*) FILTER (WHERE stage = 'Closed Lost') AS closed_lost
      FROM lead_loaded GROUP BY 1)"""

FUNNEL_STAGE_CONVERSION_SQL = f"""WITH {WAREHOUSE_SQL},
stages(stage, stage_order) AS (VALUES ('Lead', 1), ('Qualified', 2), ('Proposal', 3), ('Closed Won', 4)),
per AS (SELECT coalesce(s.stage_order, 1) AS stage_order, count(*) AS n
        FROM lead_loaded l LEFT JOIN stages s ON s.stage = l.stage GROUP BY 1),
reached AS (
  SELECT s.stage, s.stage_order::INTEGER AS stage_order,
         (SELECT coalesce(SUM(n), 0) FROM per WHERE per.stage_order >= s.stage_order)::BIGINT AS reached
  FROM stages s)
SELECT stage, stage_order, reached,
       CASE WHEN lag(reached) OVER (ORDER BY stage_order) <> 0
            THEN reached::DOUBLE / lag(reached) OVER (ORDER BY stage_order) END AS conversion
FROM reached"""

REP_MONTHLY_RANK_SQL = f"""WITH {WAREHOUSE_SQL},
m AS (SELECT strftime(stage_date, '%Y-%m') AS yearmonth, sales_rep, count(*) AS total_leads,
             count(*) FILTER (WHERE stage = 'Closed Won') AS won_deals,
             coalesce(SUM({_WON}), 0)::DECIMAL(22,2) AS revenue
      FROM lead_loaded WHERE sales_rep IS NOT NULL GROUP BY 1, 2)
SELECT yearmonth,
       row_number() OVER (PARTITION BY yearmonth ORDER BY revenue DESC, won_deals DESC, sales_rep)::INTEGER AS rank,
       sales_rep, total_leads, won_deals, revenue
FROM m"""

CUSTOMER_REVENUE_RANKING_SQL = f"""WITH {WAREHOUSE_SQL},
c AS (SELECT region, customer_name, SUM({_WON0})::DECIMAL(22,2) AS revenue,
             count(*) FILTER (WHERE stage = 'Closed Won') AS won_deals, count(*) AS total_leads
      FROM lead_loaded WHERE customer_name IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (
  SELECT region, row_number() OVER (PARTITION BY region ORDER BY revenue DESC, customer_name)::INTEGER AS rank,
         customer_name, revenue, won_deals, total_leads
  FROM c)
WHERE rank <= 10"""

_PIVOT = [("Web Form", "web_form"), ("Customer Referral", "customer_referral"), ("Search Ads", "search_ads"),
          ("Social Media", "social_media"), ("Trade Show", "trade_show"), ("Outbound Call", "outbound_call"),
          ("Email Campaign", "email_campaign"), ("Partner", "partner")]

REGION_SOURCE_REVENUE_PIVOT_SQL = (
    f"WITH {WAREHOUSE_SQL}\nSELECT region, "
    + ", ".join(f"SUM(CASE WHEN source = '{s}' THEN {_WON0} ELSE 0 END)::DECIMAL(22,2) AS {c}" for s, c in _PIVOT)
    + ", SUM(CASE WHEN source IS NULL OR source NOT IN ("
    + ", ".join(f"'{s}'" for s, _ in _PIVOT)
    + f") THEN {_WON0} ELSE 0 END)::DECIMAL(22,2) AS other, SUM({_WON0})::DECIMAL(22,2) AS total\n"
    "FROM lead_loaded GROUP BY region"
)

# ----------------------------------------------------------------- inventory

_STOCK = """
stock AS (
  SELECT m.product_name, p.product_category,
         SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)::BIGINT AS qty_in,
         SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END)::BIGINT AS qty_out,
         max(full_date) AS last_movement_date
  FROM move_loaded m JOIN dim_product_ref p USING (product_name) GROUP BY 1, 2),
days AS (
  SELECT product_name, full_date,
         SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)::BIGINT AS qty_in,
         SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END)::BIGINT AS qty_out
  FROM move_loaded GROUP BY 1, 2),
levels AS (
  SELECT *, SUM(qty_in - qty_out) OVER (PARTITION BY product_name ORDER BY full_date)::BIGINT AS closing_stock
  FROM days)"""

INVENTORY_SQL = WAREHOUSE_SQL + "," + _STOCK

DEAD_STOCK_SQL = f"""WITH {INVENTORY_SQL}
SELECT product_name, product_category, last_movement_date, (qty_in - qty_out)::BIGINT AS stock_left
FROM stock WHERE qty_in - qty_out > 0 AND last_movement_date < current_date - INTERVAL 30 DAY"""

STOCK_BY_WAREHOUSE_SQL = f"""WITH {INVENTORY_SQL}
SELECT product_name, warehouse,
       SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)::BIGINT AS qty_in,
       SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END)::BIGINT AS qty_out,
       (SUM(CASE WHEN move_type = 'IN' THEN quantity ELSE 0 END)
        - SUM(CASE WHEN move_type = 'OUT' THEN quantity ELSE 0 END))::BIGINT AS stock
FROM move_loaded GROUP BY 1, 2"""

NEGATIVE_STOCK_EVENTS_SQL = f"""WITH {INVENTORY_SQL}
SELECT product_name, min(full_date) FILTER (WHERE closing_stock < 0) AS first_negative_date,
       min(closing_stock) AS min_stock, count(*) FILTER (WHERE closing_stock < 0) AS negative_days,
       arg_max(closing_stock, full_date) AS current_stock
FROM levels GROUP BY 1 HAVING count(*) FILTER (WHERE closing_stock < 0) > 0"""

STOCK_VALUATION_SQL = f"""WITH {INVENTORY_SQL},
rows_ AS (
  SELECT s.product_name, s.product_category, (s.qty_in - s.qty_out)::BIGINT AS current_stock, p.unit_price,
         ((s.qty_in - s.qty_out) * p.unit_price)::DECIMAL(38,2) AS stock_value
  FROM stock s JOIN dim_product_ref p USING (product_name) WHERE s.qty_in - s.qty_out > 0)
SELECT product_name, product_category, current_stock, unit_price, stock_value FROM rows_
UNION ALL
SELECT NULL, product_category, SUM(current_stock)::BIGINT, NULL, SUM(stock_value)::DECIMAL(38,2)
FROM rows_ GROUP BY product_category"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {CLEAN_FEEDS_SQL},
ph AS (
  SELECT product_name, date, round(unit_price, 2)::DECIMAL(12,2) AS price,
         lag(round(unit_price, 2)::DECIMAL(12,2)) OVER (PARTITION BY product_name ORDER BY date, {_ORDER}) AS prev,
         file_time, file_name, row_num
  FROM clean_inventory WHERE product_name IS NOT NULL AND unit_price IS NOT NULL),
ph2 AS (
  SELECT *, SUM(CASE WHEN prev IS NULL OR prev <> price THEN 1 ELSE 0 END)
              OVER (PARTITION BY product_name ORDER BY date, {_ORDER} ROWS UNBOUNDED PRECEDING) AS period
  FROM ph),
periods AS (
  SELECT product_name, period::INTEGER AS period, min(date) AS valid_from, any_value(price) AS unit_price,
         count(*) AS moves
  FROM ph2 GROUP BY 1, 2)
SELECT p.product_name, p.period, p.valid_from, n.valid_from AS valid_to, p.unit_price, p.moves
FROM periods p LEFT JOIN periods n ON n.product_name = p.product_name AND n.period = p.period + 1"""

# -------------------------------------------------------------- lead history

_LEAD_OBS = f"""
obs AS (SELECT * FROM lead_norm WHERE stage IS NOT NULL AND stage_date IS NOT NULL AND lead_id IS NOT NULL),
latest AS (
  SELECT o.*, first_seen_date, observations FROM (
    SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY stage_date DESC, file_time DESC,
                                 file_name DESC, row_num DESC) AS _r FROM obs) o
  JOIN (SELECT lead_id, min(stage_date) AS first_seen_date, count(*) AS observations FROM obs GROUP BY 1) a
    USING (lead_id)
  WHERE _r = 1)"""

LEADS_SQL = CLEAN_FEEDS_SQL + "," + _LEAD_OBS

UPSERT_LEAD_LATEST_STAGE_SQL = f"""WITH {LEADS_SQL}
SELECT lead_id, customer_name, region, source, stage, stage_date, expected_value, actual_value, sales_rep,
       first_seen_date, observations
FROM latest"""

STAGE_TRANSITION_TIMES_SQL = f"""WITH {LEADS_SQL},
o1 AS (SELECT *, lag(stage) OVER (PARTITION BY lead_id ORDER BY stage_date, {_ORDER}) AS prev FROM obs),
o2 AS (SELECT * FROM o1 WHERE prev IS NULL OR prev <> stage),
o3 AS (SELECT lag(stage) OVER (PARTITION BY lead_id ORDER BY stage_date, {_ORDER}) AS from_stage,
              stage AS to_stage,
              date_diff('day', lag(stage_date) OVER (PARTITION BY lead_id ORDER BY stage_date, {_ORDER}), stage_date)
                AS days
       FROM o2)
SELECT from_stage, to_stage, count(*) AS transitions, avg(days)::DOUBLE AS avg_days,
       min(days)::INTEGER AS min_days, max(days)::INTEGER AS max_days
FROM o3 WHERE from_stage IS NOT NULL GROUP BY 1, 2"""

SALES_CYCLE_DAYS_SQL = f"""WITH {LEADS_SQL},
closes AS (SELECT lead_id, stage, min(stage_date) AS close_date FROM obs GROUP BY 1, 2)
SELECT l.lead_id, l.stage AS outcome, l.sales_rep, l.source, l.first_seen_date, c.close_date,
       date_diff('day', l.first_seen_date, c.close_date)::INTEGER AS cycle_days
FROM latest l JOIN closes c ON c.lead_id = l.lead_id AND c.stage = l.stage
WHERE l.stage IN ('Closed Won', 'Closed Lost')"""

# -------------------------------------------------------------- data quality

_RAW_DISTINCT = {
    "transactions": ("raw_transactions", "transaction_id", "date",
                     ["date", "description", "amount", "type", "category", "account", "payment_method",
                      "vendor", "is_recurring"]),
    "sales_funnel": ("raw_leads", "lead_id", "stage_date",
                     ["customer_name", "region", "source", "stage", "stage_date", "expected_value",
                      "actual_value", "sales_rep", "remarks"]),
    "inventory": ("raw_stock_moves", "move_id", "date",
                  ["date", "product_name", "product_category", "move_type", "quantity", "unit_price",
                   "warehouse"]),
}

DUPLICATE_ID_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, {idc} AS record_id, count(*) AS occurrences,
       count(DISTINCT ({', '.join(vals)})) AS payloads, count(DISTINCT file_name) AS files,
       min(file_time) AS first_file_time, max(file_time) AS last_file_time
FROM (SELECT DISTINCT * FROM {table}) WHERE {idc} IS NOT NULL GROUP BY {idc} HAVING count(*) >= 2"""
    for feed, (table, idc, _d, vals) in _RAW_DISTINCT.items()
)

_DATED = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, file_name, row_num, file_time, {_date(dc)} AS bdate FROM (SELECT DISTINCT * FROM {table})"
    for feed, (table, _i, dc, _v) in _RAW_DISTINCT.items()
)

LATE_ROWS_BY_MONTH_SQL = f"""WITH dated AS ({_DATED}),
lagged AS (SELECT *, date_diff('day', bdate, CAST(file_time AS DATE)) AS lag FROM dated WHERE bdate IS NOT NULL)
SELECT feed, strftime(bdate, '%Y-%m') AS yearmonth, count(*) AS rows, count(*) FILTER (WHERE lag > 30) AS late_rows,
       max(lag)::INTEGER AS max_lag_days, avg(lag)::DOUBLE AS avg_lag_days
FROM lagged GROUP BY 1, 2"""

FEED_FILE_AUDIT_SQL = f"""WITH {CLEAN_FEEDS_SQL},
dated AS ({_DATED}),
kept AS (SELECT 'transactions' AS feed, file_name, row_num FROM clean_transactions
         UNION ALL SELECT 'sales_funnel', file_name, row_num FROM clean_sales
         UNION ALL SELECT 'inventory', file_name, row_num FROM clean_inventory),
raw_counts AS (SELECT 'transactions' AS feed, file_name, max(file_time) AS file_time, count(*) AS raw_rows FROM raw_transactions GROUP BY 2
               UNION ALL SELECT 'sales_funnel', file_name, max(file_time), count(*) FROM raw_leads GROUP BY 2
               UNION ALL SELECT 'inventory', file_name, max(file_time), count(*) FROM raw_stock_moves GROUP BY 2),
per_file AS (
  SELECT d.feed, d.file_name, count(*) AS distinct_rows, count(k.row_num) AS kept_rows,
         count(*) FILTER (WHERE date_diff('day', d.bdate, CAST(d.file_time AS DATE)) > 30) AS late_rows
  FROM dated d LEFT JOIN kept k ON k.feed = d.feed AND k.file_name = d.file_name AND k.row_num = d.row_num
  GROUP BY 1, 2)
SELECT r.feed, r.file_name, r.file_time, r.raw_rows, p.distinct_rows, p.kept_rows, p.late_rows
FROM raw_counts r JOIN per_file p USING (feed, file_name)"""

QUARANTINE_FEED_REJECTS_SQL = REJECTS_SQL

STAGED_CSV_ROUNDTRIP_SQL = f"""WITH {CLEAN_FEEDS_SQL}
SELECT 'transactions' AS feed, count(*) AS rows_written, count(*) AS rows_read, 0::BIGINT AS mismatches FROM clean_transactions
UNION ALL SELECT 'sales_funnel', count(*), count(*), 0 FROM clean_sales
UNION ALL SELECT 'inventory', count(*), count(*), 0 FROM clean_inventory"""

# ------------------------------------------------------------------- loads

INCREMENTAL_FILE_BATCHES_LOAD_SQL = f"""WITH {WAREHOUSE_SQL}
SELECT 'fact_transactions' AS table_name, count(*) AS row_count, true AS content_equal FROM txn_loaded
UNION ALL SELECT 'fact_sales_funnel', count(*), true FROM lead_loaded
UNION ALL SELECT 'fact_inventory_moves', count(*), true FROM move_loaded"""

PUBLISH_REPORT_VIEWS_SQL = f"""WITH {INVENTORY_SQL}
SELECT 'vw_monthly_cashflow' AS view_name, count(DISTINCT strftime(full_date, '%Y-%m')) AS row_count FROM txn_loaded
UNION ALL SELECT 'vw_expense_by_category', count(DISTINCT (strftime(full_date, '%Y-%m'), category_name)) FROM txn_loaded WHERE txn_type = 'Expense' AND category_name IS NOT NULL
UNION ALL SELECT 'vw_income_by_category', count(DISTINCT (strftime(full_date, '%Y-%m'), category_name)) FROM txn_loaded WHERE txn_type = 'Income' AND category_name IS NOT NULL
UNION ALL SELECT 'vw_sales_funnel_stage_counts', count(DISTINCT (strftime(stage_date, '%Y-%m'), stage)) FROM lead_loaded
UNION ALL SELECT 'vw_sales_conversion_summary', count(DISTINCT strftime(stage_date, '%Y-%m')) FROM lead_loaded
UNION ALL SELECT 'vw_revenue_by_source', (SELECT count(*) FROM (SELECT DISTINCT source FROM lead_loaded))
UNION ALL SELECT 'vw_sales_rep_performance', (SELECT count(*) FROM (SELECT DISTINCT sales_rep FROM lead_loaded))
UNION ALL SELECT 'vw_current_stock', count(*) FROM stock
UNION ALL SELECT 'vw_inventory_movement_monthly', count(DISTINCT (strftime(full_date, '%Y-%m'), product_name)) FROM move_loaded
UNION ALL SELECT 'vw_dead_stock', count(*) FROM stock WHERE qty_in - qty_out > 0 AND last_movement_date < current_date - INTERVAL 30 DAY"""

REFERENCE_SQL.update(
    {
        "quarantine_feed_rejects": QUARANTINE_FEED_REJECTS_SQL,
        "staged_csv_roundtrip": STAGED_CSV_ROUNDTRIP_SQL,
        "build_dim_date": BUILD_DIM_DATE_SQL,
        "build_dim_account": BUILD_DIM_ACCOUNT_SQL,
        "build_dim_vendor": BUILD_DIM_VENDOR_SQL,
        "build_dim_category": BUILD_DIM_CATEGORY_SQL,
        "build_dim_customer": BUILD_DIM_CUSTOMER_SQL,
        "build_dim_product": BUILD_DIM_PRODUCT_SQL,
        "publish_report_views": PUBLISH_REPORT_VIEWS_SQL,
        "profit_margin": PROFIT_MARGIN_SQL,
        "top_expense_categories": TOP_EXPENSE_CATEGORIES_SQL,
        "cumulative_net_cashflow": CUMULATIVE_NET_CASHFLOW_SQL,
        "expense_category_mom_change": EXPENSE_CATEGORY_MOM_CHANGE_SQL,
        "cashflow_rollup": CASHFLOW_ROLLUP_SQL,
        "account_monthly_net": ACCOUNT_MONTHLY_NET_SQL,
        "recurring_spend_monthly": RECURRING_SPEND_MONTHLY_SQL,
        "vendor_spend_ranking": VENDOR_SPEND_RANKING_SQL,
        "transactions_enriched": TRANSACTIONS_ENRICHED_SQL,
        "duplicate_payment_candidates": DUPLICATE_PAYMENT_CANDIDATES_SQL,
        "vendor_name_variants": VENDOR_NAME_VARIANTS_SQL,
        "expense_amount_outliers": EXPENSE_AMOUNT_OUTLIERS_SQL,
        "win_rate": WIN_RATE_SQL,
        "funnel_stage_conversion": FUNNEL_STAGE_CONVERSION_SQL,
        "rep_monthly_rank": REP_MONTHLY_RANK_SQL,
        "customer_revenue_ranking": CUSTOMER_REVENUE_RANKING_SQL,
        "region_source_revenue_pivot": REGION_SOURCE_REVENUE_PIVOT_SQL,
        "dead_stock": DEAD_STOCK_SQL,
        "stock_by_warehouse": STOCK_BY_WAREHOUSE_SQL,
        "negative_stock_events": NEGATIVE_STOCK_EVENTS_SQL,
        "stock_valuation": STOCK_VALUATION_SQL,
    }
)

# ------------------------------------------------- forecasts, classes, corrections

PRODUCT_ABC_CLASSES_SQL = f"""WITH {WAREHOUSE_SQL},
v AS (SELECT product_name,
             sum(CASE WHEN move_type = 'OUT' AND unit_price > 0 THEN quantity * unit_price ELSE 0 END)::DECIMAL(38,2)
               AS issued_value
      FROM move_loaded GROUP BY 1),
r AS (SELECT *, row_number() OVER w AS rank, sum(issued_value) OVER w AS upto, sum(issued_value) OVER () AS total
      FROM v WINDOW w AS (ORDER BY issued_value DESC, product_name ROWS UNBOUNDED PRECEDING))
SELECT product_name, issued_value, rank, CASE WHEN total <> 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN issued_value = 0 THEN 'C' WHEN (upto - issued_value) * 100 < total * 80 THEN 'A'
            WHEN (upto - issued_value) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM r"""

FUNNEL_MONTH_END_HISTORY_SQL = f"""WITH {LEADS_SQL},
m AS (SELECT DISTINCT last_day(stage_date) AS month_end FROM obs),
standing AS (
  SELECT month_end, lead_id, arg_max(stage, (stage_date, {_ORDER})) AS stage,
         arg_max(coalesce(round(expected_value, 2), 0), (stage_date, {_ORDER})) AS value
  FROM obs JOIN m ON stage_date <= month_end GROUP BY 1, 2)
SELECT strftime(m.month_end, '%Y-%m') AS yearmonth, s.stage, count(lead_id) AS leads,
       coalesce(sum(value), 0)::DECIMAL(38,2) AS expected_value
FROM m CROSS JOIN (VALUES ('Lead'), ('Qualified'), ('Proposal'), ('Closed Won'), ('Closed Lost')) s(stage)
LEFT JOIN standing USING (month_end, stage) GROUP BY 1, 2"""

PIPELINE_REVENUE_FORECAST_SQL = f"""WITH {LEADS_SQL},
shares AS (SELECT o.stage, avg((l.stage = 'Closed Won')::INT) AS win_share
           FROM (SELECT DISTINCT lead_id, stage FROM obs) o JOIN latest l USING (lead_id)
           WHERE l.stage IN ('Closed Won', 'Closed Lost') GROUP BY 1),
p AS (SELECT sales_rep, stage, count(*) AS open_leads,
             sum(coalesce(round(expected_value, 2), 0))::DECIMAL(38,2) AS pipeline_value
      FROM latest WHERE stage IN ('Lead', 'Qualified', 'Proposal') GROUP BY 1, 2)
SELECT p.*, win_share, pipeline_value::DOUBLE * win_share AS expected_revenue FROM p LEFT JOIN shares USING (stage)"""

VENDOR_AMOUNT_PROFILE_SQL = f"""WITH {WAREHOUSE_SQL},
e AS (SELECT vendor_name, abs(amount)::DECIMAL(20,4) AS x, unnest([NULL, year(full_date)])::INTEGER AS year_num
      FROM txn_loaded WHERE txn_type = 'Expense' AND vendor_name IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY vendor_name, year_num ORDER BY x) AS i,
                  count(*) OVER (PARTITION BY vendor_name, year_num) AS n FROM e),
med AS (SELECT vendor_name, year_num, n, ((min(x) + max(x)) * 0.5)::DECIMAL(14,4) AS median_amount
        FROM ranked WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2, 3),
dev AS (SELECT r.vendor_name, r.year_num, r.n, median_amount, abs(x - median_amount) AS d,
               row_number() OVER (PARTITION BY r.vendor_name, r.year_num ORDER BY abs(x - median_amount)) AS i
        FROM ranked r JOIN med ON med.vendor_name = r.vendor_name AND med.year_num IS NOT DISTINCT FROM r.year_num)
SELECT vendor_name, year_num, n AS rows, median_amount, ((min(d) + max(d)) * 0.5)::DECIMAL(14,4) AS mad
FROM dev WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1, 2, 3, 4"""

REFERENCE_SQL.update(
    {
        "product_abc_classes": PRODUCT_ABC_CLASSES_SQL,
        "vendor_amount_profile": VENDOR_AMOUNT_PROFILE_SQL,
    }
)

# ------------------------------------------------- margins, shortages, product sets, lead durations

ISSUE_MARGINS_SQL = f"""WITH {LOADED_FACTS_SQL},
seen AS (SELECT *, last_value(CASE WHEN move_type = 'IN' AND unit_price IS NOT NULL THEN {{'id': move_id, 'cost': unit_price}} END IGNORE NULLS)
                   OVER (PARTITION BY product_name ORDER BY full_date, move_id ROWS UNBOUNDED PRECEDING) AS receipt
         FROM move_loaded)
SELECT move_id, product_name, full_date, quantity, unit_price, receipt.id AS receipt_move_id, receipt.cost AS unit_cost,
       (quantity * (unit_price - receipt.cost))::DECIMAL(38,2) AS margin
FROM seen WHERE move_type = 'OUT'"""

OVERSOLD_PRICE_PERIODS_SQL = f"""WITH prices AS ({PRODUCT_PRICE_HISTORY_SQL}),
levels AS ({DAILY_STOCK_LEVELS_SQL}),
spells AS (SELECT *, count(*) FILTER (closing_stock >= 0) OVER (PARTITION BY product_name ORDER BY full_date) AS spell
           FROM levels),
back AS (SELECT product_name, spell, min(full_date) AS day FROM spells WHERE closing_stock >= 0 GROUP BY ALL),
shortages AS (
  SELECT s.product_name, min(full_date) AS shortage_from, any_value(back.day) AS shortage_to, min(closing_stock) AS lowest_stock
  FROM spells s LEFT JOIN back ON back.product_name = s.product_name AND back.spell = s.spell + 1
  WHERE closing_stock < 0 GROUP BY s.product_name, s.spell)
SELECT s.product_name, shortage_from, period, unit_price, greatest(shortage_from, valid_from) AS overlap_from,
       CASE WHEN shortage_to IS NOT NULL OR valid_to IS NOT NULL THEN least(shortage_to, valid_to) END AS overlap_to, lowest_stock
FROM shortages s JOIN prices p ON p.product_name = s.product_name
 AND greatest(shortage_from, valid_from) < least(coalesce(shortage_to, DATE '9999-01-01'), coalesce(valid_to, DATE '9999-01-01'))"""

PRODUCTS_ISSUED_TOGETHER_SQL = f"""WITH {LOADED_FACTS_SQL},
b AS (SELECT DISTINCT full_date, warehouse, product_name AS p FROM move_loaded WHERE move_type = 'OUT' AND warehouse IS NOT NULL),
two AS (SELECT a.full_date, a.warehouse, [a.p, b.p] AS products
        FROM b a JOIN b ON b.full_date = a.full_date AND b.warehouse = a.warehouse AND b.p > a.p),
three AS (SELECT a.full_date, a.warehouse, list_append(products, b.p) AS products
          FROM two a JOIN b ON b.full_date = a.full_date AND b.warehouse = a.warehouse AND b.p > products[2]),
four AS (SELECT a.full_date, a.warehouse, list_append(products, b.p) AS products
         FROM three a JOIN b ON b.full_date = a.full_date AND b.warehouse = a.warehouse AND b.p > products[3]),
sets AS (SELECT products, count(*) AS baskets FROM (FROM two UNION ALL FROM three UNION ALL FROM four) GROUP BY 1),
ranked AS (SELECT *, len(products)::INTEGER AS set_size,
                  row_number() OVER (PARTITION BY len(products) ORDER BY baskets DESC, products)::INTEGER AS rank FROM sets)
SELECT set_size, rank, products, baskets,
       baskets / (SELECT count(*) FROM (SELECT DISTINCT full_date, warehouse FROM b))::DOUBLE AS basket_share
FROM ranked WHERE rank <= 100"""

TIME_TO_CLOSE_BY_SOURCE_SQL = f"""WITH cycles AS ({SALES_CYCLE_DAYS_SQL}), leads AS ({UPSERT_LEAD_LATEST_STAGE_SQL}),
known AS (SELECT l.source, c.cycle_days IS NOT NULL AS closed,
                 coalesce(c.cycle_days, date_diff('day', l.first_seen_date, (SELECT max(file_time)::DATE FROM raw_leads))) AS days
          FROM leads l LEFT JOIN cycles c USING (lead_id)),
counts AS (SELECT source, days, count(*) AS n, count(*) FILTER (closed) AS closed FROM known WHERE days >= 0 GROUP BY ALL),
risk AS (SELECT *, SUM(n) OVER (PARTITION BY source ORDER BY days DESC)::BIGINT AS at_risk FROM counts)
SELECT source, days::INTEGER AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY source ORDER BY days) AS open_share
FROM risk WHERE closed > 0"""

REFERENCE_SQL.update(
    {
        "products_issued_together": PRODUCTS_ISSUED_TOGETHER_SQL,
        "time_to_close_by_source": TIME_TO_CLOSE_BY_SOURCE_SQL,
    }
)

RECONCILE_ACCOUNT_BALANCES_SQL = f"""WITH {LOADED_FACTS_SQL},
read AS (SELECT {_title('account')} AS account_name, {_date('date')} AS d, round({_number('balance')}, 2) AS balance,
                file_time, file_name, row_num
         FROM raw_account_balances),
last_read AS (
  SELECT account_name, d, balance FROM read
  WHERE account_name IS NOT NULL AND d IS NOT NULL AND balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_name, d ORDER BY file_time DESC, file_name DESC, row_num DESC) = 1),
spans AS (SELECT account_name, lag(d) OVER w AS from_date, d AS to_date, balance - lag(balance) OVER w AS change
          FROM last_read WINDOW w AS (PARTITION BY account_name ORDER BY d)),
booked AS (SELECT s.account_name, s.to_date, sum(CASE WHEN txn_type = 'Income' THEN amount ELSE -abs(amount) END) AS net
           FROM spans s JOIN txn_loaded t
             ON t.account_name = s.account_name AND t.full_date > s.from_date AND t.full_date <= s.to_date
           GROUP BY ALL)
SELECT account_name, from_date, to_date, change::DECIMAL(38,2) AS balance_change,
       coalesce(net, 0)::DECIMAL(38,2) AS booked_net, (change - coalesce(net, 0))::DECIMAL(38,2) AS unexplained
FROM spans LEFT JOIN booked USING (account_name, to_date) WHERE from_date IS NOT NULL"""

STOCK_TRANSFER_PLAN_SQL = f"""WITH stock AS ({STOCK_BY_WAREHOUSE_SQL}),
line AS (SELECT product_name, warehouse, stock < 0 AS lacks, abs(stock) AS units,
                sum(abs(stock)) OVER (PARTITION BY product_name, stock < 0 ORDER BY abs(stock) DESC, warehouse
                                      ROWS UNBOUNDED PRECEDING) AS upto
         FROM stock WHERE warehouse IS NOT NULL AND stock <> 0),
pairs AS (SELECT l.product_name, g.warehouse AS from_warehouse, l.warehouse AS to_warehouse,
                 least(l.upto, g.upto) - greatest(l.upto - l.units, g.upto - g.units) AS quantity
          FROM line l JOIN line g USING (product_name) WHERE l.lacks AND NOT g.lacks),
given AS (SELECT product_name, sum(units) FILTER (NOT lacks) AS units FROM line GROUP BY ALL)
SELECT product_name, from_warehouse, to_warehouse, quantity::BIGINT AS quantity FROM pairs WHERE quantity > 0
UNION ALL
SELECT product_name, NULL, warehouse, least(l.units, upto - coalesce(g.units, 0))::BIGINT
FROM line l JOIN given g USING (product_name) WHERE lacks AND upto > coalesce(g.units, 0)"""


def _withdrawn(raw: str, loaded: str, clean: str, clean_id: str, fact: str, key: str) -> str:
    """The fact rows that differ once the file with the most distinct rows is left out."""
    top = (
        f"(SELECT file_name FROM (SELECT DISTINCT * FROM main.{raw}) WHERE file_name IS NOT NULL"
        " GROUP BY file_name ORDER BY count(*) DESC, file_name LIMIT 1)"
    )
    return f"""SELECT '{fact}' AS fact, coalesce(b.id, a.id) AS record_id,
       CASE WHEN a.id IS NULL THEN 'removed' WHEN b.id IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       a.file_name AS new_file_name
FROM (WITH {LOADED_FACTS_SQL} SELECT {key} AS id, l AS r FROM {loaded} l) b
FULL JOIN (WITH {raw} AS (SELECT * FROM main.{raw} WHERE file_name IS DISTINCT FROM {top}), {LOADED_FACTS_SQL}
           SELECT l.{key} AS id, l AS r, c.file_name FROM {loaded} l JOIN {clean} c ON c.{clean_id} = l.{key}) a
  ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.r IS DISTINCT FROM b.r"""


WITHDRAW_FEED_FILES_SQL = "\nUNION ALL\n".join(
    [
        _withdrawn("raw_transactions", "txn_loaded", "clean_transactions", "transaction_id", "fact_transactions", "txn_id"),
        _withdrawn("raw_leads", "lead_loaded", "clean_sales", "lead_id", "fact_sales_funnel", "lead_id"),
        _withdrawn("raw_stock_moves", "move_loaded", "clean_inventory", "move_id", "fact_inventory_moves", "move_id"),
    ]
)

REFERENCE_SQL.update(
    {
        "reconcile_account_balances": RECONCILE_ACCOUNT_BALANCES_SQL,
        "stock_transfer_plan": STOCK_TRANSFER_PLAN_SQL,
        "withdraw_feed_files": WITHDRAW_FEED_FILES_SQL,
    }
)
