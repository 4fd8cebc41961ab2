"""Jobs on accounts and customers over time, and shareable copies, with their reference SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import activity
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.feed import CURRENT_COLUMNS, latest_records
from ledgerkit.operators.ledger import build_ledger, build_ledger_summary, parse_customers, parse_transactions
from ledgerkit.operators.sharing import shareable
from ledgerkit.plans.delivery import FIELDS_SQL
from ledgerkit.plans.feed import COMPLETE_FEED
from ledgerkit.plans.sql_parts import (
    CLASSIFIED_CTES, CLEAN_ACCOUNTS, CLEAN_CUSTOMERS, CLEAN_TRANSACTIONS, CLASSIFIED, LEDGER, LEDGER_CTES, MARKERS, parsed_date,
)
from ledgerkit.schemas import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from ledgerkit.session import scratch_path
from ledgerkit.sources.customers import customer_history as versions_of_customers
from ledgerkit.sources.customers import customer_records
from ledgerkit.sources.sinks import read_table_back, write_table
from ledgerkit.sources.tables import BankInputs, read_bank_inputs, read_delivery_lines, read_input, read_transaction_feed


def write_account_statements(spark: SparkSession, feed: DataFrame, accounts: DataFrame, base_path: str) -> DataFrame:
    """Write the statements of all accounts and, apart, those with conflicting balances; returns the statement table."""
    current = latest_records(drop_null_rows(feed.select(*CURRENT_COLUMNS)), "transaction_id")
    clean = drop_null_rows(accounts)
    write_table(activity.conflicting_balances(clean), base_path, "conflicting_accounts")
    return read_table_back(spark, write_table(activity.account_statements(parse_transactions(current), clean), base_path, "statements"))


def account_statement_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly account statements with opening and closing balance, worked back from today's balance."""
    accounts = read_input(spark, base_dir, "accounts")
    return write_account_statements(spark, read_transaction_feed(spark, base_dir), accounts, scratch_path(spark, "account-statements"))


ACCOUNT_STATEMENT_RUN_SQL = f"""WITH {COMPLETE_FEED}, {CLEAN_ACCOUNTS},
latest AS (
  SELECT * FROM complete QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, arrival_id DESC) = 1
),
moved AS (
  SELECT account_id, date_trunc('month', {parsed_date('transaction_date')}) AS month,
         sum(CASE WHEN transaction_type = 'deposit' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) AS deposit,
         sum(CASE WHEN transaction_type = 'withdrawal' THEN CAST(amount AS DECIMAL(18,2)) ELSE 0 END) AS withdraw
  FROM latest WHERE transaction_type IN ('deposit', 'withdrawal') AND {parsed_date('transaction_date')} IS NOT NULL GROUP BY ALL
),
balances AS (
  SELECT account_id, CAST(min(balance) AS DECIMAL(18,2)) AS balance FROM clean_acc GROUP BY account_id HAVING min(balance) = max(balance)
),
months AS (
  SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM moved GROUP BY account_id
),
whole AS (
  SELECT account_id, m.month, balance, coalesce(deposit, 0) AS deposit, coalesce(withdraw, 0) AS withdraw
  FROM months m JOIN balances USING (account_id) LEFT JOIN moved USING (account_id, month)
),
closed AS (
  SELECT *, balance - (SELECT coalesce(sum(deposit - withdraw), 0) FROM moved l WHERE l.account_id = w.account_id AND l.month > w.month) AS closing
  FROM whole w
)
SELECT account_id, strftime(month, '%Y-%m') AS year_month, CAST(closing - deposit + withdraw AS DOUBLE) AS opening_balance,
       CAST(deposit AS DOUBLE) AS total_deposit, CAST(withdraw AS DOUBLE) AS total_withdraw, CAST(closing AS DOUBLE) AS closing_balance
FROM closed
"""


def unusual_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions of more than ten times what their account moved on average in the 90 days before."""
    parsed = parse_transactions(drop_null_rows(read_input(spark, base_dir, "transactions"))).select(*TRANSACTION_COLUMNS)
    return activity.unusual_transactions(parsed, days=90, least_rows=10, factor=10)


UNUSUAL_TRANSACTIONS_SQL = CLASSIFIED_CTES + f""",
judged AS (
  SELECT {', '.join(TRANSACTION_COLUMNS)}, CAST(amount AS DECIMAL(18,2)) AS money,
         sum(CAST(amount AS DECIMAL(18,2))) OVER history AS total, count(*) OVER history AS usual_rows
  FROM classified WHERE transaction_date IS NOT NULL
  WINDOW history AS (PARTITION BY account_id ORDER BY CAST(transaction_date AS DATE)
                     RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT {', '.join(TRANSACTION_COLUMNS)}, CAST(total AS DOUBLE) / usual_rows AS usual_amount, usual_rows
FROM judged WHERE usual_rows >= 10 AND total > 0 AND money * usual_rows > 10 * total
"""


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers of each join month are still active one, two or more months later."""
    inputs = read_bank_inputs(spark, base_dir)
    return activity.customer_retention(parse_customers(drop_null_rows(inputs.customers)), build_ledger_summary(inputs))


CUSTOMER_RETENTION_SQL = LEDGER_CTES + f""",
joined AS (
  SELECT DISTINCT customer_id, date_trunc('month', {parsed_date('join_date')}) AS month FROM clean_cust WHERE {parsed_date('join_date')} IS NOT NULL
),
active AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date) AS active_month FROM ledger WHERE transaction_date IS NOT NULL)
SELECT strftime(month, '%Y-%m') AS join_month, CAST(datediff('month', month, active_month) AS INTEGER) AS month_number,
       (SELECT count(*) FROM joined j WHERE j.month = joined.month) AS customers, count(*) AS active_customers,
       count(*) / (SELECT count(*) FROM joined j WHERE j.month = joined.month) AS share
FROM joined JOIN active USING (customer_id) WHERE active_month >= month GROUP BY month, active_month
"""


def customer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each customer's record with the days it was valid, from the held table and the delivered files."""
    held = read_input(spark, base_dir, "customers")
    history = versions_of_customers(held, customer_records(read_delivery_lines(spark, base_dir)))
    columns = [*CUSTOMER_COLUMNS, "valid_from", "valid_to"]
    return read_table_back(spark, write_table(history.select(*columns), scratch_path(spark, "customers"), "history"))


CUSTOMER_HISTORY_SQL = f"""WITH {FIELDS_SQL},
daily AS (
  SELECT fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS join_date,
         CAST(strptime(substr(file_name, 11, 8), '%Y%m%d') AS DATE) AS valid_from
  FROM records
  WHERE starts_with(file_name, 'customers_') AND len(fields) = 3 AND len(list_filter(fields, lambda x: x IN ({MARKERS}))) = 0
  QUALIFY row_number() OVER (PARTITION BY fields[1], substr(file_name, 11, 8) ORDER BY file_name DESC, line_no DESC) = 1
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, customer_name NULLS FIRST, join_date NULLS FIRST) AS n
  FROM (SELECT * FROM daily UNION ALL SELECT *, NULL FROM bank_customers)
),
changed AS (
  SELECT v.* FROM versions v LEFT JOIN versions b ON b.customer_id = v.customer_id AND b.n = v.n - 1
  WHERE b.n IS NULL OR v.customer_name IS DISTINCT FROM b.customer_name OR v.join_date IS DISTINCT FROM b.join_date
)
SELECT customer_id, customer_name, join_date, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY n) AS valid_to FROM changed
"""


def write_shareable_copies(spark: SparkSession, inputs: BankInputs, base_path: str, secret: str) -> BankInputs:
    """Write the three tables without names or real ids and return the copies.

    Pseudonyms are random hexadecimal digits, which Zstandard stores in half their length and Snappy as they are.
    """
    copies = {name: write_table(shareable(table, secret), base_path, name, compression="zstd") for name, table in inputs.as_dict().items()}
    return BankInputs(**{name: read_table_back(spark, path) for name, path in copies.items()})


def shareable_copy_run(spark: SparkSession, base_dir: str, secret: str = "test-secret") -> DataFrame:
    """The ledger formed from shareable copies of the three tables."""
    copies = write_shareable_copies(spark, read_bank_inputs(spark, base_dir), scratch_path(spark, "shareable"), secret)
    return build_ledger(copies, by_account=True)


def _shared(name: str) -> str:
    return f"CASE WHEN {name} IN ({MARKERS}) THEN {name} ELSE sha256('test-secret' || {name}) END AS {name}"


SHAREABLE_COPY_RUN_SQL = f"""WITH
shared_tx AS (SELECT * REPLACE ({_shared('account_id')}) FROM bank_transactions),
shared_acc AS (SELECT * REPLACE ({_shared('account_id')}, {_shared('customer_id')}) FROM bank_accounts),
shared_cust AS (
  SELECT * REPLACE ({_shared('customer_id')},
    CASE WHEN customer_name IS NULL OR customer_name IN ({MARKERS}) THEN customer_name ELSE 'withheld' END AS customer_name) FROM bank_customers
),
{CLEAN_TRANSACTIONS.replace('bank_transactions', 'shared_tx')}, {CLEAN_ACCOUNTS.replace('bank_accounts', 'shared_acc')},
{CLEAN_CUSTOMERS.replace('bank_customers', 'shared_cust')}, {CLASSIFIED}, {LEDGER}
SELECT transaction_id, account_id, transaction_date, amount, transaction_type, year_month,
       customer_id, account_type, balance, customer_name, join_date FROM ledger
"""
