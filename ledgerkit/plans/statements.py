"""The daily job from delivered files to monthly customer statements.

Reference SQL (DuckDB) sits beside each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import reports
from ledgerkit.operators.ledger import build_ledger_summary
from ledgerkit.plans.delivery import FIELDS_SQL, GOOD_RECORD_SQL
from ledgerkit.plans.sql_parts import CLASSIFIED, CLEAN_ACCOUNTS, CLEAN_CUSTOMERS, CLEAN_TRANSACTIONS, LEDGER, MARKERS, money_sum
from ledgerkit.schemas import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
from ledgerkit.session import join_path, scratch_path
from ledgerkit.sources.customers import customer_records, updated_customers
from ledgerkit.sources.ingest import IngestTarget, ingest_transaction_files, read_loaded
from ledgerkit.sources.sinks import read_table_back, write_table
from ledgerkit.sources.tables import BankInputs, read_bank_inputs, read_delivery_lines, read_input


def update_customer_table(spark: SparkSession, held: DataFrame, lines: DataFrame, base_path: str, load_id: str) -> DataFrame:
    """Write ``held`` brought up to date from the customer files of ``lines``, and the bad records; returns the new table.

    Each load writes to folders of its own, ``customers/load=<load_id>`` and
    ``bad_customers/load=<load_id>``, so the table it starts from can be an earlier load's.
    """
    records = customer_records(lines)
    bad = records.where("NOT good").select("file_name", "line_no", "line")
    write_table(bad, join_path(base_path, "bad_customers"), f"load={load_id}")
    path = write_table(updated_customers(held, records), join_path(base_path, "customers"), f"load={load_id}")
    return read_table_back(spark, path)


def run_statements(spark: SparkSession, inputs: BankInputs, lines: DataFrame, base_path: str, load_id: str) -> DataFrame:
    """Take in delivered files and write the monthly statements of all customers; returns the statement table.

    Transactions are the held ones and all good records that loads under ``base_path`` have
    taken in, each file once; ``load_id`` names this load and is repeated after an
    interruption. One row per customer and month, under the customer's current name.
    """
    target = IngestTarget(join_path(base_path, "deliveries"))
    ingest_transaction_files(spark, lines, target, load_id)
    delivered = read_loaded(spark, target, target.target).select(*TRANSACTION_COLUMNS)
    customers = update_customer_table(spark, inputs.customers, lines, base_path, load_id).select(*CUSTOMER_COLUMNS)
    ledger = build_ledger_summary(BankInputs(inputs.transactions.unionByName(delivered), inputs.accounts, customers))
    statements = reports.customer_monthly_flows(ledger).join(customers.select("customer_id", "customer_name"), "customer_id")
    columns = ["customer_id", "year_month", "customer_name", "total_deposit", "total_withdraw", "transactions"]
    return read_table_back(spark, write_table(statements.select(*columns), join_path(base_path, "statements"), f"load={load_id}"))


def customer_file_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customers table brought up to date from the delivered customer files."""
    held, lines = read_input(spark, base_dir, "customers"), read_delivery_lines(spark, base_dir)
    return update_customer_table(spark, held, lines, scratch_path(spark, "customers"), "first").select(*CUSTOMER_COLUMNS)


_CUSTOMERS = f"""{FIELDS_SQL},
newest AS (
  SELECT fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS join_date FROM records
  WHERE starts_with(file_name, 'customers_') AND len(fields) = 3
    AND len(list_filter(fields, lambda x: x IN ({MARKERS}))) = 0
  QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC) = 1
),
current_customers AS (
  SELECT * FROM newest UNION ALL
  SELECT * FROM bank_customers WHERE customer_id NOT IN (SELECT customer_id FROM newest)
)"""

CUSTOMER_FILE_UPSERT_SQL = f"WITH {_CUSTOMERS} SELECT * FROM current_customers"


def delivery_to_statement_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customer statements from the held tables and all delivered files."""
    inputs, lines = read_bank_inputs(spark, base_dir), read_delivery_lines(spark, base_dir)
    return run_statements(spark, inputs, lines, scratch_path(spark, "statements"), "first")


DELIVERY_TO_STATEMENT_RUN_SQL = f"""WITH {_CUSTOMERS},
all_transactions AS (
  SELECT * FROM bank_transactions UNION ALL
  SELECT TRY_CAST(fields[1] AS BIGINT), fields[2], fields[3], TRY_CAST(fields[4] AS DOUBLE), fields[5]
  FROM records WHERE starts_with(file_name, 'transactions_') AND {GOOD_RECORD_SQL}
),
{CLEAN_TRANSACTIONS.replace("bank_transactions", "all_transactions")}, {CLEAN_ACCOUNTS},
{CLEAN_CUSTOMERS.replace("bank_customers", "current_customers")}, {CLASSIFIED}, {LEDGER}
SELECT customer_id, year_month, any_value(customer_name) AS customer_name,
       {money_sum("CASE WHEN transaction_type = 'deposit' THEN amount END")} AS total_deposit,
       {money_sum("CASE WHEN transaction_type = 'withdrawal' THEN amount END")} AS total_withdraw,
       count(*) AS transactions
FROM ledger GROUP BY customer_id, year_month
"""
