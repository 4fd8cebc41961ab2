"""Cleaning and data-quality jobs over the bank inputs: each takes ``(spark, base_dir)``.

Reference SQL (DuckDB) for each job sits beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import approx, cleaning, quality
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.ledger import build_ledger_summary, classify_transactions
from ledgerkit.plans.sql_parts import (
    CLEAN_ACCOUNTS,
    CLEAN_CUSTOMERS,
    CLEAN_TRANSACTIONS,
    LEDGER_CTES,
    MARKERS,
    parsed_date,
    present_double,
    present_text,
)
from ledgerkit.schemas import INPUT_COLUMNS, INPUT_TABLES
from ledgerkit.session import join_path, scratch_path
from ledgerkit.sources.tables import read_bank_inputs, read_input, read_table, table_path

_TX_KEPT = (
    f"transaction_id IS NOT NULL AND {present_text('account_id')} AND {present_text('transaction_date')} "
    f"AND {present_double('amount')} AND {present_text('transaction_type')}"
)
_ACC_KEPT = (
    f"{present_text('account_id')} AND {present_text('customer_id')} "
    f"AND {present_text('account_type')} AND {present_double('balance')}"
)
_CUST_KEPT = f"{present_text('customer_id')} AND {present_text('customer_name')} AND {present_text('join_date')}"


def nan_to_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions with NaN (and the text NaN) replaced by null."""
    return cleaning.nan_to_null(read_input(spark, base_dir, "transactions"))


NAN_TO_NULL_SQL = """
SELECT transaction_id, nullif(account_id, 'NaN') AS account_id, nullif(transaction_date, 'NaN') AS transaction_date,
       CASE WHEN NOT isnan(amount) THEN amount END AS amount, nullif(transaction_type, 'NaN') AS transaction_type
FROM bank_transactions
"""


def drop_null_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions without any missing value: the cleaning step."""
    return cleaning.drop_null_rows(read_input(spark, base_dir, "transactions"))


DROP_NULL_ROWS_SQL = f"SELECT * FROM bank_transactions WHERE {_TX_KEPT}"


def rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions with at least one missing value: the quarantine of cleaning."""
    return cleaning.rejected_rows(read_input(spark, base_dir, "transactions"))


REJECTED_ROWS_SQL = f"SELECT * FROM bank_transactions WHERE NOT ({_TX_KEPT})"


def null_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and rejected rows per input table; the counts are logged too."""
    audit = cleaning.null_row_audit(read_bank_inputs(spark, base_dir).as_dict())
    rows = audit.collect()  # one for each input table
    cleaning.log_null_row_audit(rows)
    return spark.createDataFrame(rows, audit.schema)


NULL_ROW_AUDIT_SQL = f"""
SELECT 'transactions' AS dataset, count(*) AS total_rows, count(*) FILTER (NOT ({_TX_KEPT})) AS rejected_rows,
       count(*) FILTER ({_TX_KEPT}) AS kept_rows FROM bank_transactions
UNION ALL
SELECT 'accounts', count(*), count(*) FILTER (NOT ({_ACC_KEPT})), count(*) FILTER ({_ACC_KEPT}) FROM bank_accounts
UNION ALL
SELECT 'customers', count(*), count(*) FILTER (NOT ({_CUST_KEPT})), count(*) FILTER ({_CUST_KEPT}) FROM bank_customers
"""


def clean_tables(tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Clean any tables by dataset name; returns ``(dataset, row_id, missing_columns)`` per rejected row.

    Kept rows go to ``<target>/<dataset>/kept`` and rejected ones, unchanged, to
    ``<target>/<dataset>/rejected``, as Parquet. Row counts ride on the writes and are logged.
    """
    reports = []
    for name, df in tables.items():
        counts = {}
        for part, rows in (("kept", drop_null_rows(df)), ("rejected", cleaning.rejected_rows(df))):
            seen = Observation(f"{part} rows of {name}")
            rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(join_path(target, f"{name}/{part}"))
            counts[f"{part}_rows"] = seen.get["rows"]
        cleaning.log_null_row_audit([{"dataset": name, "total_rows": sum(counts.values()), **counts}])
        rejected = df.sparkSession.read.schema(df.schema).parquet(join_path(target, f"{name}/rejected"))
        reports.append(cleaning.missing_columns(rejected).select(F.lit(name).alias("dataset"), "row_id", "missing_columns"))
    return reduce(DataFrame.union, reports)


def input_cleaning_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All input tables cleaned into kept and rejected rows; returns why each rejected row was rejected."""
    return clean_tables(read_bank_inputs(spark, base_dir).as_dict(), scratch_path(spark, "cleaned-inputs"))


INPUT_CLEANING_RUN_SQL = f"""
SELECT * FROM (
    SELECT 'transactions' AS dataset, CAST(transaction_id AS VARCHAR) AS row_id, [x FOR x IN [
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN NOT ({present_text('account_id')}) THEN 'account_id' END,
        CASE WHEN NOT ({present_text('transaction_date')}) THEN 'transaction_date' END,
        CASE WHEN NOT ({present_double('amount')}) THEN 'amount' END,
        CASE WHEN NOT ({present_text('transaction_type')}) THEN 'transaction_type' END] IF x IS NOT NULL] AS missing_columns
    FROM bank_transactions
    UNION ALL
    SELECT 'accounts', account_id, [x FOR x IN [
        CASE WHEN NOT ({present_text('account_id')}) THEN 'account_id' END,
        CASE WHEN NOT ({present_text('customer_id')}) THEN 'customer_id' END,
        CASE WHEN NOT ({present_text('account_type')}) THEN 'account_type' END,
        CASE WHEN NOT ({present_double('balance')}) THEN 'balance' END] IF x IS NOT NULL]
    FROM bank_accounts
    UNION ALL
    SELECT 'customers', customer_id, [x FOR x IN [
        CASE WHEN NOT ({present_text('customer_id')}) THEN 'customer_id' END,
        CASE WHEN NOT ({present_text('customer_name')}) THEN 'customer_name' END,
        CASE WHEN NOT ({present_text('join_date')}) THEN 'join_date' END] IF x IS NOT NULL]
    FROM bank_customers
) WHERE len(missing_columns) > 0
"""


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, NaNs and marker texts per input table and column."""
    return cleaning.missing_value_profile(read_bank_inputs(spark, base_dir).as_dict())


def _profile_sql(dataset: str, table: str, columns: dict[str, str]) -> str:
    parts = []
    for name, kind in columns.items():
        nans = f"count(*) FILTER (isnan({name}))" if kind == "double" else "0"
        markers = f"count(*) FILTER ({name} IN ({MARKERS}))" if kind == "text" else "0"
        nulls = f"count(*) FILTER ({name} IS NULL)"
        parts.append(
            f"SELECT '{dataset}' AS dataset, '{name}' AS column_name, {nulls} AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans, CAST({markers} AS BIGINT) AS markers, "
            f"{nulls} + {nans} + {markers} AS missing FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile_sql(
            "transactions",
            "bank_transactions",
            {"transaction_id": "long", "account_id": "text", "transaction_date": "text",
             "amount": "double", "transaction_type": "text"},
        ),
        _profile_sql(
            "accounts",
            "bank_accounts",
            {"account_id": "text", "customer_id": "text", "account_type": "text", "balance": "double"},
        ),
        _profile_sql(
            "customers", "bank_customers", {"customer_id": "text", "customer_name": "text", "join_date": "text"}
        ),
    ]
)


def input_schema_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each input has rows and exactly the expected columns in order, as stored in its files."""
    stored = {name: read_table(spark, table_path(base_dir, table)) for name, table in INPUT_TABLES.items()}
    return quality.table_check(stored, INPUT_COLUMNS)


INPUT_SCHEMA_CHECK_SQL = """
SELECT 'transactions' AS dataset, count(*) AS rows, TRUE AS columns_ok, count(*) > 0 AS passed FROM bank_transactions
UNION ALL SELECT 'accounts', count(*), TRUE, count(*) > 0 FROM bank_accounts
UNION ALL SELECT 'customers', count(*), TRUE, count(*) > 0 FROM bank_customers
"""


def duplicate_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction ids on more than one row, exact re-sends told from changed ones."""
    return quality.duplicate_transaction_ids(read_input(spark, base_dir, "transactions"))


DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT transaction_id, sum(n) AS rows, count(*) AS versions, count(*) = 1 AS exact_copies_only
FROM (SELECT transaction_id, account_id, transaction_date, amount, transaction_type, count(*) AS n
      FROM bank_transactions GROUP BY ALL)
GROUP BY transaction_id HAVING sum(n) > 1
"""


def duplicate_account_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account ids delivered more than once, with the transactions they multiply."""
    return quality.duplicate_account_keys(
        read_input(spark, base_dir, "accounts"), read_input(spark, base_dir, "transactions")
    )


DUPLICATE_ACCOUNT_KEYS_SQL = """
SELECT d.account_id, d.rows, d.versions, coalesce(t.n, 0) AS transactions
FROM (SELECT account_id, sum(n) AS rows, count(*) AS versions
      FROM (SELECT account_id, customer_id, account_type, balance, count(*) AS n FROM bank_accounts GROUP BY ALL)
      GROUP BY account_id HAVING sum(n) > 1) d
LEFT JOIN (SELECT account_id, count(*) AS n FROM bank_transactions GROUP BY account_id) t USING (account_id)
"""


def transaction_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact transaction type text, before and after cleaning."""
    return quality.transaction_type_profile(read_input(spark, base_dir, "transactions"))


TRANSACTION_TYPE_PROFILE_SQL = f"""
SELECT transaction_type, count(*) AS rows, count(*) FILTER ({_TX_KEPT}) AS cleaned_rows,
       coalesce(transaction_type IN ('deposit', 'withdrawal'), FALSE) AS in_reports
FROM bank_transactions GROUP BY transaction_type
"""


def _clean(spark: SparkSession, base_dir: str, dataset: str) -> DataFrame:
    return drop_null_rows(read_input(spark, base_dir, dataset))


def transactions_without_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned transactions whose account is unknown, which the ledger drops."""
    return quality.transactions_without_account(
        _clean(spark, base_dir, "transactions"), _clean(spark, base_dir, "accounts")
    )


TRANSACTIONS_WITHOUT_ACCOUNT_SQL = f"""WITH {CLEAN_TRANSACTIONS}, {CLEAN_ACCOUNTS}
SELECT * FROM clean_tx t WHERE NOT EXISTS (SELECT 1 FROM clean_acc a WHERE a.account_id = t.account_id)
"""


def dormant_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned accounts without any cleaned transaction."""
    return quality.dormant_accounts(_clean(spark, base_dir, "accounts"), _clean(spark, base_dir, "transactions"))


DORMANT_ACCOUNTS_SQL = f"""WITH {CLEAN_TRANSACTIONS}, {CLEAN_ACCOUNTS}
SELECT * FROM clean_acc a WHERE NOT EXISTS (SELECT 1 FROM clean_tx t WHERE a.account_id = t.account_id)
"""


def orphan_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned accounts whose customer is unknown, with their transaction counts."""
    return quality.orphan_accounts(
        _clean(spark, base_dir, "accounts"),
        _clean(spark, base_dir, "customers"),
        _clean(spark, base_dir, "transactions"),
    )


ORPHAN_ACCOUNTS_SQL = f"""WITH {CLEAN_TRANSACTIONS}, {CLEAN_ACCOUNTS}, {CLEAN_CUSTOMERS}
SELECT a.*, (SELECT count(*) FROM clean_tx t WHERE t.account_id = a.account_id) AS transactions
FROM clean_acc a WHERE NOT EXISTS (SELECT 1 FROM clean_cust c WHERE c.customer_id = a.customer_id)
"""


def customers_with_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned customers with at least one ledger transaction."""
    return quality.customers_with_transactions(
        _clean(spark, base_dir, "customers"),
        _clean(spark, base_dir, "accounts"),
        _clean(spark, base_dir, "transactions"),
    )


CUSTOMERS_WITH_TRANSACTIONS_SQL = LEDGER_CTES + """
SELECT * FROM clean_cust c WHERE c.customer_id IN (SELECT customer_id FROM ledger)
"""


def accounts_customers_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned accounts and customers matched on customer_id, unmatched rows of both kept."""
    return quality.accounts_customers_full(_clean(spark, base_dir, "accounts"), _clean(spark, base_dir, "customers"))


ACCOUNTS_CUSTOMERS_FULL_SQL = f"""WITH {CLEAN_ACCOUNTS}, {CLEAN_CUSTOMERS}
SELECT a.account_id, CASE WHEN a.account_id IS NOT NULL THEN a.customer_id ELSE c.customer_id END AS customer_id,
       a.account_type, a.balance, c.customer_name, c.join_date
FROM clean_acc a FULL OUTER JOIN clean_cust c ON a.customer_id = c.customer_id
"""


def unparseable_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned transactions and customers whose date text is not a valid day."""
    return quality.unparseable_dates(_clean(spark, base_dir, "transactions"), _clean(spark, base_dir, "customers"))


UNPARSEABLE_DATES_SQL = f"""WITH {CLEAN_TRANSACTIONS}, {CLEAN_CUSTOMERS}
SELECT 'transactions' AS dataset, CAST(transaction_id AS VARCHAR) AS row_id, transaction_date AS date_text
FROM clean_tx WHERE {parsed_date('transaction_date')} IS NULL
UNION ALL
SELECT 'customers', customer_id, join_date FROM clean_cust WHERE {parsed_date('join_date')} IS NULL
"""


def approx_active_accounts_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active accounts and exact ledger rows per month."""
    return approx.active_accounts_per_month(build_ledger_summary(read_bank_inputs(spark, base_dir)))


def approx_amount_quantiles_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per class."""
    return approx.amount_quantiles_per_class(classify_transactions(_clean(spark, base_dir, "transactions")))


def approx_heavy_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts holding a large share of the classified transactions."""
    return approx.heavy_accounts(classify_transactions(_clean(spark, base_dir, "transactions")))


def late_row_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far transactions of the live feed arrive behind the newest date seen, to size the streams' late-data window."""
    return quality.late_row_profile(read_table(spark, table_path(base_dir, "transaction_feed")))


LATE_ROW_PROFILE_SQL = f"""
WITH f AS (
  SELECT received_at, arrival_id, CAST({parsed_date('transaction_date')} AS DATE) AS day
  FROM transaction_feed WHERE arrival_id IS NOT NULL AND received_at IS NOT NULL AND {_TX_KEPT}
),
r AS (SELECT *, max(day) OVER (ORDER BY received_at, arrival_id ROWS UNBOUNDED PRECEDING) - day AS days_late FROM f)
SELECT strftime(received_at, '%Y-%m') AS delivery_month, count(*) AS rows,
       count(*) FILTER (days_late > 30) AS late_rows, max(days_late) AS max_days_late
FROM r GROUP BY ALL
"""
