"""Reference SQL building blocks (DuckDB dialect) for checking the Spark jobs.

Each job module keeps the SQL of what it computes beside its code, built from the
common table expressions here: the cleaned inputs, parsed dates and the ledger.
The SQL reads the raw tables as views named ``bank_transactions``,
``bank_accounts``, ``bank_customers`` and ``delivery_lines``.
"""

from __future__ import annotations

from ledgerkit.schemas import MISSING_MARKERS


def sql_text_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


MARKERS = sql_text_list(MISSING_MARKERS)


def present_text(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} NOT IN ({MARKERS}))"


def present_double(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def parsed_date(c: str) -> str:
    """A valid date text as TIMESTAMP, else NULL."""
    pattern = r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}))?\s*$"
    return (
        f"CASE WHEN regexp_matches({c}, '{pattern}') THEN try_strptime("
        f"regexp_extract({c}, '{pattern}', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({c}, '{pattern}', 2), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') END"
    )


CLEAN_TRANSACTIONS = f"""
clean_tx AS (
  SELECT * FROM bank_transactions
  WHERE transaction_id IS NOT NULL
    AND {present_text('account_id')} AND {present_text('transaction_date')}
    AND {present_double('amount')} AND {present_text('transaction_type')}
)"""

CLEAN_ACCOUNTS = f"""
clean_acc AS (
  SELECT * FROM bank_accounts
  WHERE {present_text('account_id')} AND {present_text('customer_id')}
    AND {present_text('account_type')} AND {present_double('balance')}
)"""

CLEAN_CUSTOMERS = f"""
clean_cust AS (
  SELECT * FROM bank_customers
  WHERE {present_text('customer_id')} AND {present_text('customer_name')} AND {present_text('join_date')}
)"""

CLASSIFIED = f"""
classified AS (
  SELECT transaction_id, account_id, {parsed_date('transaction_date')} AS transaction_date,
         amount, transaction_type,
         strftime({parsed_date('transaction_date')}, '%Y-%m') AS year_month,
         CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium'
              WHEN amount < 500 THEN 'low' ELSE 'None' END AS classifies
  FROM clean_tx
)"""

LEDGER = f"""
ledger AS (
  SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount, t.transaction_type, t.year_month,
         a.customer_id, a.account_type, a.balance, c.customer_name,
         {parsed_date('c.join_date')} AS join_date
  FROM classified t
  JOIN clean_acc a ON t.account_id = a.account_id
  JOIN clean_cust c ON a.customer_id = c.customer_id
)"""

# WITH clause giving clean_tx, clean_acc, clean_cust, classified and ledger.
LEDGER_CTES = "WITH " + ",".join([CLEAN_TRANSACTIONS, CLEAN_ACCOUNTS, CLEAN_CUSTOMERS, CLASSIFIED, LEDGER])
CLASSIFIED_CTES = "WITH " + ",".join([CLEAN_TRANSACTIONS, CLASSIFIED])


def money_sum(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


def week_calendar(d: str) -> str:
    return f"CAST((day({d}) + isodow(date_trunc('month', {d})) - 2) // 7 + 1 AS INTEGER)"


def week_iso_diff(d: str) -> str:
    return f"CAST(weekofyear({d}) - weekofyear(date_trunc('month', {d})) + 1 AS INTEGER)"
