"""Report jobs over the bank inputs under a base folder: each takes ``(spark, base_dir)``.

The ledger reports run on the account-month summary (transactions aggregated
before the join), the classification reports on the cleaned, unjoined
transactions, and the row-level ledger jobs on the ledger join.
Each job's reference SQL (DuckDB) sits beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import reports
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.joins import join_tables
from ledgerkit.operators.ledger import (
    LEDGER_COLUMNS,
    build_ledger,
    build_ledger_summary,
    classify_transactions,
    cleaned_profiles,
    parse_transactions,
)
from ledgerkit.operators.quality import table_diff
from ledgerkit.plans.sql_parts import (
    CLASSIFIED_CTES,
    LEDGER_CTES,
    money_sum,
    parsed_date,
    week_calendar,
    week_iso_diff,
)
from ledgerkit.session import scratch_path
from ledgerkit.sources.sinks import export_table, read_table_back, write_table
from ledgerkit.sources.tables import read_bank_inputs, read_input


def exported(df: DataFrame, name: str) -> DataFrame:
    """``df`` exported as report table ``name`` under a fresh folder and read back: Delta, or else Parquet."""
    spark = df.sparkSession
    written = export_table(df, scratch_path(spark, "reports"), name, "delta", "overwrite", "parquet")
    return read_table_back(spark, written.path, written.format)


def classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, unjoined transactions with parsed date, year_month and amount class."""
    return classify_transactions(drop_null_rows(read_input(spark, base_dir, "transactions")))


def summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger pre-aggregated to account-months, joined to account profiles."""
    return build_ledger_summary(read_bank_inputs(spark, base_dir))


def enriched_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger: cleaned transactions with parsed dates joined to cleaned accounts and customers."""
    return build_ledger(read_bank_inputs(spark, base_dir))


ENRICHED_LEDGER_SQL = LEDGER_CTES + f" SELECT {', '.join(LEDGER_COLUMNS)} FROM ledger"


def ledger_keep_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with left joins: transactions of unknown accounts or customers keep null details."""
    return build_ledger(read_bank_inputs(spark, base_dir), how="left")


LEDGER_KEEP_UNMATCHED_SQL = LEDGER_CTES + f"""
SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount, t.transaction_type, t.year_month,
       a.customer_id, a.account_type, a.balance, c.customer_name, {parsed_date('c.join_date')} AS join_date
FROM classified t
LEFT JOIN clean_acc a ON t.account_id = a.account_id
LEFT JOIN clean_cust c ON a.customer_id = c.customer_id
"""


def monthly_withdrawals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total withdrawn per account and month (table totalWithdrawal)."""
    return exported(reports.monthly_withdrawals(summary(spark, base_dir)), "totalWithdrawal")


MONTHLY_WITHDRAWALS_SQL = LEDGER_CTES + f"""
SELECT account_id, year_month, {money_sum('amount')} AS total_withdraw
FROM ledger WHERE transaction_type = 'withdrawal' GROUP BY account_id, year_month
"""


def monthly_deposits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total deposited per account and month (table totalWithDeposit)."""
    return exported(reports.monthly_deposits(summary(spark, base_dir)), "totalWithDeposit")


MONTHLY_DEPOSITS_SQL = LEDGER_CTES + f"""
SELECT account_id, year_month, {money_sum('amount')} AS total_deposit
FROM ledger WHERE transaction_type = 'deposit' GROUP BY account_id, year_month
"""


def monthly_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposit and withdrawal totals per account and month on one row."""
    return reports.monthly_flows(summary(spark, base_dir))


MONTHLY_FLOWS_SQL = LEDGER_CTES + f"""
SELECT account_id, year_month,
       {money_sum("CASE WHEN transaction_type = 'deposit' THEN amount END")} AS total_deposit,
       {money_sum("CASE WHEN transaction_type = 'withdrawal' THEN amount END")} AS total_withdraw
FROM ledger WHERE transaction_type IN ('deposit', 'withdrawal') GROUP BY account_id, year_month
"""


def monthly_balance_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances per account type and month, an account counted once per transaction (table totalBalance)."""
    return exported(reports.monthly_balance_by_type(summary(spark, base_dir)), "totalBalance")


MONTHLY_BALANCE_BY_TYPE_SQL = LEDGER_CTES + f"""
SELECT account_type, year_month, {money_sum('balance')} AS total_balance
FROM ledger GROUP BY account_type, year_month
"""


def monthly_balance_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balances per account type and month, each active account counted once per month."""
    return reports.monthly_balance_by_account(summary(spark, base_dir))


MONTHLY_BALANCE_BY_ACCOUNT_SQL = LEDGER_CTES + f"""
SELECT account_type, year_month, {money_sum('balance')} AS total_balance
FROM (SELECT DISTINCT account_id, account_type, balance, year_month FROM ledger)
GROUP BY account_type, year_month
"""


def balance_variant_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the two balance reports differ, as a multiset difference in both directions."""
    s = summary(spark, base_dir)
    return table_diff(reports.monthly_balance_by_type(s), reports.monthly_balance_by_account(s))


BALANCE_VARIANT_DIFF_SQL = LEDGER_CTES + f""",
by_type AS (SELECT account_type, year_month, {money_sum('balance')} AS total_balance
            FROM ledger GROUP BY account_type, year_month),
by_account AS (SELECT account_type, year_month, {money_sum('balance')} AS total_balance
               FROM (SELECT DISTINCT account_id, account_type, balance, year_month FROM ledger)
               GROUP BY account_type, year_month)
SELECT 'left_only' AS side, * FROM (SELECT * FROM by_type EXCEPT ALL SELECT * FROM by_account)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM by_account EXCEPT ALL SELECT * FROM by_type)
"""


def avg_amount_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean transaction amount per customer (table avgTransactionAmount)."""
    return exported(reports.avg_amount_per_customer(summary(spark, base_dir)), "avgTransactionAmount")


AVG_AMOUNT_PER_CUSTOMER_SQL = LEDGER_CTES + f"""
SELECT customer_id, {money_sum('amount')} / count(*) AS avg_transaction_amount
FROM ledger GROUP BY customer_id
"""


def customer_monthly_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits, withdrawals and transaction count per customer and month, for statements."""
    return reports.customer_monthly_flows(summary(spark, base_dir))


CUSTOMER_MONTHLY_FLOWS_SQL = LEDGER_CTES + f"""
SELECT customer_id, year_month,
       {money_sum("CASE WHEN transaction_type = 'deposit' THEN amount END")} AS total_deposit,
       {money_sum("CASE WHEN transaction_type = 'withdrawal' THEN amount END")} AS total_withdraw,
       count(*) AS transactions
FROM ledger GROUP BY customer_id, year_month
"""


def account_type_monthly_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposit and withdrawal totals and active accounts per account type and month."""
    return reports.account_type_monthly_flows(summary(spark, base_dir))


ACCOUNT_TYPE_MONTHLY_FLOWS_SQL = LEDGER_CTES + f"""
SELECT account_type, year_month,
       {money_sum("CASE WHEN transaction_type = 'deposit' THEN amount END")} AS total_deposit,
       {money_sum("CASE WHEN transaction_type = 'withdrawal' THEN amount END")} AS total_withdraw,
       count(DISTINCT account_id) AS accounts
FROM ledger WHERE transaction_type IN ('deposit', 'withdrawal') GROUP BY account_type, year_month
"""


def classified_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned transactions with parsed date, month and amount class (table enrichedClassifiedTransaction)."""
    return exported(classified(spark, base_dir), "enrichedClassifiedTransaction")


CLASSIFIED_TRANSACTIONS_SQL = CLASSIFIED_CTES + " SELECT * FROM classified"


def weekly_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified transactions per month, calendar week of month and class (table enrichedTransactionCountPerWeek)."""
    return exported(reports.weekly_class_counts(classified(spark, base_dir), "calendar"), "enrichedTransactionCountPerWeek")


WEEKLY_CLASS_COUNTS_SQL = CLASSIFIED_CTES + f"""
SELECT year_month, {week_calendar('transaction_date')} AS week_number, classifies,
       count(*) AS number_of_transactions
FROM classified GROUP BY ALL
"""


def weekly_class_counts_iso_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly class counts under the ISO-difference week formula, kept to compare with older outputs."""
    return reports.weekly_class_counts(classified(spark, base_dir), "iso_diff")


WEEKLY_CLASS_COUNTS_ISO_DIFF_SQL = CLASSIFIED_CTES + f"""
SELECT year_month, {week_iso_diff('transaction_date')} AS week_number, classifies,
       count(*) AS number_of_transactions
FROM classified GROUP BY ALL
"""


def week_of_month_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction day, the week of month under both week rules."""
    return reports.week_of_month_modes(classified(spark, base_dir))


WEEK_OF_MONTH_MODES_SQL = CLASSIFIED_CTES + f"""
SELECT day, strftime(day, '%Y-%m') AS year_month, {week_calendar('day')} AS week_calendar,
       {week_iso_diff('day')} AS week_iso_diff
FROM (SELECT DISTINCT CAST(transaction_date AS DATE) AS day FROM classified WHERE transaction_date IS NOT NULL)
"""


def max_amount_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest amount per amount class, as the job shows on the console."""
    largest = reports.max_amount_per_class(classified(spark, base_dir))
    largest = read_table_back(spark, write_table(largest, scratch_path(spark, "largest"), "maxAmountPerClass"))
    largest.show()
    return largest


MAX_AMOUNT_PER_CLASS_SQL = CLASSIFIED_CTES + """
SELECT classifies, max(amount) AS max_trans_amount FROM classified GROUP BY classifies
"""


def top_transactions_per_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole transactions carrying their class's largest amount, ties kept."""
    return reports.top_transactions_per_class(classified(spark, base_dir))


TOP_TRANSACTIONS_PER_CLASS_SQL = CLASSIFIED_CTES + """
SELECT c.* FROM classified c
JOIN (SELECT classifies, max(amount) AS m FROM classified GROUP BY classifies) x
  ON c.classifies = x.classifies AND c.amount = x.m
"""


def classified_ledger_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount classes over the joined ledger rows rather than the raw transactions."""
    return reports.classified_ledger_transactions(enriched_ledger(spark, base_dir))


CLASSIFIED_LEDGER_TRANSACTIONS_SQL = LEDGER_CTES + """
SELECT transaction_id, account_id, customer_id, year_month, amount,
       CASE WHEN amount > 1000 THEN 'high' WHEN amount >= 500 THEN 'medium'
            WHEN amount < 500 THEN 'low' ELSE 'None' END AS classifies
FROM ledger
"""


def transactions_before_join_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger transactions dated before their customer joined."""
    return reports.transactions_before_join_date(enriched_ledger(spark, base_dir))


TRANSACTIONS_BEFORE_JOIN_DATE_SQL = LEDGER_CTES + """
SELECT transaction_id, account_id, customer_id, transaction_date, join_date, amount
FROM ledger WHERE transaction_date < join_date
"""


def enrich_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, parsed transactions joined to cleaned accounts: the first of the two ledger joins.

    Built with the generic join operator: parent columns, then the account's
    customer_id, account_type and balance.
    """
    inputs = read_bank_inputs(spark, base_dir)
    tx = parse_transactions(drop_null_rows(inputs.transactions))
    return join_tables(
        tx,
        drop_null_rows(inputs.accounts).hint("shuffle_hash"),  # as in the ledger: no transaction is sorted
        [{"parentKey": "account_id", "childKey": "account_id", "operator": "=="}],
        "inner",
        ["*"],
        ["customer_id", "account_type", "balance"],
    )


ENRICH_ACCOUNTS_SQL = LEDGER_CTES + """
SELECT t.transaction_id, t.account_id, t.transaction_date, t.amount, t.transaction_type, t.year_month,
       a.customer_id, a.account_type, a.balance
FROM classified t JOIN clean_acc a ON t.account_id = a.account_id
"""


def customer_balance_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total balance and number of accounts per customer, from cleaned accounts and customers."""
    return reports.customer_balance_snapshot(cleaned_profiles(read_bank_inputs(spark, base_dir)))


CUSTOMER_BALANCE_SNAPSHOT_SQL = LEDGER_CTES + f"""
SELECT c.customer_id, c.customer_name, count(*) AS accounts, {money_sum('a.balance')} AS total_balance
FROM clean_acc a JOIN clean_cust c ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name
"""
