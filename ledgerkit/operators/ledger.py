"""The ledger: cleaned transactions joined to their accounts and customers.

Row-level ledger
    ``transactions ⋈ (accounts ⋈ customers)``. Inner joins are associative, so
    the two dimension tables are joined first (both are small next to the
    transactions) and the transaction side is shuffled once, on ``account_id``,
    to meet the accounts in hash tables: it is never sorted, so the rows of a hot
    account stream through a task without filling its memory.

Account-month summary
    Every ledger report is a sum or count over ledger rows grouped by columns of
    the account, the customer and the month. A ledger row pairs one transaction
    with one matching account-and-customer row, so the transactions can be
    aggregated to ``(account_id, year_month)`` *before* the join: each aggregate is
    then repeated once per matching dimension row, exactly as its transactions
    would be. The aggregate runs map-side first, so a hot account shrinks to one
    row per task before any shuffle, and the join then moves report-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import amount_class, cents
from ledgerkit.functions.dates import parse_date_text, year_month
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.schemas import TRANSACTION_COLUMNS
from ledgerkit.sources.tables import BankInputs

LEDGER_COLUMNS = TRANSACTION_COLUMNS + [
    "year_month",
    "customer_id",
    "account_type",
    "balance",
    "customer_name",
    "join_date",
]

# Transaction types the flow reports sum; every other type is left out of them.
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"


def parse_transactions(clean_transactions: DataFrame) -> DataFrame:
    """Cleaned transactions with ``transaction_date`` as ``timestamp_ntz`` and a ``year_month`` key."""
    return clean_transactions.withColumn(
        "transaction_date", parse_date_text("transaction_date")
    ).withColumn("year_month", year_month("transaction_date"))


def classify_transactions(clean_transactions: DataFrame) -> DataFrame:
    """Cleaned, unjoined transactions with parsed date, ``year_month`` and amount class ``classifies``."""
    return parse_transactions(clean_transactions).withColumn("classifies", amount_class("amount"))


def parse_customers(clean_customers: DataFrame) -> DataFrame:
    return clean_customers.withColumn("join_date", parse_date_text("join_date"))


def account_profiles(
    clean_accounts: DataFrame, parsed_customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Accounts joined to their customers: one row per matching (account row, customer row).

    Both sides are dimension-sized; repeated keys multiply as the ledger needs.
    With ``how="left"`` accounts without a customer keep null customer columns.
    """
    return clean_accounts.join(parsed_customers, "customer_id", how).select(
        "account_id", "customer_id", "account_type", "balance", "customer_name", "join_date"
    )


def cleaned_profiles(inputs: BankInputs, how: str = "inner") -> DataFrame:
    return account_profiles(
        drop_null_rows(inputs.accounts), parse_customers(drop_null_rows(inputs.customers)), how
    )


def enrich_ledger(
    parsed_transactions: DataFrame, profiles: DataFrame, how: str = "inner", by_account: bool = False
) -> DataFrame:
    """Transactions joined to account profiles on ``account_id``, columns in ledger order.

    ``how="left"`` keeps transactions without a matching account. With ``by_account`` Spark may
    sort the transactions by account instead of only hashing the profiles: that takes memory,
    but rows of long ids are stored in far less space when equal ids are neighbours.
    """
    details = profiles if by_account else profiles.hint("shuffle_hash")
    # The month follows from the date, so it need not travel through the join.
    joined = parsed_transactions.drop("year_month").join(details, "account_id", how)
    return joined.withColumn("year_month", year_month("transaction_date")).select(*LEDGER_COLUMNS)


def build_ledger(inputs: BankInputs, how: str = "inner", by_account: bool = False) -> DataFrame:
    """The ledger from raw inputs: clean all three, parse dates, join (inner by default)."""
    tx = parse_transactions(drop_null_rows(inputs.transactions))
    return enrich_ledger(tx, cleaned_profiles(inputs, "left" if how == "left" else "inner"), how, by_account)


def account_month_totals(parsed_transactions: DataFrame) -> DataFrame:
    """Transactions aggregated to ``(account_id, year_month)``.

    Columns: ``rows`` (all types), ``amount_cents`` (all types), ``deposit_cents``
    and ``withdraw_cents`` (null when the month has no row of that exact type) and
    ``flow_rows`` (rows that are exactly deposit or withdrawal). Integer cents keep
    every later sum exact.
    """
    t = F.col("transaction_type")
    amount = cents("amount")
    return parsed_transactions.groupBy("account_id", "year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(amount).alias("amount_cents"),
        F.sum(F.when(t == DEPOSIT, amount)).alias("deposit_cents"),
        F.sum(F.when(t == WITHDRAWAL, amount)).alias("withdraw_cents"),
        F.count_if(t.isin(DEPOSIT, WITHDRAWAL)).alias("flow_rows"),
    )


def ledger_summary(totals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Account-month totals joined to account profiles: the ledger, pre-aggregated.

    One row per (account-month total, matching profile row), so summing any
    column over a grouping gives the sum over the corresponding ledger rows.
    """
    return totals.join(profiles, "account_id", "inner").select(
        "account_id",
        "year_month",
        "customer_id",
        "account_type",
        "balance",
        "rows",
        "amount_cents",
        "deposit_cents",
        "withdraw_cents",
        "flow_rows",
    )


def build_ledger_summary(inputs: BankInputs) -> DataFrame:
    """The pre-aggregated ledger from raw inputs."""
    totals = account_month_totals(parse_transactions(drop_null_rows(inputs.transactions)))
    return ledger_summary(totals, cleaned_profiles(inputs))
