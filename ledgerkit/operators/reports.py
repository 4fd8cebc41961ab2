"""Report operators over the ledger summary and the classified transactions.

Ledger reports take the account-month summary of
:func:`ledgerkit.operators.ledger.ledger_summary` and sum integer cents, so every
money total is exact and independent of partitioning. All groupings are hash
aggregates with a map-side partial step, so a hot account or month never
arrives at one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import amount_class, cents, from_cents
from ledgerkit.functions.dates import week_of_month
from ledgerkit.schemas import TRANSACTION_COLUMNS

CLASSIFIED_COLUMNS = TRANSACTION_COLUMNS + ["year_month", "classifies"]


def monthly_withdrawals(summary: DataFrame) -> DataFrame:
    """Total withdrawn per (account_id, year_month); months without a withdrawal give no row."""
    return (
        summary.where(F.col("withdraw_cents").isNotNull())
        .groupBy("account_id", "year_month")
        .agg(from_cents(F.sum("withdraw_cents")).alias("total_withdraw"))
    )


def monthly_deposits(summary: DataFrame) -> DataFrame:
    """Total deposited per (account_id, year_month); months without a deposit give no row."""
    return (
        summary.where(F.col("deposit_cents").isNotNull())
        .groupBy("account_id", "year_month")
        .agg(from_cents(F.sum("deposit_cents")).alias("total_deposit"))
    )


def monthly_flows(summary: DataFrame) -> DataFrame:
    """Deposit and withdrawal totals per (account_id, year_month) on one row; a missing side is null."""
    return (
        summary.where(F.col("flow_rows") > 0)
        .groupBy("account_id", "year_month")
        .agg(
            from_cents(F.sum("deposit_cents")).alias("total_deposit"),
            from_cents(F.sum("withdraw_cents")).alias("total_withdraw"),
        )
    )


def monthly_balance_by_type(summary: DataFrame) -> DataFrame:
    """Sum of balances per (account_type, year_month), an account counted once per transaction."""
    return summary.groupBy("account_type", "year_month").agg(
        from_cents(F.sum(cents("balance") * F.col("rows"))).alias("total_balance")
    )


def monthly_balance_by_account(summary: DataFrame) -> DataFrame:
    """Sum of balances per (account_type, year_month), each distinct account row active in the month once."""
    active = summary.select("account_id", "account_type", "balance", "year_month").distinct()
    return active.groupBy("account_type", "year_month").agg(
        from_cents(F.sum(cents("balance"))).alias("total_balance")
    )


def avg_amount_per_customer(summary: DataFrame) -> DataFrame:
    """Mean amount per customer over all ledger rows: exact sum divided by row count, unrounded."""
    return summary.groupBy("customer_id").agg(
        (from_cents(F.sum("amount_cents")) / F.sum("rows")).alias("avg_transaction_amount")
    )


def customer_monthly_flows(summary: DataFrame) -> DataFrame:
    """Per (customer_id, year_month): deposit and withdrawal totals and the count of all ledger rows."""
    return summary.groupBy("customer_id", "year_month").agg(
        from_cents(F.sum("deposit_cents")).alias("total_deposit"),
        from_cents(F.sum("withdraw_cents")).alias("total_withdraw"),
        F.sum("rows").alias("transactions"),
    )


def account_type_monthly_flows(summary: DataFrame) -> DataFrame:
    """Per (account_type, year_month) with flow rows: totals and distinct active accounts.

    Aggregated per account first, so the distinct count needs no expand step.
    """
    per_account = (
        summary.where(F.col("flow_rows") > 0)
        .groupBy("account_type", "year_month", "account_id")
        .agg(F.sum("deposit_cents").alias("d"), F.sum("withdraw_cents").alias("w"))
    )
    return per_account.groupBy("account_type", "year_month").agg(
        from_cents(F.sum("d")).alias("total_deposit"),
        from_cents(F.sum("w")).alias("total_withdraw"),
        F.count(F.lit(1)).alias("accounts"),
    )


def weekly_class_counts(classified: DataFrame, mode: str = "calendar") -> DataFrame:
    """Classified transactions counted per (year_month, week_number, classifies)."""
    return (
        classified.withColumn("week_number", week_of_month("transaction_date", mode))
        .groupBy("year_month", "week_number", "classifies")
        .agg(F.count(F.lit(1)).alias("number_of_transactions"))
    )


def weekly_class_counts_with_max(classified: DataFrame, mode: str = "calendar") -> DataFrame:
    """Weekly class counts with each group's largest amount as ``max_amount``.

    The maximum per class is the maximum of its groups' maxima, so one pass over
    the classified rows serves both the weekly counts and the per-class maxima.
    """
    return (
        classified.withColumn("week_number", week_of_month("transaction_date", mode))
        .groupBy("year_month", "week_number", "classifies")
        .agg(F.count(F.lit(1)).alias("number_of_transactions"), F.max("amount").alias("max_amount"))
    )


def max_amount_per_class(classified: DataFrame) -> DataFrame:
    """Largest amount per amount class."""
    return classified.groupBy("classifies").agg(F.max("amount").alias("max_trans_amount"))


def top_transactions_per_class(classified: DataFrame) -> DataFrame:
    """Whole rows whose amount equals their class's largest amount, ties and repeats kept.

    The maximum per class is a partial aggregate; its result has one row per class
    (at most four: high, medium, low and None), so it is broadcast and the rows are
    filtered where they lie. No window puts a whole class into one task.
    """
    maxima = max_amount_per_class(classified)
    return classified.join(
        F.broadcast(maxima),
        (classified["classifies"] == maxima["classifies"]) & (classified["amount"] == maxima["max_trans_amount"]),
        "left_semi",
    ).select(*CLASSIFIED_COLUMNS)


def week_of_month_modes(classified: DataFrame) -> DataFrame:
    """Per distinct transaction day: year_month and the week of month under both rules."""
    days = classified.where(F.col("transaction_date").isNotNull()).select(
        F.to_date("transaction_date").alias("day")
    ).distinct()
    return days.select(
        "day",
        F.date_format("day", "yyyy-MM").alias("year_month"),
        week_of_month("day", "calendar").alias("week_calendar"),
        week_of_month("day", "iso_diff").alias("week_iso_diff"),
    )


def classified_ledger_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger rows with the amount class, as the joined-table variant of classification."""
    return ledger.select(
        "transaction_id", "account_id", "customer_id", "year_month", "amount",
        amount_class("amount").alias("classifies"),
    )


def transactions_before_join_date(ledger: DataFrame) -> DataFrame:
    """Ledger rows dated strictly before their customer's join date; null dates left out."""
    return ledger.where(F.col("transaction_date") < F.col("join_date")).select(
        "transaction_id", "account_id", "customer_id", "transaction_date", "join_date", "amount"
    )


def customer_balance_snapshot(profiles: DataFrame) -> DataFrame:
    """Per customer: name, number of account rows and their exact total balance.

    Takes the account profiles (cleaned accounts joined to cleaned customers);
    every matching account row counts, as it does in the ledger.
    """
    return profiles.groupBy("customer_id", "customer_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        from_cents(F.sum(cents("balance"))).alias("total_balance"),
    )
