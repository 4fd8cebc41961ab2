"""What accounts and customers do over time: statements, unusual transactions and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import cents, from_cents
from ledgerkit.operators.ledger import DEPOSIT, WITHDRAWAL


def conflicting_balances(clean_accounts: DataFrame) -> DataFrame:
    """Accounts whose rows hold different balances: account_id, lowest and highest balance."""
    held = clean_accounts.groupBy("account_id").agg(F.min("balance").alias("lowest_balance"), F.max("balance").alias("highest_balance"))
    return held.where("lowest_balance != highest_balance")


def account_statements(transactions: DataFrame, clean_accounts: DataFrame) -> DataFrame:
    """Opening balance, deposits, withdrawals and closing balance per account and month.

    ``transactions`` are parsed and hold each transaction once; ``balance`` is what an account
    holds after all of them, so earlier months are worked back from it. Months between an
    account's first and last transaction are there too. Accounts with conflicting balances
    have no statement. Only deposits and withdrawals of a known day count.
    """
    kind, amount = F.col("transaction_type"), cents("amount")
    moved = transactions.where(kind.isin(DEPOSIT, WITHDRAWAL) & F.col("year_month").isNotNull()).groupBy("account_id", "year_month").agg(
        *(F.coalesce(F.sum(F.when(kind == name, amount)), F.lit(0)).alias(name) for name in (DEPOSIT, WITHDRAWAL))
    )
    balances = clean_accounts.groupBy("account_id").agg(F.min("balance").alias("balance"), F.max("balance").alias("highest")).where("balance = highest")
    first_day = F.to_date(F.concat("year_month", F.lit("-01")))
    months = moved.groupBy("account_id").agg(F.min(first_day).alias("first"), F.max(first_day).alias("last")).join(balances, "account_id").select(
        "account_id", cents("balance").alias("balance"), F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    # One row per account and month, so that even a very busy account's window is short.
    whole = months.withColumn("year_month", F.date_format("month", "yyyy-MM")).join(moved, ["account_id", "year_month"], "left").fillna(0, [DEPOSIT, WITHDRAWAL])
    later = Window.partitionBy("account_id").orderBy(F.desc("year_month")).rowsBetween(Window.unboundedPreceding, -1)
    closing = F.col("balance") - F.coalesce(F.sum(F.col(DEPOSIT) - F.col(WITHDRAWAL)).over(later), F.lit(0))
    return whole.withColumn("closing", closing).select(
        "account_id", "year_month", from_cents(F.col("closing") - F.col(DEPOSIT) + F.col(WITHDRAWAL)).alias("opening_balance"),
        from_cents(DEPOSIT).alias("total_deposit"), from_cents(WITHDRAWAL).alias("total_withdraw"), from_cents("closing").alias("closing_balance"),
    )


def unusual_transactions(transactions: DataFrame, days: int = 90, least_rows: int = 10, factor: int = 10) -> DataFrame:
    """Transactions of more than ``factor`` times what their account moved on average in the ``days`` days before.

    ``transactions`` are parsed. An account needs ``least_rows`` transactions in those days,
    with an average above 0. Histories come from one row per account and day, so a very busy
    account's window is as short as the calendar. The result adds usual_amount and usual_rows.
    """
    dated = transactions.where("transaction_date IS NOT NULL").withColumn("_day", F.to_date("transaction_date"))
    daily = dated.groupBy("account_id", "_day").agg(F.sum(cents("amount")).alias("cents"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("account_id").orderBy(F.unix_date("_day")).rangeBetween(-days, -1)
    usual = daily.select("account_id", "_day", F.sum("cents").over(before).alias("_cents"), F.sum("rows").over(before).alias("usual_rows"))
    known = usual.where((F.col("usual_rows") >= least_rows) & (F.col("_cents") > 0))
    far_above = cents("amount") * F.col("usual_rows") > factor * F.col("_cents")
    return dated.join(known, ["account_id", "_day"]).where(far_above).select(
        *transactions.columns, (from_cents("_cents") / F.col("usual_rows")).alias("usual_amount"), "usual_rows"
    )


def customer_retention(parsed_customers: DataFrame, ledger_summary: DataFrame) -> DataFrame:
    """Customers of each join month that are active so many months later, of all who joined then.

    A customer is active in a month with at least one ledger row. Months before the one they
    joined in don't count, nor do rows without a month.
    """
    joined = parsed_customers.where("join_date IS NOT NULL").select("customer_id", F.date_format("join_date", "yyyy-MM").alias("join_month")).distinct()
    sizes = joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("customers"))
    active = ledger_summary.where("year_month IS NOT NULL").select("customer_id", "year_month").distinct()

    def months(name: str) -> Column:
        return F.substring(name, 1, 4).cast("int") * 12 + F.substring(name, 6, 2).cast("int")

    numbered = active.join(joined, "customer_id").withColumn("month_number", months("year_month") - months("join_month")).where("month_number >= 0")
    counts = numbered.groupBy("join_month", "month_number").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "join_month").select(
        "join_month", "month_number", "customers", "active_customers", (F.col("active_customers") / F.col("customers")).alias("share")
    )
