"""The live feed of transactions, in which records are sent again and corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import cents, from_cents
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.ledger import DEPOSIT, WITHDRAWAL, parse_transactions
from ledgerkit.schemas import TRANSACTION_COLUMNS

CURRENT_COLUMNS = [*TRANSACTION_COLUMNS, "received_at", "arrival_id"]


def latest_records(records: DataFrame, *keys: str) -> DataFrame:
    """The latest of ``records`` per ``keys``: greatest ``received_at``, then greatest ``arrival_id``.

    A partial aggregate, so a key with very many records shrinks before the shuffle.
    """
    order = ["received_at", "arrival_id"]
    others = [name for name in records.columns if name not in (*keys, *order)]
    latest = records.groupBy(*keys).agg(F.max(F.struct(*order, *others)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*records.columns)


def restated_months(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Account-months whose deposits or withdrawals changed after the month closed.

    A month closes when the next one begins, and a transaction counts by its latest complete
    record so far. As closes fall on month ends, only a transaction's last record of each
    month of receipt matters: it stood at the close of its own booking month if it had come by
    then and no later one had, and it stands today if none followed at all.
    """
    records = parse_transactions(drop_null_rows(feed)).withColumn("received", F.date_format("received_at", "yyyy-MM"))
    by_month = latest_records(
        records.select(
            "transaction_id", "received", "received_at", "arrival_id", "account_id", "year_month", "transaction_type",
            cents("amount").alias("cents"),
        ),
        "transaction_id", "received",
    )
    following = F.lead("received").over(Window.partitionBy("transaction_id").orderBy("received"))
    stood = (F.col("received") <= F.col("year_month")) & (F.col("next").isNull() | (F.col("next") > F.col("year_month")))

    def total(kind: str, counts: Column) -> Column:
        return F.sum(F.when(counts & (F.col("transaction_type") == kind), F.col("cents")))

    totals = by_month.withColumn("next", following).where("year_month IS NOT NULL").groupBy("account_id", "year_month").agg(
        total(DEPOSIT, stood).alias("closing_deposit"), total(DEPOSIT, F.col("next").isNull()).alias("final_deposit"),
        total(WITHDRAWAL, stood).alias("closing_withdraw"), total(WITHDRAWAL, F.col("next").isNull()).alias("final_withdraw"),
    )
    changed = totals.where("NOT (closing_deposit <=> final_deposit AND closing_withdraw <=> final_withdraw)")
    # Each matching account row repeats the transactions, as it does in the ledger.
    rows = profiles.groupBy("account_id").agg(F.count(F.lit(1)).alias("profiles"))
    return changed.join(rows, "account_id").select(
        "account_id", "year_month",
        *(from_cents(F.col(c) * F.col("profiles")).alias(c) for c in totals.columns[2:]),
    )
