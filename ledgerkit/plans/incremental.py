"""Keeping the monthly flow report current as batches of transactions arrive.

Two tables under one base path, both partitioned by ``year_month``:

``received``
    Per batch, the batch's transactions aggregated to account-month totals
    (row counts and integer-cent sums), also partitioned by ``batch_id``. Totals
    add up across batches, so the current totals of a key are the sum over its
    batches: the state grows with accounts x months x batches, not with rows. A
    batch is written with dynamic partition overwrite, so replaying a batch
    replaces its own totals instead of adding them twice.
``report``
    The monthly flows, one row per (account_id, year_month), in versions: a batch adds
    new versions of the months it touches and overwrites none (see
    :class:`ledgerkit.sources.versions.VersionedTable`).

Merging a batch recomputes only the months its rows touch, from the received totals
of those months (partition pruning). The account-months that it brings nothing for
have the same totals as before, so their rows come out unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from ledgerkit.operators import reports
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.ledger import account_month_totals, ledger_summary, parse_transactions
from ledgerkit.session import join_path
from ledgerkit.sources.versions import VersionedTable

FLOWS_SCHEMA = (
    StructType().add("account_id", StringType()).add("year_month", StringType())
    .add("total_deposit", DoubleType()).add("total_withdraw", DoubleType())
)
_DYNAMIC = {"partitionOverwriteMode": "dynamic"}


class MonthlyFlowsTable:
    """The monthly flow report under ``base_path``, merged batch by batch."""

    def __init__(self, spark: SparkSession, base_path: str, profiles: DataFrame):
        self.spark = spark
        self.profiles = profiles
        self.received_path = join_path(base_path, "received")
        self._report = VersionedTable(spark, join_path(base_path, "report"), FLOWS_SCHEMA, "year_month")

    def report(self) -> DataFrame:
        """The report table as it stands, in its column order."""
        return self._report.rows()

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Receive one batch of raw transactions and bring the account-months it touches up to date."""
        totals = account_month_totals(parse_transactions(drop_null_rows(batch))).withColumn(
            "batch_id", F.lit(batch_id)
        )
        totals.hint("rebalance", "year_month").write.mode("overwrite").options(**_DYNAMIC).partitionBy("year_month", "batch_id").parquet(
            self.received_path
        )
        received = self.spark.read.schema(totals.schema).parquet(self.received_path)
        mine = F.col("batch_id") == batch_id
        months = [r[0] for r in received.where(mine).select("year_month").distinct().collect()]  # bounded by the calendar
        if not months:
            return

        in_months = F.col("year_month").isin([m for m in months if m is not None])
        if None in months:
            in_months = in_months | F.col("year_month").isNull()
        # Totals add up over batches as over profiles, so they meet the profiles first and are grouped once, where they lie.
        profiles = self.profiles.hint("shuffle_hash")  # totals need no sorting to meet them
        merged = reports.monthly_flows(ledger_summary(received.where(in_months), profiles))
        self._report.replace(merged, batch_id)
