"""Jobs over the live transaction feed, with their reference SQL (DuckDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators import feed
from ledgerkit.operators.ledger import cleaned_profiles
from ledgerkit.plans.sql_parts import CLEAN_ACCOUNTS, CLEAN_CUSTOMERS, money_sum, parsed_date, present_double, present_text
from ledgerkit.sources.tables import read_bank_inputs, read_transaction_feed

COMPLETE_FEED = f"""
complete AS (
  SELECT * FROM transaction_feed
  WHERE arrival_id IS NOT NULL AND received_at IS NOT NULL AND transaction_id IS NOT NULL
    AND {present_text('account_id')} AND {present_text('transaction_date')}
    AND {present_double('amount')} AND {present_text('transaction_type')}
)"""


def month_close_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account-months to report again, as late or corrected transactions changed their totals after the close."""
    return feed.restated_months(read_transaction_feed(spark, base_dir), cleaned_profiles(read_bank_inputs(spark, base_dir)))


def _totals(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT account_id, year_month,
         {money_sum("CASE WHEN transaction_type = 'deposit' THEN amount END")} AS deposit,
         {money_sum("CASE WHEN transaction_type = 'withdrawal' THEN amount END")} AS withdraw
  FROM {source} JOIN clean_acc USING (account_id) JOIN clean_cust USING (customer_id) GROUP BY ALL
)"""


# Takes every transaction's version at every month's close.
MONTH_CLOSE_RESTATEMENT_SQL = f"""WITH {COMPLETE_FEED}, {CLEAN_ACCOUNTS}, {CLEAN_CUSTOMERS},
dated AS (SELECT *, strftime({parsed_date('transaction_date')}, '%Y-%m') AS year_month FROM complete),
months AS (SELECT DISTINCT year_month AS closed FROM dated WHERE year_month IS NOT NULL),
at_close AS (
  SELECT * FROM months JOIN dated ON received_at < strptime(closed || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY closed, transaction_id ORDER BY received_at DESC, arrival_id DESC) = 1
),
at_own_close AS (SELECT * FROM at_close WHERE closed = year_month),
at_end AS (
  SELECT * FROM dated
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, arrival_id DESC) = 1
),
{_totals("closing", "at_own_close")}, {_totals("final", "at_end")}
SELECT account_id, year_month, c.deposit AS closing_deposit, f.deposit AS final_deposit,
       c.withdraw AS closing_withdraw, f.withdraw AS final_withdraw
FROM closing c FULL JOIN final f USING (account_id, year_month)
WHERE year_month IS NOT NULL AND (c.deposit IS DISTINCT FROM f.deposit OR c.withdraw IS DISTINCT FROM f.withdraw)
"""
