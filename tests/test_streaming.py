import re
from pathlib import Path

from ledgerkit.operators import reports
from ledgerkit.operators.ledger import build_ledger_summary, cleaned_profiles
from ledgerkit.operators.quality import same_rows
from ledgerkit.plans.incremental import MonthlyFlowsTable
from ledgerkit.schemas import REPORT_COLUMNS, TRANSACTION_FEED_SCHEMA
from ledgerkit.session import checkpoint_root
from tests.fixtures import bank_inputs


def _stage(spark, folder, batches):
    """Each batch of made-up transaction rows lands as its own arriving file."""
    inputs = bank_inputs(spark)
    for i, ids in enumerate(batches):
        inputs.transactions.where(inputs.transactions.transaction_id.isin(ids)).coalesce(1).write.parquet(
            f"{folder}/arrival={i}"
        )
    return inputs


BATCHES = [[5, 3], [1, 2, 9], [4, 6, 7, 8, 10]]


def test_late_batch_writes_only_its_month(spark, workdir):
    inputs = bank_inputs(spark)
    table = MonthlyFlowsTable(spark, workdir + "/flows", cleaned_profiles(inputs))
    late = inputs.transactions.transaction_id == 4  # booked in 2021-01
    table.merge(inputs.transactions.where(~late), 0)
    table.merge(inputs.transactions.where(late), 1)
    stored = spark.read.parquet(workdir + "/flows/report")
    assert {str(r["year_month"])[:7] for r in stored.where("batch_id = 1").collect()} == {"2021-01"}
    assert same_rows(table.report(), reports.monthly_flows(build_ledger_summary(inputs)).select(*table.report().columns))


def _report_tables(spark, target):
    """The ledger reports as any reader finds them, with the months' type declared."""
    return {
        name: spark.read.schema(f"{columns[0]} string, {columns[-1]} double" + ", year_month string" * (len(columns) == 3))
        .parquet(f"{target}/{name}").select(*columns)
        for name, columns in list(REPORT_COLUMNS.items())[:4]
    }


def _expected_reports(inputs):
    summary = build_ledger_summary(inputs)
    makers = (reports.monthly_withdrawals, reports.monthly_deposits, reports.monthly_balance_by_type, reports.avg_amount_per_customer)
    return {name: make(summary).select(*columns) for (name, columns), make in zip(REPORT_COLUMNS.items(), makers)}


# Made-up feed records: arrival number, time of receipt, transaction.
FEED = [
    (1, "2024-03-01 10:00:00", 7, "a1", "2024-03-01", 10.0, "deposit"),
    (2, "2024-03-02 10:00:00", 7, "a1", "2024-03-01", 12.0, "deposit"),
    (3, "2024-05-02 10:00:00", 7, "a1", "2024-03-01", None, "deposit"),  # incomplete: changes nothing
    (4, "2024-03-02 10:00:00", 8, "a1", "2024-03-02", 5.0, "fee"),
    (5, "2024-03-02 10:00:00", 8, "a1", "2024-03-02", 6.0, "fee"),  # as late as the one before, greater number
    (6, "2024-04-02 10:00:00", 25, "a2", "2024-03-02", 7.0, "deposit"),
]


def _feed(spark):
    from datetime import datetime

    return spark.createDataFrame([(a, datetime.fromisoformat(t), *r) for a, t, *r in FEED], TRANSACTION_FEED_SCHEMA)


def test_restated_months_compare_the_close_with_today(spark):
    from ledgerkit.operators.feed import restated_months

    got = restated_months(_feed(spark), spark.createDataFrame([("a1",), ("a2",), ("a2",)], "account_id string")).collect()
    # a1 was corrected within its month; a2's record came after the close and counts for both of its account rows.
    assert [tuple(r) for r in got] == [("a2", "2024-03", None, 14.0, None, None)]


def test_merging_flows_needs_no_scratch_tables(spark, workdir):
    inputs = bank_inputs(spark)
    scratch = Path(checkpoint_root(spark).removeprefix("file:"), "ledgerkit")
    before = set(scratch.glob("*"))
    MonthlyFlowsTable(spark, workdir + "/flows", cleaned_profiles(inputs)).merge(inputs.transactions, 0)
    assert set(scratch.glob("*")) == before
