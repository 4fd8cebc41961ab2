"""Quality checks and customer reports on made-up rows, with results worked out by hand."""

import pytest

from ledgerkit.operators import quality, reports
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.ledger import build_ledger_summary, classify_transactions, cleaned_profiles
from tests.fixtures import ACCOUNTS, CUSTOMERS, TRANSACTIONS, bank_inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def clean(spark):
    """Cleaned transactions 1 to 7, accounts a1 to a3 and a6, customers c1 and c3."""
    inputs = bank_inputs(spark, accounts=[*ACCOUNTS, ("a6", "c3", "business", 1.0)])
    return {name: drop_null_rows(df) for name, df in inputs.as_dict().items()}


def test_rows_without_a_partner(clean):
    tx, accounts, customers = clean["transactions"], clean["accounts"], clean["customers"]
    assert _rows(quality.transactions_without_account(tx, accounts)) == [(7, "a9", "2024-03-01", -5.0, "transfer")]
    assert _rows(quality.dormant_accounts(accounts, tx)) == [("a6", "c3", "business", 1.0)]
    assert _rows(quality.orphan_accounts(accounts, customers, tx)) == [("a3", "c2", "checking", 50.0, 1)]
    assert _rows(quality.customers_with_transactions(customers, accounts, tx)) == [("c1", "Nan", "2020-01-01")]


def test_full_join_keeps_both_sides(spark):
    inputs = bank_inputs(spark)
    assert _rows(quality.accounts_customers_full(drop_null_rows(inputs.accounts), drop_null_rows(inputs.customers))) == [
        ("a1", "c1", "checking", 100.0, "Nan", "2020-01-01"),
        ("a2", "c1", "savings", 200.0, "Nan", "2020-01-01"),
        ("a3", "c2", "checking", 50.0, None, None),
        (None, "c3", None, None, "Three, Name", "2021-06-30"),
    ]


def test_repeated_keys(spark):
    changed = (2, "a1", "2024-03-04", 501.0, "deposit")
    inputs = bank_inputs(
        spark, transactions=[*TRANSACTIONS, TRANSACTIONS[0], changed, TRANSACTIONS[7]],
        accounts=[*ACCOUNTS, ("a1", "c1", "checking", 101.0), ACCOUNTS[2], ACCOUNTS[3]],
    )
    # Transaction 8 repeats with a NaN amount, which equals itself here.
    assert _rows(quality.duplicate_transaction_ids(inputs.transactions)) == [(1, 2, 1, True), (2, 2, 2, False), (8, 2, 1, True)]
    got = quality.duplicate_account_keys(drop_null_rows(inputs.accounts), drop_null_rows(inputs.transactions))
    assert _rows(got) == [("a1", 2, 2, 5), ("a3", 2, 1, 1)]


def test_transaction_types(spark):
    assert _rows(quality.transaction_type_profile(bank_inputs(spark).transactions)) == [
        ("NA", 1, 0, False), ("deposit", 6, 4, True), ("transfer", 1, 1, False), ("withdrawal", 2, 2, True),
    ]


def test_dates_that_are_no_days(spark):
    inputs = bank_inputs(
        spark, transactions=[*TRANSACTIONS, (11, "a1", "2024-02-30", 1.0, "fee")], customers=[*CUSTOMERS, ("c4", "Four", "01-02-2020")]
    )
    got = quality.unparseable_dates(drop_null_rows(inputs.transactions), drop_null_rows(inputs.customers))
    assert _rows(got) == [("customers", "c4", "01-02-2020"), ("transactions", "11", "2024-02-30")]


def test_flows_and_balances(spark):
    inputs = bank_inputs(spark)
    summary = build_ledger_summary(inputs)
    assert _rows(reports.customer_monthly_flows(summary)) == [
        ("c1", "2021-01", 1000.01, None, 1), ("c1", "2024-03", 999.99, 1000.0, 3), ("c1", "2024-12", None, 1000.01, 1),
    ]
    assert _rows(reports.account_type_monthly_flows(summary)) == [
        ("checking", "2024-03", 999.99, 1000.0, 1), ("savings", "2021-01", 1000.01, None, 1), ("savings", "2024-12", None, 1000.01, 1),
    ]
    assert _rows(reports.customer_balance_snapshot(cleaned_profiles(inputs))) == [("c1", "Nan", 2, 300.0)]


def test_weeks_of_month_under_both_rules(clean):
    got = {str(r["day"]): (r["week_calendar"], r["week_iso_diff"]) for r in reports.week_of_month_modes(classify_transactions(clean["transactions"])).collect()}
    assert got == {
        "2024-03-01": (1, 1), "2024-03-04": (2, 2), "2024-03-05": (2, 2), "2024-03-31": (5, 5),
        "2021-01-04": (2, -51), "2024-12-30": (6, -46),
    }


def test_customers_take_their_newest_good_record(spark):
    from ledgerkit.schemas import DELIVERY_LINES_SCHEMA
    from ledgerkit.sources.customers import customer_records, updated_customers

    old, new = "customers_20240301_b000000001.csv", "customers_20240302_b000000001.csv"
    lines = spark.createDataFrame([
        (old, 1, "customer_id,customer_name,join_date"), (old, 2, "c1,Old,2020-01-01"), (old, 3, 'c9,"Nine, B.",2024-03-01\r'),
        (new, 2, "c1,New,2020-01-02"), (new, 3, "c1,,2020-01-03"), (new, 4, "c3,Three"),
    ], DELIVERY_LINES_SCHEMA)
    records, held = customer_records(lines), bank_inputs(spark).customers
    expected = [("c1", "New", "2020-01-02"), ("c2", "Name Two", None), ("c3", "Three, Name", "2021-06-30"), ("c9", "Nine, B.", "2024-03-01")]
    columns = held.columns
    assert _rows(updated_customers(held, records).select(*columns)) == expected
    # Files taken in one after another, the newer one first, give the same table.
    later = updated_customers(held, records.where(records.file_name == new))
    assert _rows(updated_customers(later, records.where(records.file_name == old)).select(*columns)) == expected
