"""Statements, unusual transactions, retention, customer history and shareable copies on small made-up rows."""

from datetime import date, datetime

from ledgerkit.operators import activity
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.ledger import parse_transactions
from ledgerkit.operators.sharing import shareable
from ledgerkit.schemas import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerkit.sources.customers import customer_history


def _transactions(spark, rows):
    return parse_transactions(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], TRANSACTIONS_SCHEMA))


def test_statements_join_up_over_quiet_months(spark):
    rows = [("a", "2023-11-30", 10.1, "deposit"), ("a", "2024-02-01", 3.0, "withdrawal"), ("a", "2024-02-02", 0.3, "deposit"),
            ("a", "2024-03-01", 5.0, "fee"), ("a", "no day", 7.0, "deposit"), ("b", "2024-01-01", 1.0, "deposit"), ("c", "2024-01-01", 1.0, "deposit")]
    accounts = spark.createDataFrame([("a", "c1", "x", 100.0), ("a", "c1", "y", 100.0), ("b", "c1", "x", 1.0), ("b", "c1", "x", 2.0)], ACCOUNTS_SCHEMA)
    got = activity.account_statements(_transactions(spark, rows), accounts).orderBy("year_month").collect()
    assert [tuple(r) for r in got] == [
        ("a", "2023-11", 92.6, 10.1, 0.0, 102.7), ("a", "2023-12", 102.7, 0.0, 0.0, 102.7),
        ("a", "2024-01", 102.7, 0.0, 0.0, 102.7), ("a", "2024-02", 102.7, 0.3, 3.0, 100.0),
    ]
    assert [tuple(r) for r in activity.conflicting_balances(accounts).collect()] == [("b", 1.0, 2.0)]


def test_unusual_transactions_look_back_90_days_only(spark):
    history = [("a", "2024-01-01 23:00:00", 1.0, "fee")] * 10
    later = [("a", "2024-03-31", 10.01, "deposit"), ("a", "2024-03-31", 10.0, "deposit"), ("a", "2024-04-01", 1000.0, "deposit")]
    got = activity.unusual_transactions(_transactions(spark, history + later)).collect()
    # Ten times the usual amount is not above it, and on 1 April the ten rows are 91 days old.
    assert [(r["transaction_date"], r["amount"], r["usual_amount"], r["usual_rows"]) for r in got] == [(datetime(2024, 3, 31), 10.01, 1.0, 10)]


def test_retention_counts_customers_once(spark):
    customers = spark.createDataFrame([("x", datetime(2024, 1, 5)), ("y", datetime(2024, 1, 9)), ("z", None)], "customer_id string, join_date timestamp_ntz")
    months = [("x", "2023-12"), ("x", "2024-01"), ("x", "2024-01"), ("x", "2025-02"), ("y", "2024-01"), ("y", None), ("z", "2024-01")]
    got = activity.customer_retention(customers, spark.createDataFrame(months, "customer_id string, year_month string"))
    assert sorted(map(tuple, got.collect())) == [("2024-01", 0, 2, 2, 1.0), ("2024-01", 13, 2, 1, 0.5)]


def test_customer_history_merges_versions_that_change_nothing(spark):
    held = spark.createDataFrame([("c1", "Ann", None), ("c2", "Bo", "2020-01-01")], CUSTOMERS_SCHEMA)
    files = [("customers_20240103_b1.csv", 2, "c1", "Ann", "2020-05-05"), ("customers_20240103_b1.csv", 5, "c1", "Anne", "2020-05-05"),
             ("customers_20240105_b2.csv", 2, "c1", "Anne", "2020-05-05"), ("customers_20240109_b3.csv", 2, "c1", "Ann", None),
             ("customers_20240102_b0.csv", 2, "c2", "Bo", "2020-01-01"), ("customers_20240102_b0.csv", 3, "c3", "Cy", "2021-01-01")]
    records = spark.createDataFrame([(*f, f[-1] is not None) for f in files], "file_name string, line_no int, customer_id string, customer_name string, join_date string, good boolean")
    got = customer_history(held, records).select("customer_id", "customer_name", "valid_from", "valid_to").collect()
    third = date(2024, 1, 3)
    assert sorted(map(tuple, got), key=str) == sorted(
        [("c1", "Ann", None, third), ("c1", "Anne", third, None), ("c2", "Bo", None, None), ("c3", "Cy", date(2024, 1, 2), None)], key=str
    )


def test_shareable_copies_keep_joins_and_missing_values(spark):
    accounts = spark.createDataFrame([("a1", "c1", "x", 1.0), ("NA", None, "x", None)], ACCOUNTS_SCHEMA)
    customers = spark.createDataFrame([("c1", "Ann", "2020-01-01"), ("C1", "", None)], CUSTOMERS_SCHEMA)
    one, two = shareable(accounts, "s").collect()
    named, nameless = shareable(customers, "s").collect()
    assert one["customer_id"] == named["customer_id"] != nameless["customer_id"] and len(one["account_id"]) == 64
    assert tuple(two) == ("NA", None, "x", None) and (named["customer_name"], nameless["customer_name"]) == ("withheld", "")
    assert shareable(accounts, "t").first()["account_id"] != one["account_id"]
    assert drop_null_rows(shareable(accounts, "s")).count() == drop_null_rows(accounts).count()


def test_shareable_copies_are_stored_compactly(spark, workdir):
    from pathlib import Path

    from ledgerkit.plans.activity import write_shareable_copies
    from tests.fixtures import bank_inputs

    write_shareable_copies(spark, bank_inputs(spark), workdir, "made-up secret")
    files = list(Path(workdir).glob("*/*.parquet"))
    assert files and all(".zstd" in file.name for file in files)
