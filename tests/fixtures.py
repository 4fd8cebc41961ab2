"""Small hand-made bank tables with the awkward cases the job must handle.

All rows are made up for the tests: names, ids and amounts are invented.
"""

from ledgerkit.schemas import ACCOUNTS_SCHEMA, CUSTOMERS_SCHEMA, TRANSACTIONS_SCHEMA
from ledgerkit.sources.tables import BankInputs

NAN = float("nan")

ACCOUNTS = [
    ("a1", "c1", "checking", 100.00),
    ("a2", "c1", "savings", 200.00),
    ("a3", "c2", "checking", 50.00),
    ("a4", None, "savings", 10.00),
    ("a5", "c3", "savings", None),
]

CUSTOMERS = [
    ("c1", "Nan", "2020-01-01"),
    ("c2", "Name Two", None),
    ("c3", "Three, Name", "2021-06-30"),
]

TRANSACTIONS = [
    (1, "a1", "2024-03-01", 499.99, "deposit"),
    (2, "a1", "2024-03-04", 500.00, "deposit"),
    (3, "a1", "2024-03-05", 1000.00, "withdrawal"),
    (4, "a2", "2021-01-04", 1000.01, "deposit"),
    (5, "a2", "2024-12-30", 1000.01, "withdrawal"),
    (6, "a3", "2024-03-31", 20.00, "deposit"),
    (7, "a9", "2024-03-01", -5.00, "transfer"),
    (8, "a1", "2024-03-06", NAN, "deposit"),
    (9, None, "2024-03-06", 30.00, "deposit"),
    (10, "a1", "2024-03-06", 40.00, "NA"),
]


def bank_inputs(spark, transactions=TRANSACTIONS, accounts=ACCOUNTS, customers=CUSTOMERS) -> BankInputs:
    return BankInputs(
        transactions=spark.createDataFrame(transactions, TRANSACTIONS_SCHEMA),
        accounts=spark.createDataFrame(accounts, ACCOUNTS_SCHEMA),
        customers=spark.createDataFrame(customers, CUSTOMERS_SCHEMA),
    )


def write_inputs(inputs: BankInputs, folder: str) -> str:
    """Write the inputs as the bank tables a job reads: ``<folder>/bank_*.parquet``."""
    inputs.transactions.write.parquet(f"{folder}/bank_transactions.parquet")
    inputs.accounts.write.parquet(f"{folder}/bank_accounts.parquet")
    inputs.customers.write.parquet(f"{folder}/bank_customers.parquet")
    return folder
