"""Declared schemas, column orders and report names of the bank reporting job."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTION_COLUMNS = ["transaction_id", "account_id", "transaction_date", "amount", "transaction_type"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "balance"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "join_date"]
DELIVERY_LINE_COLUMNS = ["file_name", "line_no", "line"]

TRANSACTIONS_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("account_id", StringType()),
        StructField("transaction_date", StringType()),
        StructField("amount", DoubleType()),
        StructField("transaction_type", StringType()),
    ]
)
ACCOUNTS_SCHEMA = StructType(
    [
        StructField("account_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("account_type", StringType()),
        StructField("balance", DoubleType()),
    ]
)
CUSTOMERS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("customer_name", StringType()),
        StructField("join_date", StringType()),
    ]
)
DELIVERY_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Records of the live feed: number and time of receipt, then the transaction.
TRANSACTION_FEED_SCHEMA = StructType(
    [StructField("arrival_id", LongType()), StructField("received_at", TimestampNTZType()), *TRANSACTIONS_SCHEMA.fields]
)

# Input table names as stored, and the dataset names the job logs them under.
INPUT_TABLES = {
    "transactions": "bank_transactions",
    "accounts": "bank_accounts",
    "customers": "bank_customers",
}
INPUT_SCHEMAS = {
    "transactions": TRANSACTIONS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
}
INPUT_COLUMNS = {
    "transactions": TRANSACTION_COLUMNS,
    "accounts": ACCOUNT_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
}

# Texts that count as a missing value: pandas' default read_csv markers.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The six exported report tables, in the order the job writes them, with their column orders.
REPORT_COLUMNS = {
    "totalWithdrawal": ["account_id", "year_month", "total_withdraw"],
    "totalWithDeposit": ["account_id", "year_month", "total_deposit"],
    "totalBalance": ["account_type", "year_month", "total_balance"],
    "avgTransactionAmount": ["customer_id", "avg_transaction_amount"],
    "enrichedClassifiedTransaction": TRANSACTION_COLUMNS + ["year_month", "classifies"],
    "enrichedTransactionCountPerWeek": ["year_month", "week_number", "classifies", "number_of_transactions"],
}
REPORT_TABLES = list(REPORT_COLUMNS)

# Header lines of the two kinds of delivered CSV files.
DELIVERY_HEADERS = {
    "transactions": ",".join(TRANSACTION_COLUMNS),
    "customers": ",".join(CUSTOMER_COLUMNS),
}
