"""Reading the three bank input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerkit.schemas import DELIVERY_LINES_SCHEMA, INPUT_SCHEMAS, INPUT_TABLES, TRANSACTION_FEED_SCHEMA
from ledgerkit.session import join_path
from ledgerkit.sources.sinks import CSV_READ_OPTIONS


@dataclass(frozen=True)
class BankInputs:
    """The three raw inputs of the reporting job, uncleaned."""

    transactions: DataFrame
    accounts: DataFrame
    customers: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"transactions": self.transactions, "accounts": self.accounts, "customers": self.customers}


def table_path(base_dir: str, table: str, file_type: str = "parquet") -> str:
    return join_path(base_dir, f"{table}.{file_type}")


def read_table(spark: SparkSession, path: str, schema=None, file_type: str = "parquet") -> DataFrame:
    """Distributed scan of one table; the declared schema avoids inference."""
    if file_type == "csv" and schema is not None:
        return read_csv_by_header(spark, path, schema)
    reader = spark.read.format(file_type)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` found by their names in the header, in any order; other columns are left out.

    Raises ``ValueError`` naming file and columns when some are not there. Records end at
    line ends, so that large files are read by many tasks.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", False)
    header = reader.csv(path).columns
    if absent := [name for name in schema.names if name not in header]:
        raise ValueError(f"{path} has no column {', '.join(absent)}")
    fields = [schema[name] if name in schema.names else StructField(name, StringType()) for name in header]
    # Files of one folder whose headers differ are an error instead of mixed-up columns.
    return reader.option("enforceSchema", False).schema(StructType(fields)).csv(path).select(*schema.names)


def read_input(
    spark: SparkSession, base_dir: str, dataset: str, file_type: str = "parquet", file_name: str | None = None
) -> DataFrame:
    """One input (``transactions``, ``accounts`` or ``customers``) under ``base_dir``.

    Without a ``file_name``, CSV files are named for the dataset and others for the stored table.
    """
    name = file_name or f"{dataset if file_type == 'csv' else INPUT_TABLES[dataset]}.{file_type}"
    return read_table(spark, join_path(base_dir, name), INPUT_SCHEMAS[dataset], file_type)


def read_bank_inputs(
    spark: SparkSession, base_dir: str, file_type: str = "parquet", files: dict[str, str] | None = None
) -> BankInputs:
    """The three inputs; ``files`` names the file of each dataset where it differs from the default."""
    return BankInputs(**{name: read_input(spark, base_dir, name, file_type, (files or {}).get(name)) for name in INPUT_TABLES})


def read_delivery_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered CSV files as one row per physical line: file_name, line_no, line."""
    return read_table(spark, table_path(base_dir, "delivery_lines"), DELIVERY_LINES_SCHEMA)


def read_transaction_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records received over the live feed, sent again and corrected ones included."""
    return read_table(spark, table_path(base_dir, "transaction_feed"), TRANSACTION_FEED_SCHEMA)
