"""Export jobs: file formats, save modes, Delta export with fallback, partitioned and daily appends.

Each takes ``(spark, base_dir)``, writes under a fresh folder in the shared
checkpoint location, reads the result back, and returns what it found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerkit.functions.missing import marker_to_null
from ledgerkit.operators import quality
from ledgerkit.operators.cleaning import nan_to_null
from ledgerkit.plans import reports as report_jobs
from ledgerkit.plans.sql_parts import MARKERS
from ledgerkit.schemas import CUSTOMER_COLUMNS, CUSTOMERS_SCHEMA
from ledgerkit.session import scratch_path
from ledgerkit.sources.sinks import SAVE_MODES, export_table, read_table_back, write_table
from ledgerkit.sources.tables import read_input

GENERAL_FORMATS = ("parquet", "orc", "json", "csv")


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table of per-format or per-mode outcomes (a handful of rows)."""
    return spark.createDataFrame(rows, schema)


def csv_missing_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers written as CSV and read back as text, missing markers read as null."""
    customers = read_input(spark, base_dir, "customers")
    path = write_table(customers, scratch_path(spark, "csv-markers"), "customers", "csv")
    back = read_table_back(spark, path, "csv", CUSTOMERS_SCHEMA)
    return back.select(*[marker_to_null(F.col(c)).alias(c) for c in CUSTOMER_COLUMNS])


CSV_MISSING_TOKENS_SQL = ", ".join(
    f"CASE WHEN {c} NOT IN ({MARKERS}) THEN {c} END AS {c}" for c in CUSTOMER_COLUMNS
).join(["SELECT ", " FROM bank_customers"])


def table_write_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers written once per general format and read back with the declared schema."""
    customers = read_input(spark, base_dir, "customers")
    base = scratch_path(spark, "formats")
    results = []
    for fmt in GENERAL_FORMATS:
        path = write_table(customers, base, fmt, fmt)
        back = read_table_back(spark, path, fmt, CUSTOMERS_SCHEMA)
        results.append((fmt, back.count(), quality.same_rows(back, customers)))
    return _rows(spark, results, "format string, rows bigint, same boolean")


def table_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-column statistics of the monthly withdrawals report."""
    return quality.table_stats(report_jobs.monthly_withdrawals(spark, base_dir))


TABLE_STATS_SQL = f"""
WITH r AS ({report_jobs.MONTHLY_WITHDRAWALS_SQL})
SELECT 'account_id' AS column_name, 1 AS position, count(*) AS rows, count(*) FILTER (account_id IS NULL) AS nulls,
       min(account_id) AS min_text, max(account_id) AS max_text,
       CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number FROM r
UNION ALL
SELECT 'year_month', 2, count(*), count(*) FILTER (year_month IS NULL), min(year_month), max(year_month),
       NULL, NULL FROM r
UNION ALL
SELECT 'total_withdraw', 3, count(*), count(*) FILTER (total_withdraw IS NULL), NULL, NULL,
       min(total_withdraw), max(total_withdraw) FROM r
"""


def save_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each save mode applied to a target already holding the monthly withdrawals."""
    report = report_jobs.monthly_withdrawals(spark, base_dir)
    base = scratch_path(spark, "save-modes")
    results = []
    for mode in SAVE_MODES:
        path = write_table(report, base, mode, "parquet", "overwrite")
        failed = False
        try:
            write_table(report, base, mode, "parquet", mode)
        except AnalysisException:
            failed = True
        results.append((mode, failed, read_table_back(spark, path).count()))
    return _rows(spark, results, "mode string, failed boolean, rows bigint")


def report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly withdrawals exported as Delta, falling back to Parquet where no Delta writer exists."""
    report = report_jobs.monthly_withdrawals(spark, base_dir)
    result = export_table(report, scratch_path(spark, "export"), "totalWithdrawal", "delta", "overwrite", "parquet")
    rows = read_table_back(spark, result.path, result.format).count()
    return _rows(spark, [(result.output, result.format, rows)], "output string, format string, rows bigint")


def partitioned_monthly_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified transactions written with one folder per year_month; rows counted per folder."""
    classified = report_jobs.classified(spark, base_dir)
    path = write_table(
        classified, scratch_path(spark, "by-month"), "enrichedClassifiedTransaction", "parquet",
        partition_by=["year_month"],
    )
    back = spark.read.schema(classified.schema).parquet(path)
    return back.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))


ROWS_PER_MONTH_SQL = report_jobs.CLASSIFIED_TRANSACTIONS_SQL.replace(
    " SELECT * FROM classified", " SELECT year_month, count(*) AS rows FROM classified GROUP BY year_month"
)


#: Most rows of a staged file. A task reads one or more of them, so that a large batch is appended by many tasks.
ROWS_PER_STAGED_FILE = 25_000


def append_in_batches(df: DataFrame, batch_key: Column, target_path: str, file_format: str = "parquet") -> list:
    """Append ``df`` to a target table, one batch per distinct ``batch_key`` value, in order, nulls last.

    The rows are staged once, partitioned by the key, so each append reads only its own
    batch, from files small enough for all tasks to share in it. One append follows another;
    a key with a bounded number of values, such as a calendar day, keeps their number in
    bounds. Returns the keys in the order appended.
    """
    spark = df.sparkSession
    stage = scratch_path(spark, "batches")
    (
        df.withColumn("_batch", batch_key).hint("rebalance", "_batch")
        .write.option("maxRecordsPerFile", ROWS_PER_STAGED_FILE).partitionBy("_batch").parquet(stage)
    )
    keys = [r[0] for r in spark.read.parquet(stage).select("_batch").distinct().orderBy(F.col("_batch").asc_nulls_last()).collect()]
    for key in keys:
        folder = "__HIVE_DEFAULT_PARTITION__" if key is None else str(key)
        batch = spark.read.schema(df.schema).parquet(f"{stage}/_batch={folder}")
        batch.write.mode("append").format(file_format).save(target_path)
    return keys


def append_daily_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified transactions appended day by day to an initially absent target; rows per month read back."""
    classified = report_jobs.classified(spark, base_dir)
    target = scratch_path(spark, "daily-append")
    append_in_batches(classified, F.to_date("transaction_date"), target)
    back = spark.read.schema(classified.schema).parquet(target)
    return back.groupBy("year_month").agg(F.count(F.lit(1)).alias("rows"))


def export_read_back(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """An exported table read back, NaN normalised to null so that it compares with the written rows."""
    return nan_to_null(read_table_back(spark, path, file_format))

