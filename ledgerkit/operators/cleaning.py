"""Cleaning operators: NaN to null, dropping and quarantining rows with missing values, audits.

A value is missing when it is null, a NaN in a floating column, or a text exactly
equal to one of the missing markers; case and white space count. Every column
counts, including ones no report uses.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType

from ledgerkit.functions.missing import column_named, is_missing, nan_to_null_column, row_has_missing

log = logging.getLogger(__name__)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every NaN (and the exact text ``NaN``) replaced by null; rows and types kept. One projection."""
    return df.select(*[nan_to_null_column(f.name, f.dataType) for f in df.schema.fields])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows without any missing value, unchanged. Repeated rows stay as often as they occur."""
    return df.filter(~row_has_missing(df))


def rejected_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one missing value, unchanged: the complement of :func:`drop_null_rows`."""
    return df.filter(row_has_missing(df))


def missing_columns(df: DataFrame) -> DataFrame:
    """``(row_id, missing_columns)`` per row: the first column as text and the names of the missing columns, in order."""
    first = df.schema.fields[0]
    row_id = column_named(first.name).cast("string")
    if isinstance(first.dataType, (DecimalType, DoubleType, FloatType)):  # whole numbers in plain digits
        number = column_named(first.name)
        whole = number.try_cast("decimal(38,0)")
        row_id = F.when(whole == number, whole.cast("string")).otherwise(row_id)
    names = F.array(*(F.when(is_missing(f.name, f.dataType), F.lit(f.name)) for f in df.schema.fields))
    return df.select(row_id.alias("row_id"), F.array_compact(names).alias("missing_columns"))


def null_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per dataset: total_rows, rejected_rows, kept_rows.

    Each table is counted by a single aggregate (no shuffle of rows).
    """
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(row_has_missing(df)).alias("rejected_rows"),
            ).select(
                F.lit(name).alias("dataset"),
                "total_rows",
                "rejected_rows",
                (F.col("total_rows") - F.col("rejected_rows")).alias("kept_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def log_null_row_audit(audit_rows, logger: logging.Logger = log) -> None:
    """Log collected :func:`null_row_audit` rows the way the job reports them."""
    for row in audit_rows:
        # Rejected rows are worth a warning, which is seen without any logging set-up.
        logger.log(
            logging.WARNING if row["rejected_rows"] else logging.INFO,
            "dataset %s: %d rows, %d rejected for missing values, %d kept",
            row["dataset"], row["total_rows"], row["rejected_rows"], row["kept_rows"],
        )


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and column: nulls, nans, markers and their sum ``missing``.

    One aggregate per table computes every column's counts; ``inline`` then turns
    the single wide row into one row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs, structs = [], []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            nulls = F.count_if(c.isNull())
            if isinstance(f.dataType, (DoubleType, FloatType)):
                nans = F.count_if(F.isnan(c))
            else:
                nans = F.lit(0).cast("long")
            if isinstance(f.dataType, StringType):
                markers = F.count_if(is_missing(f.name, f.dataType) & c.isNotNull())
            else:
                markers = F.lit(0).cast("long")
            aggs += [nulls.alias(f"n{i}"), nans.alias(f"a{i}"), markers.alias(f"m{i}")]
            structs.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"a{i}").alias("nans"),
                    F.col(f"m{i}").alias("markers"),
                )
            )
        wide = df.agg(*aggs)
        parts.append(
            wide.select(F.inline(F.array(*structs))).select(
                F.lit(name).alias("dataset"),
                "column_name",
                "nulls",
                "nans",
                "markers",
                (F.col("nulls") + F.col("nans") + F.col("markers")).alias("missing"),
            )
        )
    return reduce(DataFrame.unionByName, parts)
