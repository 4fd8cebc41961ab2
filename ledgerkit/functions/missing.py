"""Column expressions for missing values: null, NaN and missing-marker texts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from ledgerkit.schemas import MISSING_MARKERS


def _is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def column_named(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(name: str, dtype: DataType, markers=MISSING_MARKERS) -> Column:
    """True when the value is null, a NaN (floating columns) or exactly a marker text (string columns).

    Never null itself, so it can be negated safely.
    """
    c = column_named(name)
    if _is_float(dtype):
        return c.isNull() | F.isnan(c)
    if isinstance(dtype, StringType) and markers:
        return c.isNull() | c.isin(*markers)
    return c.isNull()


def row_has_missing(df: DataFrame, markers=MISSING_MARKERS) -> Column:
    """True when any column of the row is missing; a single OR over all columns."""
    checks = [is_missing(f.name, f.dataType, markers) for f in df.schema.fields]
    if not checks:
        return F.lit(False)
    return reduce(or_, checks)


def nan_to_null_column(name: str, dtype: DataType) -> Column:
    """NaN becomes null in floating columns, the exact text ``NaN`` in string columns; others unchanged."""
    c = F.col(name)
    if _is_float(dtype):
        return F.when(~F.isnan(c), c).alias(name)
    if isinstance(dtype, StringType):
        return F.when(c != F.lit("NaN"), c).alias(name)
    return c.alias(name)


def marker_to_null(c: Column, markers=MISSING_MARKERS) -> Column:
    """The text itself, or null when it is exactly a missing marker."""
    return F.when(~c.isin(*markers), c)
