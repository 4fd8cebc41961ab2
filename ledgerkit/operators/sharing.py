"""Copies of the bank tables that can be given to analysts and tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerkit.functions.missing import is_missing

#: Columns with ids, which get pseudonyms, and with names, which are withheld.
ID_COLUMNS, NAME_COLUMNS = ("account_id", "customer_id"), ("customer_name",)


def pseudonym(identifier: Column, secret: str) -> Column:
    """The same text for equal ids, from which nobody without the secret can tell the id."""
    return F.sha2(F.concat(F.lit(secret), identifier).cast("binary"), 256)


def shareable(table: DataFrame, secret: str) -> DataFrame:
    """``table`` row by row without names or real ids; missing values and all other columns stay."""

    def shared(name: str) -> Column:
        column = F.col(name)
        if name not in ID_COLUMNS + NAME_COLUMNS:
            return column
        hidden = pseudonym(column, secret) if name in ID_COLUMNS else F.lit("withheld")
        return F.when(is_missing(name, StringType()), column).otherwise(hidden).alias(name)

    return table.select(*map(shared, table.columns))
