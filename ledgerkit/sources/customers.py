"""Customer records from delivered files, and the customers table kept up to date from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.schemas import CUSTOMER_COLUMNS, MISSING_MARKERS
from ledgerkit.sources.delivery import delivered_records

CUSTOMER_FILE_PREFIX = "customers_"


def customer_records(lines: DataFrame) -> DataFrame:
    """Records of the customer files with their three text fields and a ``good`` flag.

    A record is good when it is well formed and has exactly three fields, none of them missing.
    """
    records = delivered_records(lines.where(F.col("file_name").startswith(CUSTOMER_FILE_PREFIX)))
    whole = (F.size("fields") == len(CUSTOMER_COLUMNS)) & ~F.exists("fields", lambda f: f.isin(*MISSING_MARKERS))
    fields = [F.try_element_at("fields", F.lit(i + 1)).alias(name) for i, name in enumerate(CUSTOMER_COLUMNS)]
    return records.select("file_name", "line_no", "line", F.coalesce(whole, F.lit(False)).alias("good"), *fields)


def updated_customers(held: DataFrame, records: DataFrame) -> DataFrame:
    """One row per ``customer_id``: its newest good record, or else the held row as it is.

    The newest record has the greatest ``file_name``, which begins with the delivery day,
    then the greatest ``line_no``. Both stay in the result, null for rows that no file
    brought, so that a table updated once can be updated again, with older files too.
    """
    origin = {"file_name": "string", "line_no": "int"}
    held = held.withColumns({name: F.lit(None).cast(kind) for name, kind in origin.items() if name not in held.columns})
    columns = [*origin, *CUSTOMER_COLUMNS[1:]]
    rows = held.select("customer_id", *columns).unionByName(records.where("good").select("customer_id", *columns))
    newest = rows.groupBy("customer_id").agg(F.max(F.struct(*columns)).alias("newest"))
    return newest.select("customer_id", *(f"newest.{name}" for name in [*CUSTOMER_COLUMNS[1:], *origin]))


def customer_history(held: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of each customer's record with the days it was valid: customer columns, valid_from, valid_to.

    The held row comes first, valid from no known day; then one good record per delivery day,
    that of the greatest ``file_name`` and ``line_no``. A version that changes nothing is part
    of the one before. The current version has no ``valid_to``. As all follows from the
    records' own days, the order of delivery doesn't matter.
    """
    changing = CUSTOMER_COLUMNS[1:]
    day = F.to_date(F.substring("file_name", len(CUSTOMER_FILE_PREFIX) + 1, 8), "yyyyMMdd")
    daily = records.where("good").withColumn("valid_from", day).groupBy("customer_id", "valid_from").agg(
        F.max(F.struct("file_name", "line_no", *changing)).alias("newest")
    )
    versions = daily.select("customer_id", *(f"newest.{name}" for name in changing), "valid_from").unionByName(
        held.select("customer_id", *changing, F.lit(None).cast("date").alias("valid_from"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("valid_from", *changing)
    state = F.struct(*changing)
    changed = versions.withColumn("_before", F.lag(state).over(in_order)).where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    return changed.drop("_before").withColumn("valid_to", F.lead("valid_from").over(in_order))
