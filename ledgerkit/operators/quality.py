"""Data-quality operators: key checks, duplicates, orphans, profiles, table statistics and diffs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NumericType, StringType, StructType

from ledgerkit.functions.dates import parse_date_text
from ledgerkit.functions.missing import row_has_missing
from ledgerkit.operators.ledger import DEPOSIT, WITHDRAWAL
from ledgerkit.session import scratch_path


def table_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiset difference in both directions, by column position, null equal to null.

    Each unmatched row occurrence appears once with ``side`` ``left_only`` or
    ``right_only``; an empty result means the tables are equal as multisets.
    """
    right = right.toDF(*left.columns)
    return left.exceptAll(right).select(F.lit("left_only").alias("side"), "*").unionByName(
        right.exceptAll(left).select(F.lit("right_only").alias("side"), "*")
    )


def hash_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: how far the number of rows and four sums of row hashes differ between two tables, by column position.

    Every row becomes two independent 64-bit hashes of its values and of which are null, summed
    where the rows lie. All differences are zero when the tables are equal as multisets, and
    otherwise with a probability of about one in 2^120.
    """
    names = [f"c{i}" for i in range(len(left.columns))]
    # A union gives both sides the same types, which hashes depend on.
    both = left.select(F.lit(1).alias("side"), "*").union(right.select(F.lit(-1).alias("side"), "*")).toDF("side", *names)
    values = [value for name in names for value in (F.col(name).isNull(), F.col(name))]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    # Sums of 32-bit halves stay within a bigint.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]
    return both.agg(*[F.coalesce(F.sum(F.col("side") * x), F.lit(0)) for x in (F.lit(1), *halves)])


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both tables hold the same rows as multisets (one action).

    Told by :func:`hash_differences`, so no row is shuffled or sorted. Rows with nested values
    are compared themselves, as hashes pass over nulls inside them.
    """
    if any(isinstance(f.dataType, (ArrayType, MapType, StructType)) for f in left.schema):
        return table_diff(left, right).isEmpty()
    return not any(hash_differences(left, right).first())


def table_check(tables: dict[str, DataFrame], expected_columns: dict[str, Sequence[str]]) -> DataFrame:
    """Per dataset: row count, exact column-order check, and ``passed`` (rows > 0 and columns ok)."""
    parts = []
    for name, df in tables.items():
        ok = list(df.columns) == list(expected_columns[name])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("dataset"),
                "rows",
                F.lit(ok).alias("columns_ok"),
                ((F.col("rows") > 0) & F.lit(ok)).alias("passed"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def table_stats(df: DataFrame) -> DataFrame:
    """Per column: position, row count, null count, and min/max (text by code point, numbers as double).

    One aggregate over the table, then ``inline`` makes one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    structs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        text = isinstance(f.dataType, StringType)
        number = isinstance(f.dataType, NumericType)
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"lo{i}") if text else F.lit(None)).cast("string").alias("min_text"),
                (F.col(f"hi{i}") if text else F.lit(None)).cast("string").alias("max_text"),
                (F.col(f"lo{i}") if number else F.lit(None)).cast("double").alias("min_number"),
                (F.col(f"hi{i}") if number else F.lit(None)).cast("double").alias("max_number"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def duplicate_transaction_ids(transactions: DataFrame) -> DataFrame:
    """Ids on more than one row: row count, distinct versions, and whether all are exact copies.

    Two aggregates: the first collapses exact copies map-side (grouping treats
    null as equal to null and NaN as equal to NaN), the second counts versions per id.
    """
    versions = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
        .select("transaction_id", "rows", "versions", (F.col("versions") == 1).alias("exact_copies_only"))
    )


def duplicate_account_keys(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Account ids on more than one account row, with versions and the transactions they multiply.

    Transactions are counted per account with a partial aggregate first, so the
    join only meets one row per account.
    """
    versions = accounts.groupBy(*accounts.columns).agg(F.count(F.lit(1)).alias("n"))
    repeated = (
        versions.groupBy("account_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )
    tx_counts = transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"))
    return repeated.join(tx_counts, "account_id", "left").select(
        "account_id", "rows", "versions", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions")
    )


def transaction_type_profile(transactions: DataFrame) -> DataFrame:
    """Rows per exact ``transaction_type`` text, those surviving cleaning, and whether reports sum it."""
    return transactions.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~row_has_missing(transactions)).alias("cleaned_rows"),
    ).select(
        "transaction_type",
        "rows",
        "cleaned_rows",
        F.coalesce(F.col("transaction_type").isin(DEPOSIT, WITHDRAWAL), F.lit(False)).alias("in_reports"),
    )


def transactions_without_account(clean_transactions: DataFrame, clean_accounts: DataFrame) -> DataFrame:
    """Cleaned transactions whose account_id matches no cleaned account row exactly."""
    accounts = clean_accounts.select("account_id").hint("shuffle_hash")  # as in the ledger: no transaction is sorted
    return clean_transactions.join(accounts, "account_id", "left_anti").select(
        *clean_transactions.columns
    )


def dormant_accounts(clean_accounts: DataFrame, clean_transactions: DataFrame) -> DataFrame:
    """Cleaned account rows whose account_id has no cleaned transaction.

    The transaction side is reduced to its distinct account ids first (map-side),
    so a hot account never reaches the join as raw rows.
    """
    active = clean_transactions.select("account_id").distinct()
    return clean_accounts.join(active, "account_id", "left_anti").select(*clean_accounts.columns)


def orphan_accounts(
    clean_accounts: DataFrame, clean_customers: DataFrame, clean_transactions: DataFrame
) -> DataFrame:
    """Cleaned account rows with no cleaned customer, and their cleaned transaction counts."""
    orphans = clean_accounts.join(clean_customers.select("customer_id"), "customer_id", "left_anti")
    counts = clean_transactions.groupBy("account_id").agg(F.count(F.lit(1)).alias("transactions"))
    return orphans.join(counts, "account_id", "left").select(
        "account_id", "customer_id", "account_type", "balance",
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
    )


def customers_with_transactions(
    clean_customers: DataFrame, clean_accounts: DataFrame, clean_transactions: DataFrame
) -> DataFrame:
    """Cleaned customers owning a cleaned account with at least one cleaned transaction.

    Semi joins against distinct keys: each customer row appears once however
    many ledger rows it has.
    """
    active_accounts = clean_accounts.join(
        clean_transactions.select("account_id").distinct(), "account_id", "left_semi"
    )
    return clean_customers.join(active_accounts.select("customer_id"), "customer_id", "left_semi").select(
        *clean_customers.columns
    )


def accounts_customers_full(clean_accounts: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Full outer join of cleaned accounts and customers on customer_id."""
    a = clean_accounts.alias("a")
    c = clean_customers.alias("c")
    return a.join(c, F.col("a.customer_id") == F.col("c.customer_id"), "full").select(
        F.col("a.account_id").alias("account_id"),
        F.when(F.col("a.account_id").isNotNull(), F.col("a.customer_id"))
        .otherwise(F.col("c.customer_id"))
        .alias("customer_id"),
        F.col("a.account_type").alias("account_type"),
        F.col("a.balance").alias("balance"),
        F.col("c.customer_name").alias("customer_name"),
        F.col("c.join_date").alias("join_date"),
    )


def unparseable_dates(clean_transactions: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Cleaned rows whose date text is not a valid day: dataset, row id and the text unchanged."""
    tx = clean_transactions.where(parse_date_text("transaction_date").isNull()).select(
        F.lit("transactions").alias("dataset"),
        F.col("transaction_id").cast("string").alias("row_id"),
        F.col("transaction_date").alias("date_text"),
    )
    cu = clean_customers.where(parse_date_text("join_date").isNull()).select(
        F.lit("customers").alias("dataset"),
        F.col("customer_id").alias("row_id"),
        F.col("join_date").alias("date_text"),
    )
    return tx.unionByName(cu)


def late_row_profile(feed: DataFrame, days: int = 30) -> DataFrame:
    """Per month of receipt: cleaned rows, those more than ``days`` days behind the newest date so far, and the most days behind.

    ``feed`` has ``received_at``, ``arrival_id`` and ``transaction_date``; rows come in the order
    of the first two. They are written in stretches of about equal size along that order. The
    newest date so far is the newest of all earlier stretches, from a table of one row each,
    or the newest before the row in its own, so no task sorts more than a stretch.
    """
    rows = feed.where(~row_has_missing(feed)).select(
        "received_at", "arrival_id", F.to_date(parse_date_text("transaction_date")).alias("day")
    )
    path = scratch_path(feed.sparkSession, "feed-order")
    rows.repartitionByRange("received_at", "arrival_id").withColumn("stretch", F.spark_partition_id()).write.parquet(path)
    ordered = feed.sparkSession.read.parquet(path)
    earlier = ordered.groupBy("stretch").agg(F.max("day").alias("newest")).selectExpr(
        "stretch", "max(newest) OVER (ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before"
    )
    behind = ordered.join(earlier, "stretch").selectExpr(
        "date_format(received_at, 'yyyy-MM') AS delivery_month",
        "datediff(greatest(newest_before, max(day) OVER (PARTITION BY stretch ORDER BY received_at, arrival_id"
        " ROWS UNBOUNDED PRECEDING)), day) AS days_late",
    )
    return behind.groupBy("delivery_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("days_late") > days).alias("late_rows"),
        F.max("days_late").alias("max_days_late"),
    )
