"""One current row per transaction of the live feed, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.feed import CURRENT_COLUMNS, latest_records
from ledgerkit.schemas import TRANSACTION_FEED_SCHEMA
from ledgerkit.session import join_path
from ledgerkit.sources.versions import VersionedTable

#: Transactions whose ids lie this close together are rewritten together.
IDS_PER_PART = 1_000_000


class CurrentTransactions:
    """The latest complete record of each transaction under ``base_path``.

    The table is kept in ranges of ``transaction_id``. Ids follow the order of booking, so a
    batch changes the newest ranges and those of its corrections, and leaves the rest alone.
    """

    def __init__(self, spark: SparkSession, base_path: str, ids_per_part: int = IDS_PER_PART):
        self.ids_per_part = ids_per_part
        schema = StructType([TRANSACTION_FEED_SCHEMA[name] for name in CURRENT_COLUMNS]).add("id_range", LongType())
        self._table = VersionedTable(spark, join_path(base_path, "current"), schema, "id_range")

    def rows(self) -> DataFrame:
        """The table as it stands: one row per transaction."""
        return self._table.rows().select(*CURRENT_COLUMNS)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge records in any order; incomplete ones change nothing, nor do records merged before."""
        fresh = drop_null_rows(batch.select(*CURRENT_COLUMNS)).withColumn(
            "id_range", F.floor(F.col("transaction_id") / self.ids_per_part)
        )
        held = self._table.rows(before_batch=batch_id).join(fresh.select("id_range").distinct(), "id_range", "left_semi")
        # In order of their ids, records of a transaction meet and lie as they are to be written: one shuffle does for both.
        records = held.unionByName(fresh).repartitionByRange("id_range", "transaction_id")
        self._table.replace(latest_records(records, "id_range", "transaction_id"), batch_id, placed=True)
