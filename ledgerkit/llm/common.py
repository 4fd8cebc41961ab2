"""Small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.session import join_path, scratch_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage where a result is used more than once; a lost executor loses
    nothing, as the files lie in shared storage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(base_dir, f"{name}.parquet"))


def running_numbers(df: DataFrame, group: str, key: str, name: str, per_bucket: int = 50_000) -> DataFrame:
    """``df`` with a gapless number from 0 within each ``group``, without sorting a group in one task.

    Rows are dealt to hash buckets of about ``per_bucket`` rows; a bucket's first number
    is the size of the group's earlier buckets. ``df`` should be a written table, as it is read twice.
    """
    buckets = max(1, df.count() // per_bucket)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(group), key), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
    firsts = sizes.selectExpr(
        group, "_bucket",
        f"sum(_rows) OVER (PARTITION BY {group} ORDER BY _bucket) - _rows AS _first",
    )
    numbered = dealt.selectExpr("*", f"row_number() OVER (PARTITION BY {group}, _bucket ORDER BY {key}) AS _row")
    return (
        numbered.join(firsts, [group, "_bucket"])
        .withColumn(name, (F.col("_first") + F.col("_row") - 1).cast("long"))
        .drop("_bucket", "_first", "_row")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``rows`` labelled documents, chosen by a hash of their doc_id.

    The chosen ids, as bounded as ``rows``, go to the documents, so no text is moved to be found.
    """
    chosen = (
        labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
