"""The operators applied to the whole tables of a folder, with production parameters.

Every function takes ``(spark, base_dir)``; ``base_dir`` holds ``documents``,
``embeddings`` and ``labels`` as ``<name>.parquet``. Results carry keys, counts and
digests; the operators' own outputs hold the texts, spans and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm import (
    divergence, embedding_dedup, mixing, nearest, packing, pii, quality, repeated_text, sharding, simhash, topk, toxicity,
)
from ledgerkit.llm.common import read_table
from ledgerkit.llm.vectors import usable

#: The vocabulary that documents are packed with; the executors know the folder.
TOKENIZER = "$TOKENIZER_DIR/word_bpe_49k.json"


def remove_repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere: sizes and a digest."""
    left = repeated_text.without_repeated_text(read_table(spark, base_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighted 5, 2, 1 in turn and half as large again, takes of each document."""
    docs = read_table(spark, base_dir, "documents")
    plan = mixing.mixing_plan(docs, weights=(5, 2, 1), growth=1.5, max_copies=2)
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    rates = plan.select(F.col("source_key").alias("key"), "source_size", "target")
    taken = mixing.with_copies(sized, plan, size=F.col("size")).withColumn("key", mixing.source_key(F.col("source"))).join(rates, "key")
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def search_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector with all others."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    whole = vectors.where(usable(F.col("vector"))).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64)))
    return topk.top_k(whole.where("vec_id % 20 = 0"), whole, k=20)


def find_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others, with their Euclidean distance."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    found = nearest.nearest(vectors.where("vec_id % 100 = 0"), vectors, k=10)
    return found.withColumnRenamed("distance", "score")


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, components and the vector to keep among embeddings with a cosine of 0.9 or more."""
    found = embedding_dedup.near_duplicates(read_table(spark, base_dir, "embeddings"), threshold=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number, places and digest of the personal data in each document."""
    found = pii.personal_spans(read_table(spark, base_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = pii.spans_text(F.col("spans"), pii.BASE_KINDS)
    return found.select(
        "doc_id", *(count(kind.name) for kind in pii.BASE_KINDS), F.sha2(base, 256).alias("base_sha256"),
        pii.spans_text(F.col("spans")).alias("spans"),
    )


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.packed(read_table(spark, base_dir, "documents"), TOKENIZER, capacity=2048, end_token=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that a fifth of the labels is held out from."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = _held_out(5, 0)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def link_near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of three-word shingles and the components that differ in at most 2 bits from link to link."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, by a model that a quarter of the labels is held out from."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = _held_out(4, 2)
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def shard_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes, copies of a text together, with a place for each document."""
    found = sharding.sharded(read_table(spark, base_dir, "documents"), shards=8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def compare_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each, from terms in 10 documents or more."""
    found = divergence.source_divergence(read_table(spark, base_dir, "documents"), min_docs=10, top_terms=10)
    return found.select("lang", "source", "part", "item", "value", "rank")
