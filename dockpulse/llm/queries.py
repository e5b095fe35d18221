"""The training-data jobs over a folder of tables, with their production settings.

Each function takes ``(spark, root)`` and reads ``<root>/<table>.parquet``.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import packing, token_store
from dockpulse.llm.clustering import cluster_vectors
from dockpulse.llm.conversations import conversation_digests, conversation_reports, repaired_conversations
from dockpulse.llm.html_text import extract_main_text
from dockpulse.llm.language import document_languages, train_language_model
from dockpulse.llm.mixing import mix_sources
from dockpulse.llm.near_dedup import near_duplicate_classes
from dockpulse.llm.quality import train_quality_model
from dockpulse.llm.sharding import assign_shards
from dockpulse.llm.site_spread import remove_spread_lines
from dockpulse.llm.vector_search import top_inner_products
from dockpulse.session import saved


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_spread_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that many sites share, and how many went."""
    cleaned = remove_spread_lines(_table(spark, root, "documents"), count_as="lines_removed")
    return cleaned.select("doc_id", "source", "text", "lines_removed")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of near-equal bytes, and each document's place in its shard."""
    sharded = assign_shards(_table(spark, root, "documents"), shards=40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_inner_products(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix weighted by source takes."""
    mixed = mix_sources(_table(spark, root, "documents"), keep=("doc_id",))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good, and whether it is kept."""
    docs = _table(spark, root, "documents")
    scored = docs.select("doc_id", train_quality_model(docs).chance("text").alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token ids to plane files and describes what is read back."""
    docs = _table(spark, root, "documents")
    files = token_store.write_tokens(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    length = (F.octet_length("ids") / 4).cast("bigint").alias("length")
    return pieces.select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = document_languages(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repaired_digests(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its audit and the SHA-256 of what the repair leaves."""
    reports = saved(conversation_reports(conversations), "conversation-reports")
    digests = conversation_digests(repaired_conversations(conversations, reports)).withColumnRenamed("conv_id", "of")
    nothing = F.sha2(F.lit(""), 256)
    return reports.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *reports.columns, F.coalesce("sha256", nothing).alias("repaired_sha256")
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all vectors, with each cluster's inertia and a digest of its centroid."""
    found = cluster_vectors(_table(spark, root, "embeddings"), k=8, rounds=10, seed=3)
    vectors = saved(found.vectors, "vector-clusters")
    whole_numbers = F.col("distance").cast("decimal(38,0)")
    inertia = vectors.groupBy("cluster").agg(F.sum(whole_numbers).alias("total"))
    inertia = inertia.select(
        "cluster", F.expr("try_cast(total as bigint)").alias("cluster_inertia"),
        F.expr("try_cast(sum(total) over () as bigint)").alias("inertia"),
    )
    digests = [F.sha2(F.lit(",".join(map(str, c))), 256) for c in found.centroids] or [F.lit("")]
    digest = F.element_at(F.array(*digests), F.col("cluster") + 1).alias("centroid_sha256")
    # One row per cluster, so at most eight are broadcast.
    return vectors.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest
    )
