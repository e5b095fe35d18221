"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the next stage's
documents, which are written as Parquet in between; the last returns the
pieces of the packed sequences.  All take null ids, texts and sources, repeated
rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.mixing import mix_sources
from dockpulse.llm.near_dedup import drop_near_duplicates
from dockpulse.llm.packing import pack_documents
from dockpulse.llm.quality import keep_good_documents
from dockpulse.llm.queries import tokenizer_file
from dockpulse.llm.site_spread import remove_spread_lines
from dockpulse.session import saved


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, texts without words among them."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts; every row stays."""
    cleaned = remove_spread_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates; texts without words have no duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document comes once for each whole time the mix takes it; a part of it
    counts as a whole with a chance of that part, drawn from its id.  Texts
    without words have nothing to mix and go.
    """
    mixed = mix_sources(docs)
    part = F.pmod(F.xxhash64("doc.doc_id", "doc.text"), F.lit(1 << 20)) / F.lit(1 << 20)
    times = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + part)).otherwise(0).cast("int")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 1,024 tokens.

    Workers still hold memory of the stages before, so they remember less here.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), most_pieces=150_000)


STAGES = [
    ("quality classifier", quality),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
