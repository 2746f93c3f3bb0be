"""From raw documents to training tokens.

Toxic documents go, one of each group of near-duplicates stays, passages that repeat across documents
are cut, sources are mixed to their target weights, and the result is encoded. Every stage takes
``(spark, docs, source_dir)`` and is written before the next one reads it.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/tokens")
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import byte_pairs, mixing, repeats, simhash, toxicity
from earshot.llm.tables import read
from earshot.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labelled ones, does not reject."""
    labels = read(spark, source_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return docs.where(toxicity.toxicity(model, F.col("text")) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints: the one with the smallest id."""
    return simhash.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere too."""
    return repeats.strip_repeats(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.lit(0)))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return byte_pairs.encode(docs, byte_pairs.load_vocabulary(), decode=False).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeats),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; results in between go to the shared checkpoint folder."""
    docs = read(spark, source_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
