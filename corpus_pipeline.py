"""Clean a document table for training, stage by stage.

Toxic documents go, then lines that many documents repeat, near-duplicate documents and documents that
hold benchmark passages; what is left is encoded. Every stage gets what the one before it kept, written
as Parquet in the cluster's shared folder, so a lost executor costs one stage at most. Every run starts
with the first stage and writes to new folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm import decontaminate, lines, pieces, queries, simhash, toxicity
from urbanlens.llm.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the threshold."""
    model = queries.toxicity_model(docs, queries.table(spark, root, "labels"))
    return toxicity.with_toxicity(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).drop("toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take repeated lines out of all documents but the last that holds them; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item."""
    return decontaminate.drop_contaminated(docs, queries.table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, with the bytes of its text that each stands for."""
    return pieces.encode_pieces(docs).select("doc_id", "lang", "source", "ids", "starts", "ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root`` and return the last one's result."""
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline_{name}")
    return docs
