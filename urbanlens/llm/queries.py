"""Ready jobs over a folder of tables: each takes (spark, folder) and returns one row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.llm import (
    alignment, copies, decontaminate, lines, pieces, quality, repair, sharding, simhash, suffixes, toxicity, warc,
)
from urbanlens.llm.staging import staged
from urbanlens.session import fresh_path

SHARDS = 40


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _held_out() -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text signals per document, and whether its language's and source's usual values let it stay."""
    return quality.quality_verdicts(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a place in it for every document: 40 shards of about equal bytes, near in metadata."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = staged(rows, "document_sizes")
    target = (rows.agg(F.sum("size")).first()[0] or SHARDS) / SHARDS
    shards = sharding.kd_shards(rows, "size", ["lang", "source", "doc_id", "size"], target)
    return sharding.number_rows(staged(shards.drop("lang", "source"), "document_shards")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages into WARC archives and return what the archives hold when read back."""
    path = fresh_path(spark, "page_archives")
    warc.write_archives(table(spark, root, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the smallest id that it is linked to by near-duplicates."""
    groups = simhash.near_duplicate_groups(table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document loses as copies of earlier passages, and a digest of what it keeps."""
    kept = suffixes.drop_repeated_passages(table(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses as copies of lines elsewhere, and a digest of what it keeps."""
    kept = lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which."""
    found = decontaminate.find_benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model fitted on a bounded sample of the labelled documents outside the held-out quarter."""
    return toxicity.fit_toxicity(toxicity.labelled_sample(docs, labels.where(~_held_out())))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score per document, and whether it reaches the rejection threshold."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, table(spark, root, "labels")))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, the bytes they span, and a digest of their decoding."""
    encoded = pieces.encode_pieces(table(spark, root, "documents").select("doc_id", "text"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("spanned_bytes"),
    )


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation's repair, and a digest of the turns that it leaves."""
    turns, plans, repaired = repair.repair_conversations(conversations)
    hashes = repair.conversation_hashes(repaired)
    report = repair.count_faults(turns).alias("f")
    for name, other in (("p", plans.drop("edits")), ("h", hashes)):
        report = report.join(other.alias(name), F.col("f.conv_id").eqNullSafe(F.col(f"{name}.conv_id")), "left")
    return report.select(
        "f.*", "cost", "audit", F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one that stays of all with the same text, white space aside."""
    return copies.find_copies(table(spark, root, "documents"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, with a digest of their groups."""
    aligned = alignment.align_tokens(table(spark, root, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256")
    )
