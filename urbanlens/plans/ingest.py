"""Batch ingestion jobs: typed reads, reduced copies, appends, compaction, upserts and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct
from urbanlens.operators import cells as C
from urbanlens.operators import versions as V
from urbanlens.plans import inputs
from urbanlens.schema import REDUCED_COLUMNS
from urbanlens.session import fresh_path
from urbanlens.sources import csv as csv_io
from urbanlens.sources import lookups
from urbanlens.sources.tables import TableLayout, read_extract, read_table, stored_columns

# Number of files the compaction job writes.
COMPACT_FILES = 8


def typed(requests: DataFrame) -> DataFrame:
    """The analysis columns with proper types; text that does not fit a type becomes NULL."""
    key = F.when(ct.all_digits("unique_key"), F.col("unique_key").try_cast("bigint"))
    return requests.select(
        key.alias("unique_key"),
        ct.parse_datetime("created_date").alias("created_date"),
        ct.parse_datetime("closed_date").alias("closed_date"),
        ct.parse_datetime("due_date").alias("due_date"),
        "complaint_type", "incident_zip", "borough",
        *[ct.number_value(c).alias(c) for c in ["latitude", "longitude", "x_coordinate", "y_coordinate"]],
    )


def typed_requests(spark: SparkSession, root: str) -> DataFrame:
    return typed(inputs.requests(spark, root))


def reduce_job(spark: SparkSession, extract_path: str, output_path: str) -> DataFrame:
    """Store the seven analysis columns as Parquet for repeated reads, and read them back."""
    read_extract(spark, extract_path).select(*REDUCED_COLUMNS).write.parquet(output_path)
    return spark.read.parquet(output_path)


def reduce_requests(spark: SparkSession, root: str) -> DataFrame:
    return reduce_job(spark, TableLayout(root).requests, fresh_path(spark, "reduced_requests"))


def append_job(spark: SparkSession, first_path: str, second_path: str, output_path: str) -> DataFrame:
    """Append two extracts of one feed after checking their column lists agree; write as CSV.

    Nothing is written when the lists differ. Every written part file carries the header once. The files are
    compressed, since their fields may span lines and tasks therefore read whole files, often several each.
    """
    declared = stored_columns(spark, first_path), stored_columns(spark, second_path)
    if declared[0] != declared[1]:
        raise ValueError(f"column lists differ: {declared[0]} vs {declared[1]}")
    first, second = read_extract(spark, first_path), read_extract(spark, second_path)
    csv_io.write_csv(first.unionByName(second), output_path, compression="gzip")
    return csv_io.read_written_csv(spark, output_path, first.schema)


def append_request_extracts(spark: SparkSession, root: str) -> DataFrame:
    t = TableLayout(root)
    return append_job(spark, t.requests_2009, t.requests, fresh_path(spark, "appended_requests"))


def compact_job(spark: SparkSession, extract_path: str, output_path: str, files: int = COMPACT_FILES) -> DataFrame:
    """Rewrite an extract as ``files`` headered CSV files; the input files are kept."""
    extract = read_extract(spark, extract_path)
    csv_io.compact(extract, output_path, files)
    return csv_io.read_written_csv(spark, output_path, extract.schema, large_files=True)


def compact_request_files(spark: SparkSession, root: str) -> DataFrame:
    return compact_job(spark, TableLayout(root).requests, fresh_path(spark, "compacted_requests"))


def merge_request_versions(spark: SparkSession, root: str) -> DataFrame:
    return V.upsert(inputs.requests_2009(spark, root), inputs.requests(spark, root))


QUARANTINE_COLUMNS = ["id", "unique_key", "reasons"]


def quarantine_job(spark: SparkSession, extract_path: str, postal_codes_path: str, output_path: str) -> DataFrame:
    """Judge every row once and write it, with its reasons, to one of two folders of ``output_path``.

    Rows without a reason go to ``verdict=clean``, the others to ``verdict=quarantined``.
    """
    scan = read_extract(spark, extract_path)
    zips = lookups.postal_code_set(read_table(spark, postal_codes_path))
    judged = V.with_reasons(C.spread(C.with_row_index(scan), scan=scan), zips)
    judged = judged.withColumn("verdict", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined"))
    judged.write.partitionBy("verdict").parquet(output_path)
    written = spark.read.schema(judged.schema).parquet(output_path)
    return written.where(F.col("verdict") == "quarantined").select(*QUARANTINE_COLUMNS)


def quarantine_invalid_requests(spark: SparkSession, root: str) -> DataFrame:
    t = TableLayout(root)
    return quarantine_job(spark, t.requests, t.postal_codes, fresh_path(spark, "judged_requests"))
