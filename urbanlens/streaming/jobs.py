"""Structured Streaming jobs over request files as they arrive.

Every job reads files with the 32-column text schema, keeps its progress in a checkpoint folder and
writes each micro-batch with ``foreachBatch`` into a folder named after the batch id, replacing
whatever an interrupted earlier attempt of the same batch left there. A stopped job restarted on the
same checkpoint therefore neither loses nor repeats rows. The current table is read from those
folders: the newest version per key, the latest running count per group, or the sum of per-batch
changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from urbanlens.functions import celltypes as ct
from urbanlens.operators import linkage, studies, versions
from urbanlens.operators.cells import melt
from urbanlens.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from urbanlens.sources import csv as csv_io
from urbanlens.sources.tables import require_columns

# Enough files to keep a cluster's cores busy in every batch; start functions take another number.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output, below one folder."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"


def read_request_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Request files under ``source`` (a folder or glob) as a stream, oldest first, schema enforced.

    A CSV file whose header names other columns, or has them in another order, stops the stream.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if fmt != "csv":
        return reader.format(fmt).load(source)
    return csv_io.restore_empty(reader.options(**csv_io.READ_OPTIONS, enforceSchema="false").csv(source))


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def _run(stream: DataFrame, paths: StreamPaths, handle: Callable[[DataFrame, int], None],
         mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(handle)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Every batch folder below ``folder`` with its ``batch`` id; empty before the first batch."""
    schema = f"{schema}, batch bigint"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def check_files(spark: SparkSession, files: Iterable[str], fmt: str = "parquet") -> None:
    """Raise an error that names the file and its missing columns unless every file has all of them.

    Only footers or header lines are read, several files at a time.
    """
    def check(path: str) -> None:
        found = spark.read.format(fmt).option("header", "true").load(path).columns
        try:
            require_columns(found)
        except ValueError as e:
            raise ValueError(f"{path}: {e}") from None

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(check, files))


# --- ingestion with quarantine and upsert ----------------------------------------------------

def start_ingest(spark: SparkSession, source: str, paths: StreamPaths, fmt: str = "parquet",
                 once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Quarantine rows with a bad key or created date; upsert the others by ``unique_key``.

    Each batch writes its quarantined rows with their reasons, and the newest version of each key
    within the batch as that batch's upsert. Because the newest-version rule is an associative,
    idempotent maximum, the request table equals the newest version over all upserts. A file without
    all 32 columns stops the stream before any of its batch is written.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for its files, then for both outputs
        try:
            files = batch.select("_file").distinct().collect()  # files_per_batch at most
            check_files(batch.sparkSession, [unquote(r["_file"]) for r in files], fmt)
            rows = batch.drop("_file")
            judged = rows.withColumn("reasons", versions.stream_reasons(rows))
            _write_batch(judged.where(F.size("reasons") > 0), paths.quarantine, batch_id)
            good = judged.where(F.size("reasons") == 0).drop("reasons")
            _write_batch(versions.newest_versions(good), paths.output, batch_id)
        finally:
            batch.unpersist()

    stream = read_request_stream(spark, source, fmt, files_per_batch)
    return _run(stream.select("*", F.col("_metadata.file_path").alias("_file")), paths, handle, once=once)


_REQUEST_DDL = ", ".join(f"{c} string" for c in REQUEST_COLUMNS)


def _last_snapshot(spark: SparkSession, paths: StreamPaths) -> tuple[str | None, int]:
    """The folder of the newest finished snapshot and the last batch that it holds."""
    done = _batches(spark, f"{paths.snapshots}/finished", "folder string")
    last = done.agg(F.max(F.struct("batch", "folder")).alias("s")).first()["s"]
    return (last["folder"], last["batch"]) if last else (None, -1)


def request_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The request table after the batches written so far: one newest row per key."""
    folder, upto = _last_snapshot(spark, paths)
    rows = _batches(spark, paths.output, _REQUEST_DDL).where(F.col("batch") > upto).select(*REQUEST_COLUMNS)
    if folder:
        rows = rows.unionByName(spark.read.schema(REQUEST_SCHEMA).parquet(folder))
    return versions.newest_versions(rows)


def compact_request_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Write the current request table as a snapshot, from which later reads and compactions start.

    A snapshot counts once it is listed as finished, so an interrupted one is never read. Run this
    while no batch is being written.
    """
    last = _batches(spark, paths.output, _REQUEST_DDL).agg(F.max("batch")).first()[0]
    if last is not None and last > _last_snapshot(spark, paths)[1]:
        folder = f"{paths.snapshots}/{uuid4().hex}"
        request_table(spark, paths).write.parquet(folder)
        _write_batch(spark.createDataFrame([(folder,)], "folder string"), f"{paths.snapshots}/finished", last)
    return request_table(spark, paths)


# --- running counts ---------------------------------------------------------------------------

def _latest_counts(spark: SparkSession, paths: StreamPaths, keys: list[str], schema: str, count: str) -> DataFrame:
    """For each group, the count written by the latest batch that updated it."""
    rows = _batches(spark, paths.output, schema)
    latest = rows.groupBy(*keys).agg(F.max(F.struct("batch", count)).alias("w"))
    return latest.select(*keys, F.col(f"w.{count}").alias(count))


def start_daily_type_counts(spark: SparkSession, source: str, paths: StreamPaths, fmt: str = "parquet",
                            once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running counts per calendar day and complaint type; late rows count in their own day.

    No watermark is set, so a row however late updates its day; the state holds one count per day
    and type. Each batch writes the groups it changed (update mode).
    """
    stream = read_request_stream(spark, source, fmt, files_per_batch)
    day = F.to_date(ct.parse_datetime("created_date"))
    counts = (stream.select(day.alias("day"), "complaint_type").where(F.col("day").isNotNull())
              .groupBy("day", "complaint_type").agg(F.count(F.lit(1)).alias("complaints")))
    return _run(counts, paths, lambda b, i: _write_batch(b, paths.output, i), mode="update", once=once)


def daily_type_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_counts(spark, paths, ["day", "complaint_type"],
                          "day date, complaint_type string, complaints bigint", "complaints")


def start_base_type_counts(spark: SparkSession, source: str, paths: StreamPaths, fmt: str = "parquet",
                           once: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Running cell counts per column and base type (NULL counting as ``string``)."""
    stream = read_request_stream(spark, source, fmt, files_per_batch)
    cells = melt(stream, id_cols=(), columns=REQUEST_COLUMNS)
    counts = (cells.select("column_name", ct.base_type("value").alias("base_type"))
              .groupBy("column_name", "base_type").agg(F.count(F.lit(1)).alias("cells")))
    return _run(counts, paths, lambda b, i: _write_batch(b, paths.output, i), mode="update", once=once)


def base_type_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _latest_counts(spark, paths, ["column_name", "base_type"],
                          "column_name string, base_type string, cells bigint", "cells")


# --- heating complaints by building age -------------------------------------------------------

def prepare_static_tables(lots: DataFrame, gazetteer: DataFrame, folder: str) -> None:
    """Write the static side once: lots per (address, borough, year), lots per year, the gazetteer."""
    lots.groupBy(*linkage.LINK_KEYS, "year_built").agg(F.count(F.lit(1)).alias("k")).write.parquet(f"{folder}/per_key")
    studies.buildings_by_year(lots).write.parquet(f"{folder}/per_year")
    gazetteer.write.parquet(f"{folder}/gazetteer")


def start_heating_by_building_age(spark: SparkSession, source: str, static_folder: str,
                                  paths: StreamPaths, fmt: str = "parquet", once: bool = True,
                                  files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Per batch, count heat complaints per address and add them to the years of the lots there.

    The gazetteer and the register were written once by ``prepare_static_tables`` and are read
    from there as static tables; the small gazetteer is broadcast. A batch's complaints
    are aggregated per (address, borough) before they meet the register, and each batch writes
    its change to the complaint count of every year it touched.
    """
    per_key = spark.read.parquet(f"{static_folder}/per_key")
    gazetteer = spark.read.parquet(f"{static_folder}/gazetteer")

    def handle(batch: DataFrame, batch_id: int) -> None:
        complaints = linkage.clean_heat_complaints(batch, gazetteer)
        n = (complaints.where(F.col("address").isNotNull())
             .groupBy(*linkage.LINK_KEYS).agg(F.count(F.lit(1)).alias("n")))
        delta = (n.join(per_key, linkage.LINK_KEYS).groupBy("year_built")
                 .agg(F.sum(F.col("n") * F.col("k")).cast("bigint").alias("complaints")))
        _write_batch(delta, paths.output, batch_id)

    return _run(read_request_stream(spark, source, fmt, files_per_batch), paths, handle, once=once)


def heating_by_building_age(spark: SparkSession, static_folder: str, paths: StreamPaths) -> DataFrame:
    """The current table: per year, lots (not deduplicated) and linked heat complaints so far."""
    deltas = _batches(spark, paths.output, "year_built int, complaints bigint")
    sums = deltas.groupBy("year_built").agg(F.sum("complaints").alias("complaints")).where(F.col("complaints") > 0)
    totals = spark.read.parquet(f"{static_folder}/per_year")
    return totals.join(sums, "year_built").select(
        F.col("year_built").cast("int"), F.col("total").cast("bigint"), F.col("complaints").cast("bigint"))
