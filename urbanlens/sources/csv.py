"""Headered CSV in and out, without the default damage.

Spark's CSV defaults split a quoted field that holds ``""`` and a comma, and its writer trims white
space. Here quotes are escaped by doubling them, white space is kept, and fields may span lines.
An empty unquoted field reads as NULL and a quoted empty field ``""`` as the empty string, and the
writer produces exactly those forms, so text survives a write and a read unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Spark reads a quoted empty field as NULL unless it is given another value to stand for it. This
# control character marks such fields while reading and is turned back into the empty string.
_EMPTY_MARK = "\u0001"

READ_OPTIONS = {
    "emptyValue": _EMPTY_MARK,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file whose fields may span lines is read by one task, so larger tables are written as more files.
ROWS_PER_FILE = 200_000

# Files above this size are looked through before they are read, to find out whether tasks can share them.
LARGE_FILE_BYTES = 128 * 1024 * 1024

# A line that holds whole fields only. Quotes stand around a field or are doubled inside one.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WHOLE_RECORD = f"^{_FIELD}(?:,{_FIELD})*+$"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the marks that ``READ_OPTIONS`` make of quoted empty fields back into empty text."""
    cols = [
        F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) if t == "string"
        else F.col(f"`{c}`")
        for c, t in df.dtypes
    ]
    return df.select(*cols)


def _has_large_file(spark: SparkSession, paths: list[str]) -> bool:
    """Whether a file is large and not compressed in a way that keeps tasks from sharing it."""
    files = spark.read.format("binaryFile").load(paths)
    whole = F.col("path").rlike(r"\.(gz|deflate|lz4|snappy|zst)$")
    return not files.where((F.col("length") > LARGE_FILE_BYTES) & ~whole).isEmpty()


def _has_spanning_records(spark: SparkSession, paths: str | list[str]) -> bool:
    """Whether a record may span lines: a line has an open or stray quote or a carriage return or is blank."""
    line = F.col("value")
    spanning = ~line.rlike(_WHOLE_RECORD) | line.contains("\r") | line.rlike(r"^[\x00-\x20]*$")
    return not spark.read.text(paths, lineSep="\n").where(spanning).isEmpty()


def _read_options(spark: SparkSession, paths: str | list[str], large_files: bool) -> dict[str, str]:
    """``READ_OPTIONS``, without fields that span lines if ``large_files`` turn out to have none."""
    lines = large_files and not _has_spanning_records(spark, paths)
    return READ_OPTIONS | ({"multiLine": "false"} if lines else {})


def read_raw_csv(spark: SparkSession, paths: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read headered CSV files as nullable text.

    With ``schema`` the header names are checked against it positionally by Spark's reader and the
    columns take the schema's names; without one every column is text named from the header.

    Several tasks share a large file if each of its lines is a record. A file whose text holds line breaks
    is read whole by one task, as is a compressed one.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.options(**_read_options(spark, paths, _has_large_file(spark, paths)))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "false")
    return restore_empty(reader.csv(paths))


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
              rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    """Write ``df`` as headered CSV; every written file starts with the header line.

    A task starts a new file after ``rows_per_file`` rows; 0 sets no limit.
    """
    writer = df.write.mode(mode).options(**_WRITE_OPTIONS, maxRecordsPerFile=rows_per_file, compression=compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType, large_files: bool = False) -> DataFrame:
    """Read back a folder written by ``write_csv`` with the schema it was written with.

    With ``large_files`` the lines are looked through first: if each is a record of its own, several tasks
    share a file. Otherwise one task reads it whole.
    """
    return restore_empty(spark.read.options(**_read_options(spark, path, large_files)).schema(schema).csv(path))


def compact(df: DataFrame, path: str, files: int = 8) -> None:
    """Rewrite a table as exactly ``files`` headered CSV files (fewer only if it has fewer rows).

    Each task writes the partitions that it reads, without a shuffle, unless that would leave a file empty or
    with over twice its share; then a round-robin repartition spreads the rows. The inputs are untouched.
    """
    merged = df.coalesce(files)
    sizes = [r["count"] for r in merged.groupBy(F.spark_partition_id().alias("part")).count().collect()]
    even = len(sizes) == files and max(sizes) * files <= 2 * sum(sizes)
    write_csv(merged if even else df.repartition(files), path, rows_per_file=0)
