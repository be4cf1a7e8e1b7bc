"""Readers for the request extract, the building register and the small lookup tables.

Every reader takes paths from its caller and applies an explicit schema, so no job depends on
type inference. Extracts may be Parquet or headered CSV; register files are stacked by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from urbanlens.schema import BUILDING_SCHEMA, REQUEST_COLUMNS
from urbanlens.sources import csv as csv_io


# Headers of the hotline's export that name a column differently than the request table does.
EXPORT_NAMES = {"x_coordinate_state_plane": "x_coordinate", "y_coordinate_state_plane": "y_coordinate"}


@dataclass(frozen=True)
class TableLayout:
    """Paths of the tables below one root folder, as ``<root>/<table>.parquet``."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}.parquet"

    @property
    def requests(self) -> str:
        return self.path("service_requests")

    @property
    def requests_2009(self) -> str:
        return self.path("requests_2009")

    @property
    def buildings(self) -> str:
        return self.path("buildings")

    @property
    def postal_codes(self) -> str:
        return self.path("postal_codes")

    @property
    def neighborhood_lines(self) -> str:
        return self.path("neighborhood_lines")

    @property
    def census_responses(self) -> str:
        return self.path("census_responses")


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def column_name(header: str) -> str:
    """The library's name for a header as the hotline exports it: ``Unique Key`` is ``unique_key``."""
    return re.sub(r"[^0-9a-z]+", "_", header.lower()).strip("_")


def read_extract(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read a request extract as nullable text, with all the columns that its files have.

    Headers are brought to the library's form by ``column_name``; two that become the same are an
    error. ``.csv`` paths are read as headered CSV (see ``sources.csv.read_raw_csv``); anything else as
    Parquet. A job that needs a column which the files lack fails with an error that names it.
    """
    paths = [path] if isinstance(path, str) else list(path)
    stored = stored_columns(spark, paths)
    names = [column_name(c) for c in stored]
    if len(set(names)) < len(names):
        raise ValueError(f"headers that only differ in case or punctuation: {stored}")
    if all(_is_csv(p) for p in paths):
        rows = csv_io.read_raw_csv(spark, paths, schema=StructType([StructField(c, StringType()) for c in stored]))
        return rows if names == stored else rows.toDF(*names)
    scan = spark.read.parquet(*paths)
    if names == stored and all(f.dataType == StringType() for f in scan.schema):
        return scan
    return scan.select(*[scan[f"`{c}`"].cast("string").alias(n) for c, n in zip(stored, names)])


def require_columns(found: Sequence[str], required: Sequence[str] = REQUEST_COLUMNS) -> None:
    """Raise an error that names the ``required`` columns which ``found`` lacks."""
    if missing := [c for c in required if c not in found]:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def import_export(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The hotline's own export as a request table: its 32 columns first, then any others it has.

    Columns are matched by header, in any order; empty text becomes NULL.
    """
    rows = read_extract(spark, path)
    rows = rows.withColumnsRenamed({old: new for old, new in EXPORT_NAMES.items() if new not in rows.columns})
    require_columns(rows.columns)
    ordered = REQUEST_COLUMNS + [c for c in rows.columns if c not in REQUEST_COLUMNS]
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ordered])


def stored_columns(spark: SparkSession, path: str | Sequence[str]) -> list[str]:
    """The column names as the files themselves declare them (Parquet footer or CSV header)."""
    paths = [path] if isinstance(path, str) else list(path)
    if all(_is_csv(p) for p in paths):
        return spark.read.option("header", "true").option("inferSchema", "false").csv(paths).columns
    return spark.read.parquet(*paths).columns


def read_register(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Stack the register's files (one per borough, or any split) into one lot table.

    Files are matched by column name, and every lot is kept, including lots that repeat.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    frames = [spark.read.schema(BUILDING_SCHEMA).parquet(p) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet lookup table (postal codes, gazetteer lines, census responses)."""
    return spark.read.parquet(path)
