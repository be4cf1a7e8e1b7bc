"""Saved census data-service responses, parsed with an explicit nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_VALUES = MapType(StringType(), DoubleType(), True)

# One geography's numbers for one table.
TABLE_VALUES = StructType([
    StructField("estimate", _VALUES, True),
    StructField("error", _VALUES, True),
])

COLUMN_META = StructType([
    StructField("name", StringType(), True),
    StructField("indent", IntegerType(), True),
])

TABLE_META = StructType([
    StructField("title", StringType(), True),
    StructField("universe", StringType(), True),
    StructField("denominator_column_id", StringType(), True),
    StructField("columns", MapType(StringType(), COLUMN_META, True), True),
])

# The body of a response: table metadata and data, geoid -> table -> estimate/error -> column -> number.
BODY_SCHEMA = StructType([
    StructField("tables", MapType(StringType(), TABLE_META, True), True),
    StructField("data", MapType(StringType(), MapType(StringType(), TABLE_VALUES, True), True), True),
])


def parse_bodies(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``parsed``: the JSON body read with ``BODY_SCHEMA``; malformed bodies give NULL."""
    return responses.withColumn("parsed", F.from_json(F.col(body_col), BODY_SCHEMA, {"mode": "PERMISSIVE"}))


def read_json_responses(spark, path: str) -> DataFrame:
    """Read a folder of saved response bodies stored one JSON document per file."""
    return spark.read.schema(BODY_SCHEMA).option("multiLine", "true").json(path).select(
        F.struct("tables", "data").alias("parsed"))
