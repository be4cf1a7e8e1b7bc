"""Approximate summaries of the request extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlens.functions.celltypes import finite_number
from urbanlens.operators import approx as A
from urbanlens.plans import inputs
from urbanlens.schema import REQUEST_COLUMNS


def approx_distinct_per_column(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct(inputs.requests(spark, root), REQUEST_COLUMNS)


def approx_top_values(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_top_values(inputs.requests(spark, root), REQUEST_COLUMNS)


def approx_coordinate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    req = inputs.requests(spark, root)
    nums = req.select(finite_number("latitude").alias("latitude"), finite_number("longitude").alias("longitude"))
    return A.approx_quantiles(nums, ["latitude", "longitude"], [0.25, 0.5, 0.75])
