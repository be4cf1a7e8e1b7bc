"""Loading the cleaned inputs that many jobs share, from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlens.operators import linkage
from urbanlens.operators.cells import spread
from urbanlens.sources import lookups
from urbanlens.sources.tables import TableLayout, read_extract, read_register, read_table


def requests(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_extract(spark, TableLayout(root).requests))


def requests_2009(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_extract(spark, TableLayout(root).requests_2009))


def register(spark: SparkSession, root: str) -> DataFrame:
    return read_register(spark, [TableLayout(root).buildings])


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return lookups.neighborhood_gazetteer(read_table(spark, TableLayout(root).neighborhood_lines))


def zip_set(spark: SparkSession, root: str) -> DataFrame:
    return lookups.postal_code_set(read_table(spark, TableLayout(root).postal_codes))


def heat_complaints(spark: SparkSession, root: str) -> DataFrame:
    return linkage.clean_heat_complaints(requests(spark, root), gazetteer(spark, root))


def lots(spark: SparkSession, root: str) -> DataFrame:
    return linkage.clean_buildings(register(spark, root))
