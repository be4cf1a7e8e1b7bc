"""Cleaning requests and lots, inferring boroughs, and linking complaints to the register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import finite_number
from urbanlens.functions.text import clean_address, expand_borough_code
from urbanlens.operators.joins import broadcast_if_small, salted_join, salted_sides
from urbanlens.schema import BOROUGHS

# Text written for a borough that could not be inferred.
UNRESOLVED = "None"

# Complaint types of heat problems, found with a case-sensitive pattern.
HEAT_PATTERN = "%HEAT%"


def with_inferred_borough(requests: DataFrame, gazetteer: DataFrame, city_col: str = "city",
                          out_col: str = "borough") -> DataFrame:
    """Set ``out_col`` to the gazetteer borough of the upper-cased city, or ``'None'``.

    The city is compared exactly, without trimming, so a trailing space prevents a match. With the
    default ``out_col`` the recorded borough is overwritten, as the studies require.
    """
    g = broadcast_if_small(gazetteer.select(F.col("name").alias("_city_key"), F.col("borough").alias("_gz")))
    joined = requests.join(g, F.upper(F.col(city_col)) == F.col("_city_key"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_gz"), F.lit(UNRESOLVED))).drop("_city_key", "_gz")


def city_to_borough(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per distinct city (NULL included): ``(city, rows, borough)``."""
    cities = requests.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    return with_inferred_borough(cities, gazetteer, out_col="borough").select("city", "rows", "borough")


def fill_missing_borough(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Keep a recorded borough when it is one of the five; otherwise infer it from the city."""
    inferred = with_inferred_borough(requests, gazetteer, out_col="_inferred")
    recorded = F.upper(F.col("borough"))
    return inferred.select(
        "unique_key", "city", "borough",
        F.when(recorded.isin(*BOROUGHS), recorded).otherwise(F.col("_inferred")).alias("filled_borough"),
    )


def heat_complaints(requests: DataFrame) -> DataFrame:
    """Rows whose complaint type contains ``HEAT``, case-sensitively."""
    return requests.where(F.col("complaint_type").like(HEAT_PATTERN))


def clean_heat_complaints(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Heat complaints with the inferred borough and a cleaned address, ready for linking."""
    heat = heat_complaints(requests).select("unique_key", "complaint_type", "city", "incident_address")
    return with_inferred_borough(heat, gazetteer).select(
        "unique_key", "complaint_type", "borough", clean_address("incident_address").alias("address"),
    )


def located_heat_complaints(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The rows of ``clean_heat_complaints`` with their ``id``, ZIP code, created date and place in feet, NULL if unknown."""
    heat = heat_complaints(requests).select(
        "id", "unique_key", "city", "incident_address", "incident_zip", "created_date",
        finite_number("x_coordinate").alias("x"), finite_number("y_coordinate").alias("y"),
    )
    return with_inferred_borough(heat, gazetteer).select(
        "id", "unique_key", "borough", clean_address("incident_address").alias("address"), "incident_zip", "created_date",
        "x", "y",
    )


def located_buildings(register: DataFrame) -> DataFrame:
    """The lots of ``clean_buildings`` with their place in feet, ``x`` and ``y``, NULL if unknown."""
    def finite(name: str) -> Column:
        return F.when(~F.isnan(name) & (F.abs(name) < float("inf")), F.col(name))

    return register.where(F.col("year_built") > 0).select(
        "bbl",
        clean_address("address").alias("address"),
        "year_built",
        "zip_code",
        expand_borough_code("borough").alias("borough"),
        finite("x_coord").alias("x"), finite("y_coord").alias("y"),
    )


def clean_buildings(register: DataFrame) -> DataFrame:
    """Lots with a known year built, with a cleaned address and the borough name."""
    return located_buildings(register).drop("x", "y")


LINK_KEYS = ["address", "borough"]


def link_requests_to_buildings(complaints: DataFrame, lots: DataFrame, how: str = "inner") -> DataFrame:
    """Pair complaint rows with lots of equal address and borough.

    A complaint at an address with k lots appears k times. The complaint side is joined with
    ``salted_join`` because one address can hold a large share of all complaints. With
    ``how='left'`` complaints without a lot are kept once with NULL lot columns.
    """
    c = complaints.select("unique_key", *LINK_KEYS)
    b = lots.select("bbl", "year_built", *LINK_KEYS)
    return salted_join(c, b, LINK_KEYS, how=how).select("unique_key", "address", "borough", "bbl", "year_built")


def store_for_links(complaints: DataFrame, lots: DataFrame, table: str, path: str, buckets: int = 200) -> None:
    """Store both sides of the link for many later ones: ``<table>_complaints`` and ``<table>_lots`` below ``path``.

    Both are bucketed by address, borough and the salt that parts frequent addresses, so that
    ``link_stored`` joins them bucket by bucket without a shuffle. All columns are kept.
    """
    keys = [*LINK_KEYS, "_salt"]
    for side, rows in zip(("complaints", "lots"), salted_sides(complaints, lots, LINK_KEYS)):
        writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
        writer.option("path", f"{path}/{side}").saveAsTable(f"{table}_{side}")


def link_stored(spark: SparkSession, table: str, how: str = "inner") -> DataFrame:
    """What ``link_requests_to_buildings`` returns, from the tables of ``store_for_links``."""
    complaints, lots = (spark.table(f"{table}_{side}") for side in ("complaints", "lots"))
    linked = complaints.select("unique_key", *LINK_KEYS, "_salt").join(
        lots.select("bbl", "year_built", *LINK_KEYS, "_salt").hint("merge"), [*LINK_KEYS, "_salt"], how)
    return linked.select("unique_key", "address", "borough", "bbl", "year_built")


def building_link_loss(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """How many complaint rows the link loses or multiplies, in one row.

    Counted from per-address aggregates, so the hot address never fans out into pairs.
    """
    per_key = complaints.groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias("n"))
    lots_per_key = lots.groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias("k"))
    joined = per_key.join(lots_per_key, LINK_KEYS, "left")
    sums = joined.agg(
        F.sum("n").alias("complaints"),
        F.coalesce(F.sum(F.col("n") * F.col("k")), F.lit(0)).alias("joined"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("unmatched"),
    )
    buildings = lots.count()
    return sums.select(
        F.coalesce(F.col("complaints"), F.lit(0)).cast("bigint").alias("complaints"),
        F.lit(buildings).cast("bigint").alias("buildings"),
        F.col("joined").cast("bigint"),
        F.col("unmatched").cast("bigint"),
        F.try_divide(F.col("joined"), F.col("complaints")).cast("double").alias("_ratio"),
    ).select("complaints", "buildings", "joined", "unmatched", (F.col("_ratio") - 1).alias("change"))


def newest_building_per_address(lots: DataFrame) -> DataFrame:
    """One lot per (borough, address): the greatest year built, ties to the smallest bbl."""
    keyed = lots.where(F.col("borough").isNotNull() & F.col("address").isNotNull())
    best = keyed.groupBy("borough", "address").agg(
        F.max(F.struct(F.col("year_built").alias("y"), (-F.col("bbl")).alias("nb"))).alias("w")
    )
    return best.select("borough", "address", (-F.col("w.nb")).alias("bbl"), F.col("w.y").alias("year_built"))
