"""Jobs of the heating-by-building-age study: cleaning, linking and counting per year built."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.operators import linkage, studies
from urbanlens.plans import inputs
from urbanlens.schema import struct_of
from urbanlens.session import fresh_path
from urbanlens.sources import csv as csv_io
from urbanlens.sources import lookups
from urbanlens.sources.tables import TableLayout, read_extract, read_register, read_table

AGE_RESULT_SCHEMA = struct_of("year_built int, total bigint, complaints bigint")
RATE_RESULT_SCHEMA = struct_of("year_built int, buildings bigint, complaints bigint, complaints_per_building double")


def heating_by_building_age_job(
    spark: SparkSession,
    requests_path: str | Sequence[str],
    gazetteer_path: str,
    register_paths: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Count heat complaints and lots per year built and write the table with a header.

    Reads the extract, the gazetteer lines and the register files (stacked, one per borough or any
    split), infers each complaint's borough from its city, overwriting the recorded one, links on
    cleaned address and borough, and writes ``year_built,total,complaints`` as CSV.
    """
    gaz = lookups.neighborhood_gazetteer(read_table(spark, gazetteer_path))
    complaints = linkage.clean_heat_complaints(read_extract(spark, requests_path), gaz)
    lots = linkage.clean_buildings(read_register(spark, register_paths))
    result = studies.complaints_by_building_age(complaints, lots)
    csv_io.write_csv(result.coalesce(1), output_path)
    return csv_io.read_written_csv(spark, output_path, AGE_RESULT_SCHEMA)


def heating_complaints_by_building_age(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: per year built, the lots and the heat complaints linked to them."""
    t = TableLayout(root)
    return heating_by_building_age_job(
        spark, t.requests, t.neighborhood_lines, [t.buildings], fresh_path(spark, "heating_by_building_age"),
    )


def neighborhood_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return inputs.gazetteer(spark, root)


def postal_code_set(spark: SparkSession, root: str) -> DataFrame:
    return inputs.zip_set(spark, root)


def city_to_borough(spark: SparkSession, root: str) -> DataFrame:
    return linkage.city_to_borough(inputs.requests(spark, root), inputs.gazetteer(spark, root))


def fill_missing_borough(spark: SparkSession, root: str) -> DataFrame:
    return linkage.fill_missing_borough(inputs.requests(spark, root), inputs.gazetteer(spark, root))


def clean_heat_complaints(spark: SparkSession, root: str) -> DataFrame:
    return inputs.heat_complaints(spark, root)


def clean_buildings(spark: SparkSession, root: str) -> DataFrame:
    return inputs.lots(spark, root)


def link_requests_to_buildings(spark: SparkSession, root: str) -> DataFrame:
    return linkage.link_requests_to_buildings(inputs.heat_complaints(spark, root), inputs.lots(spark, root))


def requests_with_building_age(spark: SparkSession, root: str) -> DataFrame:
    return linkage.link_requests_to_buildings(inputs.heat_complaints(spark, root), inputs.lots(spark, root), how="left")


def link_from_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """The link of heat complaints to lots from tables that are bucketed once for all later links."""
    name, path = f"links_{uuid4().hex}", fresh_path(spark, "stored_links")
    linkage.store_for_links(inputs.heat_complaints(spark, root), inputs.lots(spark, root), name, path)
    return linkage.link_stored(spark, name)


def building_link_loss(spark: SparkSession, root: str) -> DataFrame:
    return linkage.building_link_loss(inputs.heat_complaints(spark, root), inputs.lots(spark, root))


def buildings_by_year(spark: SparkSession, root: str) -> DataFrame:
    return studies.buildings_by_year(inputs.lots(spark, root))


def complaints_by_year(spark: SparkSession, root: str) -> DataFrame:
    return studies.complaints_by_year_from_keys(inputs.heat_complaints(spark, root), inputs.lots(spark, root))


def newest_building_per_address(spark: SparkSession, root: str) -> DataFrame:
    return linkage.newest_building_per_address(inputs.lots(spark, root))


def exact_heating_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned heat complaints restricted to the exact type ``HEATING``."""
    return inputs.heat_complaints(spark, root).where(F.col("complaint_type") == "HEATING")


def heating_rate_rows(spark: SparkSession, root: str) -> DataFrame:
    newest = linkage.newest_building_per_address(inputs.lots(spark, root))
    return studies.heating_rate_by_building_age(exact_heating_complaints(spark, root), newest)


def heating_rate_by_building_age(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per deduplicated lot by year built, written with a header and read back."""
    out = fresh_path(spark, "heating_rate_by_building_age")
    csv_io.write_csv(heating_rate_rows(spark, root).coalesce(1), out)
    return csv_io.read_written_csv(spark, out, RATE_RESULT_SCHEMA)


def era_rate_comparison(spark: SparkSession, root: str) -> DataFrame:
    return studies.era_rate_comparison(heating_rate_rows(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    cols = ["year_built", "buildings", "complaints", "complaints_per_building"]
    return studies.correlation_matrix(heating_rate_rows(spark, root), cols)
