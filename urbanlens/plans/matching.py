"""Jobs that find a building for heat complaints which equal addresses don't link."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.operators import linkage, matching, versions
from urbanlens.operators.cells import spread, with_row_index
from urbanlens.plans import inputs
from urbanlens.plans.linkage import RATE_RESULT_SCHEMA
from urbanlens.session import fresh_path, stored
from urbanlens.sources import csv as csv_io
from urbanlens.sources import lookups
from urbanlens.sources.tables import TableLayout, read_extract, read_register, read_table


def _complaints(spark: SparkSession, root: str) -> DataFrame:
    scan = read_extract(spark, TableLayout(root).requests)
    return stored(linkage.located_heat_complaints(spread(with_row_index(scan), scan=scan), inputs.gazetteer(spark, root)))


def _lots(spark: SparkSession, root: str) -> DataFrame:
    return linkage.located_buildings(inputs.register(spark, root))


def locate_unlinked_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The nearest lot, and so a year built, for heat complaints that the address link loses."""
    return matching.locate_unlinked(_complaints(spark, root), _lots(spark, root))


def match_misspelled_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Lots for heat complaints whose address is shortened or misspelled."""
    return matching.match_spelling(_complaints(spark, root), _lots(spark, root))


def score_building_links(spark: SparkSession, root: str) -> DataFrame:
    """How likely each heat complaint belongs to each lot with its address."""
    return matching.score_links(_complaints(spark, root), _lots(spark, root)).drop("year_built")


def assign_complaints_to_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Every heat complaint with its most likely lot, by address, spelling or location."""
    return matching.assign_buildings(_complaints(spark, root), _lots(spark, root))


def refresh_study_job(
    spark: SparkSession, extract_paths: Sequence[str], postal_codes_path: str, gazetteer_path: str, register_path: str, output: str
) -> DataFrame:
    """The heating study from the raw extracts to its table, and how many rows each stage kept.

    Writes ``quarantine`` (rows with reasons), ``requests`` (the newest version of each), ``complaints``
    (heat complaints with their lots) and ``study`` (per year built, as CSV with a header) below
    ``output``, a new folder. The same extracts give the same tables.
    """
    scans = [read_extract(spark, p) for p in extract_paths]
    extracts = reduce(DataFrame.unionByName, [spread(s) for s in scans])
    zips = lookups.postal_code_set(read_table(spark, postal_codes_path))
    judged_path = fresh_path(spark, "judged_requests")  # Parquet, as a checkpoint would keep all text uncompressed
    versions.with_reasons(extracts, zips).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    good = F.size("reasons") == 0
    judged.where(~good).write.parquet(f"{output}/quarantine")
    versions.newest_versions(judged.where(good).drop("reasons")).write.parquet(f"{output}/requests")
    merged = spark.read.parquet(f"{output}/requests")

    gazetteer = lookups.neighborhood_gazetteer(read_table(spark, gazetteer_path))
    complaints = stored(linkage.located_heat_complaints(merged.withColumn("id", F.col("unique_key")), gazetteer))
    lots = linkage.located_buildings(read_register(spark, register_path))
    matching.assign_buildings(complaints, lots).drop("id").write.parquet(f"{output}/complaints")
    assigned = spark.read.parquet(f"{output}/complaints").where("bbl is not null")

    built = lots.groupBy("year_built").agg(F.count(F.lit(1)).alias("buildings"))
    study = assigned.groupBy("year_built").agg(F.count(F.lit(1)).alias("complaints")).join(built, "year_built").select(
        "year_built", "buildings", "complaints", (F.col("complaints") / F.col("buildings")).alias("complaints_per_building"))
    csv_io.write_csv(study.orderBy("year_built").coalesce(1), f"{output}/study")
    kept = {
        "read": judged, "quarantined": judged.where(~good), "merged": merged, "heat": complaints, "assigned": assigned,
        "study": csv_io.read_written_csv(spark, f"{output}/study", RATE_RESULT_SCHEMA),
    }
    return reduce(DataFrame.unionAll, [
        rows.agg(F.lit(step).alias("step"), F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"))
        for step, (stage, rows) in enumerate(kept.items(), 1)
    ])


def refresh_heating_study(spark: SparkSession, root: str) -> DataFrame:
    t = TableLayout(root)
    return refresh_study_job(
        spark, [t.requests_2009, t.requests], t.postal_codes, t.neighborhood_lines, t.buildings, fresh_path(spark, "heating_study"))
