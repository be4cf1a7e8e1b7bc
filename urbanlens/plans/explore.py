"""Exploration jobs over the request extract and the register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import finite_number
from urbanlens.operators import explore as X
from urbanlens.operators import linkage
from urbanlens.operators.cells import with_row_index
from urbanlens.operators.dependencies import column_dependencies as dependencies
from urbanlens.operators.studies import noise_complaints
from urbanlens.plans import inputs
from urbanlens.sources.tables import TableLayout, read_extract

# Size and seed of the repeatable exploration sample.
SAMPLE_SIZE = 50_000
SAMPLE_SEED = 42

# Columns whose values should agree with each other within a record.
RELATED_COLUMNS = [
    "agency", "agency_name", "complaint_type", "descriptor", "location_type", "incident_zip", "city",
    "community_board", "borough", "park_borough",
]


def request_date_parts(spark: SparkSession, root: str) -> DataFrame:
    parts = X.with_date_parts(inputs.requests(spark, root).select("unique_key", "created_date"))
    return parts.select("unique_key", "created", "year", "day_of_year", "day_of_month", "hour")


def counts_by_day_of_year(spark: SparkSession, root: str) -> DataFrame:
    heating = inputs.requests(spark, root).where(F.col("complaint_type") == "HEATING")
    return X.count_by_date_part(heating, "day_of_year", "complaints")


def counts_by_day_of_month(spark: SparkSession, root: str) -> DataFrame:
    return X.count_by_date_part(inputs.requests(spark, root), "day_of_month", "requests")


def counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return X.count_by_date_part(inputs.requests(spark, root), "hour", "requests")


def null_fraction(spark: SparkSession, root: str) -> DataFrame:
    return X.null_fraction(inputs.requests(spark, root))


def value_share(spark: SparkSession, root: str) -> DataFrame:
    return X.value_share(inputs.requests(spark, root).select("borough"), "borough")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return X.distinct_values(inputs.requests(spark, root), "complaint_type")


def borough_crosstab(spark: SparkSession, root: str) -> DataFrame:
    req = inputs.requests(spark, root).select("city", F.col("borough").alias("original_borough"))
    inferred = linkage.with_inferred_borough(req, inputs.gazetteer(spark, root), out_col="inferred_borough")
    return X.crosstab(inferred, "inferred_borough", "original_borough")


def group_non_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.non_null_counts(inputs.requests(spark, root), "complaint_type")


def latitude_histogram(spark: SparkSession, root: str) -> DataFrame:
    lat = inputs.requests(spark, root).select(finite_number("latitude").alias("latitude"))
    return X.histogram(lat.where(F.col("latitude").isNotNull()), "latitude", 10, "count")


def year_built_histogram(spark: SparkSession, root: str) -> DataFrame:
    years = inputs.lots(spark, root).where(F.col("year_built") >= 1880).select("year_built")
    return X.histogram(years, "year_built", 136, "buildings")


def top_addresses(spark: SparkSession, root: str) -> DataFrame:
    return X.top_values(inputs.register(spark, root).select("address"), "address", 10)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    req = read_extract(spark, TableLayout(root).requests)
    rows, cols = X.table_shape(req)
    years = inputs.register(spark, root).where(F.col("year_built") > 0)
    return years.agg(F.min("year_built").alias("min_year_built"), F.max("year_built").alias("max_year_built")).select(
        F.lit(rows).cast("bigint").alias("rows"), F.lit(cols).cast("int").alias("columns"),
        "min_year_built", "max_year_built")


def filter_heat_complaints(spark: SparkSession, root: str) -> DataFrame:
    return linkage.heat_complaints(inputs.requests(spark, root))


def filter_noise_complaints(spark: SparkSession, root: str) -> DataFrame:
    return noise_complaints(inputs.requests(spark, root))


def first_requests(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first requests as stored, to look at an extract."""
    return X.first_rows(read_extract(spark, TableLayout(root).requests), n)


def lookup_request_by_key(spark: SparkSession, root: str) -> DataFrame:
    scan = read_extract(spark, TableLayout(root).requests)
    return X.lookup_by_key(scan, X.first_stored_key(scan))


def sample_requests(spark: SparkSession, root: str) -> DataFrame:
    return X.exact_sample(inputs.requests(spark, root), SAMPLE_SIZE, SAMPLE_SEED)


def requests_in_years(spark: SparkSession, root: str, first_year: int | None = 2009, last_year: int | None = 2009) -> DataFrame:
    """Requests of both extracts created in a range of years, with their ``position`` in stored order."""
    t = TableLayout(root)
    earlier, later = (with_row_index(read_extract(spark, p), "position") for p in (t.requests_2009, t.requests))
    after = read_extract(spark, t.requests_2009).count()
    later = later.withColumn("position", F.col("position") + after)
    return X.in_years(earlier.unionByName(later), first_year, last_year)


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """How nearly each column of a request fixes the others, to find inconsistent records."""
    return dependencies(inputs.requests(spark, root), RELATED_COLUMNS)
