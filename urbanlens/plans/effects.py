"""Jobs that explain heating complaints: joint effects of age, income and season, and daily trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions import rules as R
from urbanlens.functions.celltypes import parse_datetime
from urbanlens.functions.text import MONTH_LABELS
from urbanlens.operators import linkage
from urbanlens.operators.census import MEDIAN_INCOME
from urbanlens.operators.joins import broadcast_if_small
from urbanlens.operators.linkage import LINK_KEYS, UNRESOLVED
from urbanlens.operators.regression import least_squares
from urbanlens.operators.studies import heat_complaints_any_case
from urbanlens.operators.trends import daily_trends
from urbanlens.plans import inputs
from urbanlens.plans.census import zip_estimates
from urbanlens.session import stored

TERMS = ["decades", "income", *MONTH_LABELS[1:]]


def monthly_observations(complaints: DataFrame, lots: DataFrame, incomes: DataFrame) -> DataFrame:
    """One row per lot and calendar month: its terms and the ``complaints`` at its address in that month of all years.

    ``complaints`` (address, borough, created), ``lots`` as cleaned, ``incomes`` (zip, income). Lots
    without a ZIP code of known income are left out; of lots with one address the newest stays.
    """
    newest = linkage.newest_building_per_address(lots).join(lots.select("bbl", "zip_code"), "bbl")
    known = newest.join(broadcast_if_small(incomes), F.col("zip_code") == F.col("zip"))
    counts = complaints.where(F.col("created").isNotNull()).groupBy(*LINK_KEYS, F.month("created").alias("month")).agg(
        F.count(F.lit(1)).alias("complaints"))
    monthly = known.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(counts, [*LINK_KEYS, "month"], "left")
    return monthly.select(
        (F.col("year_built") / 10).alias("decades"), (F.col("income") / 1000).alias("income"),
        *[(F.col("month") == n).cast("int").alias(label) for n, label in enumerate(MONTH_LABELS[1:], 2)],
        F.coalesce("complaints", F.lit(0)).alias("complaints"),
    )


def explain_heating_complaints(spark: SparkSession, root: str) -> DataFrame:
    """The effects of a building's age, its area's income and the month on its heat complaints, each with the others held fixed."""
    rows = inputs.requests(spark, root).withColumn("id", F.lit(None))
    heat = linkage.located_heat_complaints(rows, inputs.gazetteer(spark, root)).select(
        *LINK_KEYS, parse_datetime("created_date").alias("created"))
    incomes = zip_estimates(spark, root).where((F.col("column_id") == MEDIAN_INCOME) & F.col("estimate").isNotNull())
    observed = stored(monthly_observations(heat, inputs.lots(spark, root), incomes.select("zip", F.col("estimate").alias("income"))))
    found = least_squares(observed, TERMS, "complaints")
    return spark.createDataFrame(found, "term string, coefficient double, std_error double, observations long")


def daily_heat_trends(spark: SparkSession, root: str) -> DataFrame:
    """Each borough's heat complaints per day, parted into trend, season and remainder."""
    both = inputs.requests_2009(spark, root).unionByName(inputs.requests(spark, root))
    heat = heat_complaints_any_case(both).select("city", parse_datetime("created_date").alias("created"))
    low, high = (F.lit(v).cast("timestamp_ntz") for v in R.DATE_WINDOW)
    placed = linkage.with_inferred_borough(heat.where(F.col("created").between(low, high)), inputs.gazetteer(spark, root))
    counts = placed.where(F.col("borough") != UNRESOLVED).groupBy("borough", F.to_date("created").alias("day")).agg(
        F.count(F.lit(1)).alias("complaints"))
    return daily_trends(stored(counts), "borough")
