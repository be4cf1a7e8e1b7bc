"""Census jobs: flattening saved responses, labels, ZIP tables, cohorts and per-capita studies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.operators import census as K
from urbanlens.operators import studies
from urbanlens.plans import inputs
from urbanlens.plans.linkage import heating_rate_rows
from urbanlens.sources.census import parse_bodies
from urbanlens.sources.tables import TableLayout, read_table


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    return parse_bodies(read_table(spark, TableLayout(root).census_responses))


def zip_estimates(spark: SparkSession, root: str) -> DataFrame:
    return K.by_zip(K.flatten(parsed_responses(spark, root)))


def census_flatten(spark: SparkSession, root: str) -> DataFrame:
    return K.flatten(parsed_responses(spark, root))


def census_labels(spark: SparkSession, root: str) -> DataFrame:
    return K.labels(parsed_responses(spark, root))


def census_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return zip_estimates(spark, root)


def age_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return K.age_cohorts(zip_estimates(spark, root))


def zips_by_income(spark: SparkSession, root: str) -> DataFrame:
    return K.zips_by_income(zip_estimates(spark, root))


def census_zip_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per ZIP, one labelled column per census column id."""
    parsed = parsed_responses(spark, root)
    return K.zip_table(K.by_zip(K.flatten(parsed)), K.labels(parsed))


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    rows = K.normalize_names(census_zip_table(spark, root).columns)
    return spark.createDataFrame(rows, "position int, original string, normalized string")


def heat_income_by_zip(spark: SparkSession, root: str) -> DataFrame:
    return studies.heat_income_by_zip(inputs.requests(spark, root), zip_estimates(spark, root))


def noise_by_zip_age(spark: SparkSession, root: str) -> DataFrame:
    cohorts = K.age_cohorts(zip_estimates(spark, root))
    return studies.noise_by_zip_age(inputs.requests(spark, root), inputs.gazetteer(spark, root), cohorts)


def borough_population(spark: SparkSession, root: str) -> DataFrame:
    return studies.borough_population(inputs.requests(spark, root), inputs.gazetteer(spark, root),
                                      zip_estimates(spark, root))


def monthly_noise_per_capita(spark: SparkSession, root: str) -> DataFrame:
    return studies.monthly_noise_per_capita(inputs.requests(spark, root), inputs.gazetteer(spark, root),
                                            zip_estimates(spark, root))


def monthly_heat_by_borough(spark: SparkSession, root: str) -> DataFrame:
    return studies.monthly_heat_by_borough(inputs.requests(spark, root), inputs.gazetteer(spark, root))


def rank_zips_by_measure(spark: SparkSession, root: str) -> DataFrame:
    """ZIP codes ranked by each study measure: poorest, youngest and most complaining first."""
    noise = noise_by_zip_age(spark, root).withColumn("adults", F.col("millennial") + F.col("gen_x") + F.col("baby_boomers"))
    per_adult = noise.groupBy("zip").agg(
        F.try_divide(F.sum("complaints"), F.nullif(F.max("adults"), F.lit(0.0))).alias("value"))
    ranked = [
        studies.rank_by_measure(zips_by_income(spark, root).select("zip", F.col("income").alias("value")), "income", descending=False),
        studies.rank_by_measure(age_cohorts(spark, root).select("zip", F.col("percent_millennial").alias("value")), "percent_millennial"),
        studies.rank_by_measure(heat_income_by_zip(spark, root).select("zip", F.col("normalized").alias("value")), "heat_per_resident"),
        studies.rank_by_measure(per_adult, "noise_per_adult"),
    ]
    return reduce(DataFrame.unionByName, ranked)


def study_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How complaints go with income, age mix, population and building age: one row per study."""
    noise = noise_by_zip_age(spark, root)
    heat, rates = heat_income_by_zip(spark, root), heating_rate_rows(spark, root)
    totals = age_cohorts(spark, root).select("zip", "total")
    studied = {
        "heat_income": heat.select(F.col("income").alias("x"), F.col("normalized").alias("y")),
        "noise_age": noise.select(F.col("percent_millennial").alias("x"), F.col("normalized").alias("y")),
        "noise_population": noise.join(totals, "zip").select(F.col("total").alias("x"), F.col("complaints").alias("y")),
        "heat_building_age": rates.select(F.col("year_built").alias("x"), F.col("complaints_per_building").alias("y")),
    }
    return reduce(DataFrame.unionByName, [studies.paired_correlation(p, name) for name, p in studied.items()])
