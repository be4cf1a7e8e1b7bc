"""The heating and noise studies: counts by building age, per-capita rates, eras and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import parse_datetime
from urbanlens.functions.text import month_label, title_case
from urbanlens.operators.linkage import LINK_KEYS, UNRESOLVED, with_inferred_borough


def buildings_by_year(lots: DataFrame) -> DataFrame:
    """Lots per year built: ``(year_built, total)``; lots sharing an address each count."""
    return lots.groupBy("year_built").agg(F.count(F.lit(1)).alias("total"))


def complaints_by_year(linked: DataFrame) -> DataFrame:
    """Linked complaint rows per year built of the linked lot: ``(year_built, complaints)``."""
    return linked.groupBy("year_built").agg(F.count(F.lit(1)).alias("complaints"))


def complaints_by_year_from_keys(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """The same counts as ``complaints_by_year`` of the full link, without forming the pairs.

    Complaints are first counted per (address, borough) and lots per (address, borough, year), and
    the two small aggregates are joined: the count for a year is the sum of complaints times lots.
    Spark's partial aggregation collapses a hot address inside each task before any shuffle.
    """
    per_key = (complaints.where(F.col("address").isNotNull())
               .groupBy(*LINK_KEYS).agg(F.count(F.lit(1)).alias("n")))
    lots_per_key = lots.groupBy(*LINK_KEYS, "year_built").agg(F.count(F.lit(1)).alias("k"))
    return (
        per_key.join(lots_per_key, LINK_KEYS, "inner")
        .groupBy("year_built")
        .agg(F.sum(F.col("n") * F.col("k")).cast("bigint").alias("complaints"))
    )


def complaints_by_building_age(complaints: DataFrame, lots: DataFrame) -> DataFrame:
    """Per year built, lots and linked heat complaints: ``(year_built, total, complaints)``.

    Lots are not deduplicated, so a complaint at an address whose lots have two years counts under
    both. Years with lots but no complaint are dropped.
    """
    return (
        buildings_by_year(lots)
        .join(complaints_by_year_from_keys(complaints, lots), "year_built", "inner")
        .select(F.col("year_built").cast("int"), F.col("total").cast("bigint"), "complaints")
    )


def heating_rate_by_building_age(complaints: DataFrame, newest_lots: DataFrame) -> DataFrame:
    """Exact-``HEATING`` complaints per deduplicated lot, by year built.

    ``newest_lots`` has one lot per (borough, address), so each complaint links at most once.
    """
    linked = complaints_by_year_from_keys(complaints, newest_lots)
    lots = newest_lots.groupBy("year_built").agg(F.count(F.lit(1)).alias("buildings"))
    return linked.join(lots, "year_built", "inner").select(
        F.col("year_built").cast("int"),
        F.col("buildings").cast("bigint"),
        "complaints",
        F.try_divide(F.col("complaints"), F.col("buildings")).cast("double").alias("complaints_per_building"),
    )


def era_rate_comparison(rates: DataFrame, rate_col: str = "complaints_per_building") -> DataFrame:
    """Unweighted means of the yearly rate before 1900, before 1975 and from 1975, and their ratio.

    The eras overlap, so each mean is its own conditional average rather than a group.
    """
    y, r = F.col("year_built"), F.col(rate_col)
    means = rates.agg(
        F.avg(F.when(y < 1900, r)).alias("mean_before_1900"),
        F.avg(F.when(y < 1975, r)).alias("mean_before_1975"),
        F.avg(F.when(y >= 1975, r)).alias("mean_from_1975"),
    )
    return means.select("*", F.try_divide("mean_before_1975", F.nullif("mean_from_1975", F.lit(0.0))).alias("ratio"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over rows where both are present.

    One aggregate computes all pairs; a pair with fewer than two rows or a constant side is NULL.
    """
    aggs = []
    for a in columns:
        for b in columns:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            cov = F.covar_samp(xa, xb)
            den = F.stddev_samp(xa) * F.stddev_samp(xb)
            corr = F.when(F.count(xa) >= 2, F.try_divide(cov, F.nullif(den, F.lit(0.0))))
            # Rounding may leave the range by a hair.
            corr = F.when(corr.isNotNull(), F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
            aggs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                 corr.alias("correlation")))
    wide = df.agg(F.array(*aggs).alias("pairs"))
    return wide.select(F.explode("pairs").alias("p")).select("p.*")


def paired_correlation(pairs: DataFrame, study: str) -> DataFrame:
    """Pearson and Spearman correlation of ``x`` and ``y`` in one row, over rows where both are present.

    Equal values share the mean of their ranks. A constant side or fewer than two rows give NULL.
    Ranking sorts all pairs in one task, so pass aggregated rows, such as one per ZIP code or year.
    """
    def mean_rank(c: str) -> F.Column:
        return F.rank().over(Window.orderBy(c)) + (F.count(F.lit(1)).over(Window.partitionBy(c)) - 1) / 2.0

    def correlation(a: str, b: str) -> F.Column:
        spread = F.nullif(F.stddev_pop(a) * F.stddev_pop(b), F.lit(0.0))
        varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        return F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(a, b), spread))))

    both = pairs.select(F.col("x").cast("double"), F.col("y").cast("double")).where("x is not null and y is not null")
    ranked = both.select("x", "y", mean_rank("x").alias("rx"), mean_rank("y").alias("ry"))
    return ranked.agg(F.count(F.lit(1)).alias("pairs"), correlation("x", "y").alias("pearson"),
                      correlation("rx", "ry").alias("spearman")).select(F.lit(study).alias("study"), "*")


def rank_by_measure(values: DataFrame, measure: str, descending: bool = True) -> DataFrame:
    """Rank ZIP codes (zip, value): ``(measure, zip, value, rank)``, NULLs last, ties by code.

    The window holds one row per ZIP code, a set bounded by the five-digit code space.
    """
    value = F.desc_nulls_last("value") if descending else F.asc_nulls_last("value")
    return values.select(F.lit(measure).alias("measure"), "zip", F.col("value").cast("double").alias("value"),
                         F.row_number().over(Window.orderBy(value, F.asc("zip"))).alias("rank"))


# --- per-ZIP and per-borough rates ----------------------------------------------------------

def heat_complaints_any_case(requests: DataFrame) -> DataFrame:
    """Rows whose lower-cased complaint type contains ``heat``."""
    return requests.where(F.lower(F.col("complaint_type")).contains("heat"))


def noise_complaints(requests: DataFrame) -> DataFrame:
    """Rows whose lower-cased complaint type contains ``noise``."""
    return requests.where(F.lower(F.col("complaint_type")).contains("noise"))


def heat_income_by_zip(requests: DataFrame, zip_estimates: DataFrame) -> DataFrame:
    """Heat complaints per ZIP with median income, population and complaints per resident.

    Complaints are counted per ZIP before joining the ZIP-level census table.
    """
    counts = (heat_complaints_any_case(requests).where(F.col("incident_zip").isNotNull())
              .groupBy(F.col("incident_zip").alias("zip")).agg(F.count(F.lit(1)).alias("heating_complaints")))
    census = zip_estimates.groupBy("zip").agg(
        F.sum(F.when(F.col("column_id") == "B19013001", F.col("estimate"))).alias("income"),
        F.sum(F.when(F.col("column_id") == "B01001001", F.col("estimate"))).alias("total_population"),
    )
    return counts.join(census, "zip", "inner").select(
        "zip", "heating_complaints", "income", "total_population",
        F.try_divide(F.col("heating_complaints"), F.nullif("total_population", F.lit(0.0))).alias("normalized"),
    )


def noise_by_borough_zip(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Noise complaints with an inferred borough other than ``'None'``, counted per (borough, zip)."""
    noise = with_inferred_borough(noise_complaints(requests).select("city", "incident_zip", "created_date"), gazetteer)
    return noise.where(F.col("borough") != UNRESOLVED)


def noise_by_zip_age(requests: DataFrame, gazetteer: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Noise complaints per borough and ZIP over the adult population, with the millennial share."""
    counts = (noise_by_borough_zip(requests, gazetteer).where(F.col("incident_zip").isNotNull())
              .groupBy("borough", F.col("incident_zip").alias("zip")).agg(F.count(F.lit(1)).alias("complaints")))
    adults = F.col("millennial") + F.col("gen_x") + F.col("baby_boomers")
    return counts.join(cohorts, "zip", "inner").select(
        "borough", "zip", "complaints", "millennial", "gen_x", "baby_boomers", "percent_millennial",
        F.try_divide(F.col("complaints"), F.nullif(adults, F.lit(0.0))).alias("normalized"),
    )


def borough_population(requests: DataFrame, gazetteer: DataFrame, zip_estimates: DataFrame) -> DataFrame:
    """Population per borough over the distinct ZIPs its noise complaints come from."""
    pairs = (noise_by_borough_zip(requests, gazetteer)
             .select("borough", F.col("incident_zip").alias("zip")).distinct())
    pop = (zip_estimates.where(F.col("column_id") == "B01001001")
           .groupBy("zip").agg(F.sum("estimate").alias("population")))
    return pairs.join(pop, "zip", "inner").groupBy("borough").agg(F.sum("population").alias("population"))


def monthly_noise_per_capita(requests: DataFrame, gazetteer: DataFrame, zip_estimates: DataFrame) -> DataFrame:
    """Noise complaints per borough and calendar month over the borough's population."""
    noise = noise_by_borough_zip(requests, gazetteer)
    month = F.month(parse_datetime("created_date"))
    counts = (noise.select("borough", month.alias("month")).where(F.col("month").isNotNull())
              .groupBy("borough", "month").agg(F.count(F.lit(1)).alias("complaints")))
    pop = borough_population(requests, gazetteer, zip_estimates)
    return counts.join(pop, "borough", "inner").select(
        "borough", F.col("month").cast("int"), month_label("month").alias("month_label"), "complaints",
        "population", F.try_divide(F.col("complaints"), F.nullif("population", F.lit(0.0))).alias("proportion"),
    )


def monthly_heat_by_borough(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Heat complaints per title-cased borough and calendar month, years pooled."""
    heat = with_inferred_borough(heat_complaints_any_case(requests).select("city", "created_date"), gazetteer)
    month = F.month(parse_datetime("created_date"))
    return (
        heat.where(F.col("borough") != UNRESOLVED)
        .select(title_case("borough").alias("borough"), month.alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("borough", "month").agg(F.count(F.lit(1)).alias("complaints"))
        .select("borough", F.col("month").cast("int"), month_label("month").alias("month_label"), "complaints")
    )
