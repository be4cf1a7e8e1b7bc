"""Reports over a cell profile ``(id, column_name, value, base_type, semantic_type, is_valid)``.

Each report is a ``DataFrame -> DataFrame`` function, registered by name in ``REPORTS`` so that a
runner can compute a profile once and write every report from it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct


def base_type_frequency(profile: DataFrame) -> DataFrame:
    """Percent of each column's cells per base type: ``frequency_percentile`` in (0, 100]."""
    counts = profile.groupBy("column_name", "base_type").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("column_name")
    return counts.select(
        "column_name", "base_type", "count",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(per_col)).alias("frequency_percentile"),
    )


def base_type_breakdown(profile: DataFrame) -> DataFrame:
    """One row per column with the fraction of its cells in each base type."""
    n = F.count(F.lit(1))
    return profile.groupBy("column_name").agg(
        *[(F.count_if(F.col("base_type") == t) / n).alias(f"percent_{t}") for t in ct.BASE_TYPES]
    )


def validity_statistics(profile: DataFrame) -> DataFrame:
    """Valid, invalid and not-applicable cells per column and semantic type."""
    v = F.col("is_valid")
    return profile.groupBy("column_name", "semantic_type").agg(
        F.count_if(v == "valid").alias("count_valid_semantic"),
        F.count_if(v == "invalid").alias("count_invalid_semantic"),
        F.count_if(v == "n/a").alias("count_NA_semantic"),
    )


def most_common_value(profile: DataFrame) -> DataFrame:
    """Most frequent non-NULL value per column; ties go to the smallest value in binary order."""
    counts = (profile.where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    best = F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v")))
    return counts.groupBy("column_name").agg(best.alias("w")).select(
        "column_name", F.col("w.v").alias("value"), (-F.col("w.neg")).alias("count"))


def validity_totals(counts: DataFrame) -> DataFrame:
    """``validity_statistics`` from the counts of ``profile.verdict_counts``."""
    def cells(verdict: str) -> Column:
        return F.sum(F.when(F.col("is_valid") == verdict, F.col("cells")).otherwise(0))

    return counts.groupBy("column_name", "semantic_type").agg(
        cells("valid").alias("count_valid_semantic"), cells("invalid").alias("count_invalid_semantic"),
        cells("n/a").alias("count_NA_semantic"))


def quality_scorecard(counts: DataFrame) -> DataFrame:
    """Per column: cells, NULL share, dominant type, valid and invalid shares, distinct values.

    ``counts`` are those of ``profile.verdict_counts`` over ``cells.value_counts``, which hold each value once.
    """
    def share(part: Column) -> Column:
        return F.sum(part) / F.sum("cells")

    def judged(verdict: str) -> Column:
        return F.when(F.col("is_valid") == verdict, F.col("cells")).otherwise(0)

    return counts.groupBy("column_name").agg(
        F.sum("cells").alias("cells"), share(F.col("nulls")).alias("null_share"),
        F.first("dominant_base_type").alias("dominant_base_type"),
        share(judged("valid")).alias("valid_share"), share(judged("invalid")).alias("invalid_share"),
        F.sum("values").alias("distinct_values"))


Report = Callable[[DataFrame], DataFrame]

# Reports the runner knows, by the folder name each is written under.
REPORTS: dict[str, Report] = {
    "base_type_frequency": base_type_frequency,
    "base_type_breakdown": base_type_breakdown,
    "validity_statistics": validity_statistics,
    "most_common_value": most_common_value,
}


def unique_reports(names: Sequence[str]) -> list[str]:
    """Requested report names in first-seen order, each once; unknown names raise."""
    out = list(dict.fromkeys(names))
    missing = [n for n in out if n not in REPORTS]
    if missing:
        raise KeyError(f"unknown reports: {missing}")
    return out
