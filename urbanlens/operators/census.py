"""Census reshaping: long estimates, full column labels, ZIP-level tables and age cohorts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import strip_space
from urbanlens.functions.text import geoid_code

POPULATION = "B01001001"
MEDIAN_INCOME = "B19013001"


def _ids(table: str, first: int, last: int) -> list[str]:
    return [f"{table}{i:03d}" for i in range(first, last + 1)]


# Age bands of table B01001 (sex by age) summed into three cohorts; male bands, then female bands.
COHORTS = {
    "millennial": _ids("B01001", 7, 11) + _ids("B01001", 31, 35),
    "gen_x": _ids("B01001", 12, 16) + _ids("B01001", 36, 40),
    "baby_boomers": _ids("B01001", 17, 25) + _ids("B01001", 41, 49),
}


def flatten(parsed: DataFrame) -> DataFrame:
    """``(geo_id, code, table_id, column_id, estimate, error)``, one row per estimate key.

    Maps are exploded geography, then table, then column; a response saved twice contributes its
    rows once (its repeats carry equal values, so the maximum is that value).
    """
    geo = parsed.select(F.explode("parsed.data").alias("geo_id", "tables"))
    tab = geo.select("geo_id", F.explode("tables").alias("table_id", "v"))
    col = tab.select("geo_id", "table_id", F.explode("v.estimate").alias("column_id", "estimate"),
                     F.col("v.error").alias("_errors"))
    col = col.select("geo_id", "table_id", "column_id", "estimate",
                     F.try_element_at("_errors", F.col("column_id")).alias("error"))
    return col.groupBy("geo_id", "table_id", "column_id").agg(
        F.max("estimate").alias("estimate"), F.max("error").alias("error"),
    ).select("geo_id", geoid_code("geo_id").alias("code"), "table_id", "column_id", "estimate", "error")


def clean_label(c) -> F.Column:
    """A column name without trailing colons and surrounding white space."""
    return strip_space(F.regexp_replace(strip_space(c), r":+\z", ""))


def labels(parsed: DataFrame) -> DataFrame:
    """Full labels ``(table_id, column_id, name, indent, label)`` from each table's indented outline.

    Columns are ordered by id within their table; a column's parent is the nearest earlier column
    with a smaller indent. The path is found by walking the earlier columns backwards and keeping
    each one whose indent is below every indent kept so far. A table outline has at most a few
    hundred columns, which is what one window partition holds.
    """
    meta = (parsed.select(F.explode("parsed.tables").alias("table_id", "t"))
            .select("table_id", F.explode("t.columns").alias("column_id", "c"))
            .select("table_id", "column_id", F.col("c.name").alias("name"), F.col("c.indent").alias("indent")))
    meta = meta.groupBy("table_id", "column_id").agg(
        F.min(F.struct("indent", "name")).alias("m")).select("table_id", "column_id", "m.name", "m.indent")
    w = Window.partitionBy("table_id").orderBy("column_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.collect_list(F.struct(F.col("indent").alias("i"), clean_label("name").alias("n"))).over(w)
    start = F.struct(F.col("indent").alias("lowest"), F.array().cast("array<string>").alias("path"))
    walk = F.aggregate(
        F.reverse(earlier), start,
        lambda acc, x: F.when(x["i"] < acc["lowest"], F.struct(
            x["i"].alias("lowest"), F.concat(F.array(x["n"]), acc["path"]).alias("path"))).otherwise(acc),
    )
    return meta.select(
        "table_id", "column_id", "name", "indent",
        F.concat_ws(" ", F.concat(walk["path"], F.array(clean_label("name")))).alias("label"),
    )


def by_zip(flat: DataFrame) -> DataFrame:
    """ZIP-level estimates ``(zip, column_id, estimate)``: five-character codes only, summed."""
    return (flat.where(F.length("code") == 5)
            .groupBy(F.col("code").alias("zip"), "column_id").agg(F.sum("estimate").alias("estimate")))


def age_cohorts(zip_estimates: DataFrame) -> DataFrame:
    """Per ZIP with B01001 data: total population, three adult cohorts and the millennial share."""
    b01 = zip_estimates.where(F.col("column_id").startswith("B01001"))
    est = F.coalesce(F.col("estimate"), F.lit(0.0))
    sums = [F.sum(F.when(F.col("column_id").isin(*ids), est).otherwise(0.0)).alias(name)
            for name, ids in COHORTS.items()]
    total = F.max(F.when(F.col("column_id") == POPULATION, F.col("estimate"))).alias("total")
    per_zip = b01.groupBy("zip").agg(total, *sums)
    adults = F.col("millennial") + F.col("gen_x") + F.col("baby_boomers")
    return per_zip.select("zip", "total", "millennial", "gen_x", "baby_boomers",
                          F.try_divide(F.col("millennial"), F.nullif(adults, F.lit(0.0))).alias("percent_millennial"))


def zips_by_income(zip_estimates: DataFrame) -> DataFrame:
    """ZIPs ranked by median household income, lowest first, missing incomes last, then by code.

    The ranking window holds one row per ZIP code, a set bounded by the five-digit code space.
    """
    per_zip = zip_estimates.groupBy("zip").agg(
        F.max(F.when(F.col("column_id") == MEDIAN_INCOME, F.col("estimate"))).alias("income"))
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("income"), F.asc("zip")))
    return per_zip.select("zip", "income", rank.alias("rank"))


def zip_table(zip_estimates: DataFrame, label_table: DataFrame) -> DataFrame:
    """One row per ZIP with one column per full label, in table and column-id order.

    The label list is metadata (one entry per census column) and is read once to fix the pivot.
    """
    ordered = label_table.select("table_id", "column_id", "label").orderBy("table_id", "column_id").collect()
    ids = [r["column_id"] for r in ordered]
    names = [r["label"] for r in ordered]
    wide = zip_estimates.groupBy("zip").pivot("column_id", ids).agg(F.first("estimate"))
    return wide.toDF("zip", *names)


def snake_case(name: str) -> str:
    """Lower case, runs of other characters as one underscore, no edge underscores, no leading digit."""
    s = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")
    return f"_{s}" if s[:1].isdigit() else s


def normalize_names(names: list[str]) -> list[tuple[int, str, str]]:
    """``(position, original, normalized)`` for each name; two names normalizing alike raise."""
    out = [(i, n, snake_case(n)) for i, n in enumerate(names)]
    seen: dict[str, str] = {}
    for _, original, norm in out:
        if norm in seen:
            raise ValueError(f"columns {seen[norm]!r} and {original!r} both normalize to {norm!r}")
        seen[norm] = original
    return out
