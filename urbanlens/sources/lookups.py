"""Small lookup tables built from their raw forms: the neighborhood gazetteer and the ZIP set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import strip_space

# When a neighborhood name is listed under several boroughs, the first of these wins.
BOROUGH_PRIORITY = ["QUEENS", "BROOKLYN", "MANHATTAN", "STATEN ISLAND", "BRONX"]

# Extra names that stand for a borough: the hotline writes Manhattan as its postal city.
BOROUGH_ALIASES = {"NEW YORK": "MANHATTAN"}


def neighborhood_gazetteer(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per upper-case neighborhood name with its borough: ``(name, borough)``.

    Each raw line is ``Borough, name, name, ...`` padded with empty fields. Names and boroughs are
    trimmed and upper-cased; empty fields are skipped. Every borough's own name and the aliases in
    ``BOROUGH_ALIASES`` map to that borough. A name under several boroughs goes to the first in
    ``BOROUGH_PRIORITY`` (boroughs outside that list come after, by name).
    """
    fields = lines.select(F.split(F.col(line_col), ",").alias("f"))
    listed = fields.select(
        F.upper(strip_space(F.col("f")[0])).alias("borough"),
        F.explode(F.slice("f", 2, F.greatest(F.size("f") - 1, F.lit(1)))).alias("name"),
    ).where(F.size(F.col("f")) > 1)
    names = listed.select(F.upper(strip_space("name")).alias("name"), "borough").where(F.col("name") != "")
    # A line may hold a borough alone.
    own = fields.select(F.upper(strip_space(F.col("f")[0])).alias("borough"))
    boroughs = own.select(F.col("borough").alias("name"), "borough").distinct()
    alias_rows = lines.sparkSession.createDataFrame(list(BOROUGH_ALIASES.items()), "name string, borough string")
    entries = names.unionByName(boroughs).unionByName(alias_rows).where(F.col("borough") != "")
    rank = F.array_position(F.array(*[F.lit(b) for b in BOROUGH_PRIORITY]), F.col("borough"))
    rank = F.when(rank == 0, F.lit(len(BOROUGH_PRIORITY) + 1)).otherwise(rank)
    return (
        entries.groupBy("name")
        .agg(F.min(F.struct(rank.alias("r"), F.col("borough").alias("b"))).alias("w"))
        .select("name", F.col("w.b").alias("borough"))
    )


def postal_code_set(postal_codes: DataFrame, zip_col: str = "zip") -> DataFrame:
    """Distinct postal codes as integers: ``(zip int)``. ``'00501'`` becomes 501.

    The code is trimmed of white space; values that are not all ASCII digits are ignored.
    """
    z = strip_space(F.col(zip_col))
    return (
        postal_codes.select(F.when(z.rlike(r"^[0-9]+\z"), z.try_cast("int")).alias("zip"))
        .where(F.col("zip").isNotNull())
        .distinct()
    )
