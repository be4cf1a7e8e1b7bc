"""The formats in which columns write their values, with rare ones as suspects."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlens.operators.cells import value_counts
from urbanlens.session import stored

USUAL_FORMATS = 10
USUAL_PERCENT = 95
SUSPECT_PERCENT = 1
ANY = "*"


def full_format(value: Column) -> Column:
    """Digits as 9, upper-case letters as A and lower-case ones as a; all else stays."""
    signs = ((digits, "9"), (ascii_uppercase, "A"), (ascii_lowercase, "a"))
    return F.translate(value, "".join(s for s, _ in signs), "".join(sign * len(s) for s, sign in signs))


def short_format(full: Column) -> Column:
    """One sign for each run of equal kind: ``99999-9999`` becomes ``9-9``."""
    return F.regexp_replace(full, "(9)9+|(A)A+|(a)a+", "$1$2$3")


def value_formats(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column and format: ``cells``, their ``share``, an ``example`` and whether it is ``suspect``.

    A column uses full formats if ten of them cover 95% of its cells, else short ones if ten of those do,
    else one for every value. Equal values are counted first, so that formats are worked out once for each and no
    task sorts all the cells that it reads. NULL cells are left out.
    """
    values = stored(value_counts(table, columns).where(F.col("value").isNotNull()))
    full = full_format(F.col("value"))
    counts = stored(
        values.select("column_name", "cells", F.xxhash64(full).alias("full"), F.xxhash64(short_format(full)).alias("short"))
        .groupBy("column_name", "full", "short").agg(F.sum("cells").alias("n"))
    )
    kinds = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    for kind in ("full", "short"):
        sized = counts.groupBy("column_name", kind).agg(F.sum("n").alias("n"))
        place = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("n")))
        usual = sized.withColumn("place", place).where(F.col("place") <= USUAL_FORMATS)
        kinds = kinds.join(usual.groupBy("column_name").agg(F.sum("n").alias(kind)), "column_name")
    used = kinds.select("column_name", "total", *[(100 * F.col(k) >= USUAL_PERCENT * F.col("total")).alias(k) for k in ("full", "short")])
    chosen = F.when(F.col("full"), full).when(F.col("short"), short_format(full)).otherwise(ANY)
    named = values.join(F.broadcast(used), "column_name").withColumn("format", chosen)  # one row per column
    return named.groupBy("column_name", "format", "total").agg(
        F.sum("cells").alias("cells"), F.min("value").alias("example")
    ).select(
        "column_name", "format", "cells", (F.col("cells") / F.col("total")).alias("share"), "example",
        (100 * F.col("cells") < SUSPECT_PERCENT * F.col("total")).alias("suspect"),
    )
