"""Column summaries per file that merge into the profile of all files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import BASE_TYPES
from urbanlens.operators.cells import melt, spread
from urbanlens.operators.profile import with_base_type

SKETCH_BITS = 14  # a standard error of 0.8%
SUMMARY_SCHEMA = (
    "file string, column_name string, cells long, nulls long, ints long, floats long, datetimes long, strings long, "
    "min_length int, max_length int, sketch binary"
)


def summarize_files(scan: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per file and column of ``scan``, which must come straight from ``spark.read``.

    ``sketch`` estimates the number of different values of several files together.
    """
    rows = spread(scan.select(F.col("_metadata.file_path").alias("file"), *columns), scan=scan)
    value, length = F.col("value"), F.length("value")
    typed = [F.count_if(value.isNotNull() & (F.col("base_type") == t)).alias(f"{t}s") for t in BASE_TYPES]
    return with_base_type(melt(rows, ("file",), columns)).groupBy("file", "column_name").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(value.isNull()).alias("nulls"), *typed,
        F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One row per column over all files: summed counts, extreme lengths and ``distinct_estimate``."""
    counts = ["cells", "nulls", *(f"{t}s" for t in BASE_TYPES)]
    return summaries.groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in counts], F.min("min_length").alias("min_length"), F.max("max_length").alias("max_length"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate"),
    )
