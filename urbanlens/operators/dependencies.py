"""Which columns determine others, and how many rows break the rule."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ordered pair of ``columns``: how nearly the first one's value fixes the second's.

    ``exceptions`` is the number of rows to remove until every determinant value has one dependent
    value, and ``strength`` the share of rows that may stay; it is NULL for a pair that never occurs
    together. Each unordered pair of columns is counted once, combined inside the tasks, and both
    directions follow from those counts.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in combinations(columns, 2)
    ])).alias("p")
    counts = (df.select(pairs).select("p.*").where("x is not null and y is not null")
              .groupBy("a", "b", "x", "y").agg(F.count(F.lit(1)).alias("n")))
    directed = counts.select(F.explode(F.array(
        F.struct(F.col("a").alias("determinant"), F.col("b").alias("dependent"), F.col("x").alias("value"), "n"),
        F.struct(F.col("b").alias("determinant"), F.col("a").alias("dependent"), F.col("y").alias("value"), "n"),
    )).alias("d")).select("d.*")
    per_value = directed.groupBy("determinant", "dependent", "value").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    found = per_value.groupBy("determinant", "dependent").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("determinant_values"), F.sum(F.col("n") - F.col("most")).alias("exceptions"))
    every = df.sparkSession.createDataFrame(list(permutations(columns, 2)), "determinant string, dependent string")
    counted = every.join(found, ["determinant", "dependent"], "left").fillna(0)
    return counted.withColumn("strength", 1 - F.try_divide("exceptions", "rows"))
