"""Borough from coordinates: a majority vote of labelled requests in grid cells of several sizes.

Training counts labelled requests per (cell size, cell, borough) in one aggregate; a cell votes for
its most frequent borough (ties to the first name in binary order). A request takes the vote of the
finest cell around it that holds training data, and the overall majority when none does. Each
request is expanded once per cell size, so training and prediction are one aggregate and one join
each, whatever the number of sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell sizes in degrees, finest first.
CELL_SIZES = (0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.5)


def _cells(sizes: Sequence[float]) -> F.Column:
    """One struct per cell size: its rank (0 finest) and the cell holding ``(lat, lon)``."""
    return F.explode(F.array(*[
        F.struct(F.lit(k).alias("level"),
                 F.floor(F.col("lat") / F.lit(s)).cast("bigint").alias("cy"),
                 F.floor(F.col("lon") / F.lit(s)).cast("bigint").alias("cx"))
        for k, s in enumerate(sizes)
    ])).alias("_cell")


def fit_grid_vote(train: DataFrame, sizes: Sequence[float] = CELL_SIZES) -> DataFrame:
    """``(level, cy, cx, vote)`` from ``(lat, lon, label)`` rows."""
    keyed = train.select(_cells(sizes), "label").select("_cell.*", "label")
    counts = keyed.groupBy("level", "cy", "cx", "label").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").alias("l")))
    return counts.groupBy("level", "cy", "cx").agg(best.alias("w")).select("level", "cy", "cx", F.col("w.l").alias("vote"))


def majority(train: DataFrame) -> str | None:
    """The most frequent label (ties to the first in binary order); the vote of last resort."""
    row = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("label")).limit(1).collect())
    return row[0]["label"] if row else None


def predict_grid_vote(rows: DataFrame, votes: DataFrame, fallback: str | None, key: str = "id",
                      sizes: Sequence[float] = CELL_SIZES) -> DataFrame:
    """``(key, prediction)`` for rows with ``lat`` and ``lon``: the finest voting cell's borough."""
    keyed = rows.select(key, _cells(sizes)).select(key, "_cell.*")
    hits = keyed.join(votes, ["level", "cy", "cx"], "inner")
    finest = hits.groupBy(key).agg(F.min(F.struct("level", "vote")).alias("w"))
    return (rows.select(key).join(finest, key, "left")
            .select(key, F.coalesce(F.col("w.vote"), F.lit(fallback)).alias("prediction")))
