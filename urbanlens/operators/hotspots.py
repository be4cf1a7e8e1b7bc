"""Hotspots: connected areas of a density map that hold given shares of the whole density."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanlens.operators.density import CITY_GRID, Grid

PERCENTS = (25, 50, 75, 90)
BANDS = 10
TOLERANCE = 1e-9  # of a level, below which a node still reaches it


def level_bands(density: DataFrame, bands: int = BANDS) -> DataFrame:
    """Add ``band`` to every node: 1 to ``bands``, of equal width from zero to the greatest density."""
    top = density.agg(F.max("density").alias("top"))
    part = F.floor(F.col("density") / F.col("top") * bands)
    return density.join(F.broadcast(top)).withColumn("band", F.least(part + 1, F.lit(bands)).cast("int")).drop("top")


def _connected(reached: np.ndarray) -> np.ndarray:
    """The smallest node number of each node's area, where neighbours share a side; -1 outside all areas."""
    none = reached.size
    area = np.where(reached, np.arange(none).reshape(reached.shape), none)
    while True:
        wide = np.pad(area, 1, constant_values=none)
        least = np.minimum.reduce([area, wide[2:, 1:-1], wide[:-2, 1:-1], wide[1:-1, 2:], wide[1:-1, :-2]])
        least = np.where(reached, least, none)
        if (least == area).all():
            return np.where(reached, area, -1)
        area = least


def _areas(nodes: pd.DataFrame, grid: Grid) -> pd.DataFrame:
    """The hotspots of one percentage, from all nodes of the grid."""
    percent = int(nodes["percent"].iloc[0])
    nodes = nodes.sort_values(["i", "j"])
    density, points = (nodes[c].to_numpy().reshape(grid.nx, grid.ny) for c in ("density", "points"))
    falling = np.sort(density, axis=None)[::-1]
    held = np.cumsum(falling)
    level = falling[np.searchsorted(held, held[-1] * percent / 100)]
    area = _connected(density >= level * (1 - TOLERANCE))
    found = pd.DataFrame({"region": area.ravel(), "density": density.ravel(), "points": points.ravel()})
    regions = found[found["region"] >= 0].groupby("region").agg(
        nodes=("density", "size"), peak_density=("density", "max"), complaints=("points", "sum")
    ).reset_index()
    return regions.assign(percent=percent, share=regions["complaints"] / points.sum())[
        ["percent", "region", "nodes", "peak_density", "complaints", "share"]
    ]


def hotspots(density: DataFrame, points: DataFrame, percents: Sequence[int] = PERCENTS, grid: Grid = CITY_GRID) -> DataFrame:
    """One row per percentage and connected area of nodes that are dense enough to hold it together.

    ``density`` (i, j, density) has all nodes of ``grid`` or none, ``points`` (x, y) lie within it and
    count for their nearest node. Each area is named by its smallest node number, ``ny i + j``. Spark
    counts the points; a task then sees one row per node, whatever their number.
    """
    steps = [(grid.x1 - grid.x0) / (grid.nx - 1), (grid.y1 - grid.y0) / (grid.ny - 1)]
    nearest = [F.round((F.col(a) - F.lit(start)) / F.lit(step)).cast("int").alias(name)
               for a, start, step, name in zip("xy", (grid.x0, grid.y0), steps, "ij")]
    held = points.select(*nearest).groupBy("i", "j").agg(F.count(F.lit(1)).alias("points"))
    nodes = density.select("i", "j", "density").join(held, ["i", "j"], "left").fillna(0, ["points"])
    asked = nodes.withColumn("percent", F.explode(F.array(*[F.lit(p) for p in percents])))
    return asked.groupBy("percent").applyInPandas(
        lambda own: _areas(own, grid),
        "percent int, region int, nodes int, peak_density double, complaints long, share double",
    )
