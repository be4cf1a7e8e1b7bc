"""The nearest building for any number of points, exact at any distance.

Buildings lie in a tree of square cells, 16 to each cell of the level above. All points descend together,
one join per level: a point keeps only those cells that could hold a building at least as near as the
farthest one of some other cell. A point thus meets a few cells and buildings, wherever it lies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlens.operators.joins import broadcast_if_small
from urbanlens.session import stored

SIDE = 4  # cells along each side of the cell above


def _squared(x: Column, y: Column) -> Column:
    return x * x + y * y


def _cell_bounds() -> list[Column]:
    return [F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min("y0").alias("y0"), F.max("y1").alias("y1")]


def nearest_buildings(points: DataFrame, lots: DataFrame) -> DataFrame:
    """For every different place of ``points`` (x, y): ``bbl`` and ``year_built`` of the nearest lot, and ``distance_ft``.

    Of equally near lots the newest counts, then the smallest ``bbl``. Points and lots (x, y, bbl,
    year_built) without a place are left out; without lots there are no rows.
    """
    known = F.col("x").isNotNull() & F.col("y").isNotNull()
    places = lots.where(known).groupBy("x", "y").agg(F.min(F.struct((-F.col("year_built")).alias("newest"), "bbl")).alias("lot"))
    places = stored(places)
    n, x0, x1, y0, y1 = places.agg(F.count(F.lit(1)), F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    depth = max(1, math.ceil(math.log(max(n, 1), SIDE**2)))
    cells = SIDE**depth
    width = max(x1 - x0, y1 - y0) / cells or 1.0 if n else 1.0

    def cell(name: str, start: float) -> Column:
        return F.least(F.floor((F.col(name) - F.lit(start or 0.0)) / width), F.lit(cells - 1))

    placed = places.withColumns({"i": cell("x", x0), "j": cell("y", y0)})
    ends = [F.col("x").alias("x0"), F.col("x").alias("x1"), F.col("y").alias("y0"), F.col("y").alias("y1")]
    levels = [stored(placed.select("i", "j", *ends).groupBy("i", "j").agg(*_cell_bounds()))]
    for _ in range(depth - 1):
        above = levels[-1].groupBy(F.floor(F.col("i") / SIDE).alias("i"), F.floor(F.col("j") / SIDE).alias("j"))
        levels.append(above.agg(*_cell_bounds()))

    at_place = Window.partitionBy("x", "y")
    found = points.where(known).select("x", "y").distinct().withColumns({"up_i": F.lit(0).cast("long"), "up_j": F.lit(0).cast("long")})
    for level in reversed(levels):
        inner = level.withColumns({"up_i": F.floor(F.col("i") / SIDE), "up_j": F.floor(F.col("j") / SIDE)})
        near = [F.greatest(F.col(f"{a}0") - F.col(a), F.col(a) - F.col(f"{a}1"), F.lit(0.0)) for a in "xy"]
        far = [F.greatest(F.col(a) - F.col(f"{a}0"), F.col(f"{a}1") - F.col(a)) for a in "xy"]
        met = found.join(broadcast_if_small(inner), ["up_i", "up_j"]).select(
            "x", "y", "i", "j", _squared(*near).alias("near"), F.min(_squared(*far)).over(at_place).alias("reach"),
        )
        found = met.where("near <= reach").select("x", "y", F.col("i").alias("up_i"), F.col("j").alias("up_j"))
    inside = placed.select(F.col("i").alias("up_i"), F.col("j").alias("up_j"), F.col("x").alias("lot_x"), F.col("y").alias("lot_y"), "lot")
    apart = _squared(F.col("x") - F.col("lot_x"), F.col("y") - F.col("lot_y"))
    best = found.join(broadcast_if_small(inside), ["up_i", "up_j"]).groupBy("x", "y").agg(
        F.min(F.struct(apart.alias("squared"), "lot")).alias("best")
    )
    return best.select(
        "x", "y", F.col("best.lot.bbl").alias("bbl"), (-F.col("best.lot.newest")).alias("year_built"),
        F.sqrt("best.squared").alias("distance_ft"),
    )
