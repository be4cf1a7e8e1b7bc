"""Filling unspecified boroughs from coordinates, checked on held-out labelled requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct
from urbanlens.functions import rules as R
from urbanlens.operators import cells as C
from urbanlens.operators import location as L
from urbanlens.schema import BOROUGHS
from urbanlens.session import ensure_checkpoint_dir
from urbanlens.sources.tables import TableLayout, read_extract


def valid_coordinate(c: str) -> F.Column:
    """True for a ``float`` cell inside the state's latitude or longitude range."""
    return F.coalesce(ct.bind(ct.float_value(c), lambda x: x.between(*R.LATITUDE_RANGE)
                              | x.between(*R.LONGITUDE_RANGE)), F.lit(False))


def borough_from_location(spark: SparkSession, root: str) -> DataFrame:
    """Predict boroughs for held-out labelled rows (keys ending in 0) and for unspecified ones."""
    ensure_checkpoint_dir(spark)
    scan = read_extract(spark, TableLayout(root).requests)
    rows = C.spread(C.with_row_index(scan), scan=scan)
    # The located rows are a narrow table read several times; it is checkpointed once.
    located = rows.where(valid_coordinate("latitude") & valid_coordinate("longitude")).select(
        "id", "unique_key", "borough",
        ct.number_value("latitude").alias("lat"), ct.number_value("longitude").alias("lon")).checkpoint()
    labelled = located.where(F.col("borough").isin(*BOROUGHS))
    held = F.col("unique_key").endswith("0")
    train = labelled.where(~held).select("lat", "lon", F.col("borough").alias("label"))
    targets = (labelled.where(held).withColumn("held_out", F.lit(True))
               .unionByName(located.where(F.col("borough").isNull() | (F.col("borough") == "Unspecified"))
                            .withColumn("held_out", F.lit(False))))
    votes = L.fit_grid_vote(train)
    predicted = L.predict_grid_vote(targets, votes, L.majority(train))
    return targets.join(predicted, "id").select(
        "id", "unique_key", "held_out", F.col("prediction").alias("predicted_borough"))
