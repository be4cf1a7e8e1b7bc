"""Daily counts parted into trend, season and remainder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREND_DAYS = 365
UNUSUAL_DEVIATIONS = 3


def every_day(counts: DataFrame, group: str) -> DataFrame:
    """``counts`` (group, day, complaints) with a row for every day from the first to the last of all groups."""
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return counts.select(group).distinct().select(group, days.alias("day")).join(counts, [group, "day"], "left").fillna(0, ["complaints"])


def daily_trends(counts: DataFrame, group: str, trend_days: int = TREND_DAYS) -> DataFrame:
    """Part each group's daily counts into ``trend``, ``season`` and ``remainder``, and mark ``unusual`` days.

    The trend is the mean of the ``trend_days`` days around a day, NULL near both ends; the season is the
    mean distance from it in the same calendar month of all years. A day is unusual if what remains is
    over three standard deviations from zero. A window holds one group's days, not its complaints.
    """
    half = trend_days // 2
    around = Window.partitionBy(group).orderBy("day").rowsBetween(-half, half)
    whole = F.when(F.count(F.lit(1)).over(around) == 2 * half + 1, F.avg("complaints").over(around))
    in_month = Window.partitionBy(group, F.month("day"))
    parted = every_day(counts, group).withColumn("trend", whole)
    parted = parted.withColumn("season", F.avg(F.col("complaints") - F.col("trend")).over(in_month))
    parted = parted.withColumn("remainder", F.col("complaints") - F.col("trend") - F.col("season"))
    spread = F.stddev_samp("remainder").over(Window.partitionBy(group))
    return parted.select(
        group, "day", F.col("complaints").cast("long").alias("complaints"), "trend", "season", "remainder",
        (F.abs("remainder") > UNUSUAL_DEVIATIONS * spread).alias("unusual"),
    )
