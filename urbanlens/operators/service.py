"""How requests are served: time to resolution, open backlog by day, and outages behind heat complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanlens.functions import rules as R
from urbanlens.functions.celltypes import parse_datetime
from urbanlens.operators.linkage import LINK_KEYS

# Quantiles of the resolution times, by column name.
RESOLUTION_QUANTILES = {"p25_hours": 0.25, "median_hours": 0.5, "p75_hours": 0.75, "p90_hours": 0.9}


def _seconds_between(start: Column, end: Column) -> Column:
    """Seconds between two local times, on a clock without daylight saving."""
    return (end - start).cast("interval second").cast("bigint")


def resolution_times(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from created to closed per complaint type and borough: number, mean and quantiles.

    Requests without a parsable closed date, or closed before they were created, are left out. A
    quantile's rank is off by at most ``rows / accuracy``; its sketches merge, so a frequent type is
    never gathered in one task.
    """
    timed = requests.select("complaint_type", "borough", parse_datetime("created_date").alias("created"),
                            parse_datetime("closed_date").alias("closed")).where("closed >= created")
    hours = timed.select("complaint_type", "borough",
                         (_seconds_between(F.col("created"), F.col("closed")) / 3600.0).alias("hours"))
    stats = hours.groupBy("complaint_type", "borough").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("hours").alias("mean_hours"),
        F.percentile_approx("hours", list(RESOLUTION_QUANTILES.values()), accuracy).alias("q"))
    return stats.select("complaint_type", "borough", "requests", "mean_hours",
                        *[F.col("q")[k].alias(name) for k, name in enumerate(RESOLUTION_QUANTILES)])


def open_by_day(requests: DataFrame) -> DataFrame:
    """Requests opened, closed and still open per agency and day with either event.

    ``requests`` holds every request once. Those created outside the study window, or whose closed
    date doesn't parse or precedes the created date, are left out. Events are counted per day before
    the running sum, which therefore sorts one row per agency and day.
    """
    created, closed = parse_datetime("created_date"), parse_datetime("closed_date")
    low, high = (F.lit(v).cast("timestamp_ntz") for v in R.DATE_WINDOW)
    kept = requests.select("agency", "closed_date", created.alias("created"), closed.alias("closed")).where(
        F.col("created").between(low, high) & (F.col("closed_date").isNull() | (F.col("closed") >= F.col("created"))))
    events = kept.select("agency", F.explode(F.array(
        F.struct(F.to_date("created").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.to_date("closed").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )).alias("e")).select("agency", "e.*").where("day is not null")
    days = events.groupBy("agency", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    until = Window.partitionBy("agency").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(until))


def heat_outages(complaints: DataFrame, newest_lots: DataFrame, gap_days: int = 3) -> DataFrame:
    """Outages per lot: runs of complaints at most ``gap_days`` days apart.

    ``complaints`` has address, borough and ``day``; ``newest_lots`` one lot per address and borough.
    Complaints are counted per address and day before they meet the lots, so a building that half
    the city complains about brings one row per day.
    """
    per_day = complaints.where("day is not null").groupBy(*LINK_KEYS, "day").agg(F.count(F.lit(1)).alias("n"))
    lots = per_day.join(newest_lots, LINK_KEYS).groupBy("bbl", "year_built", "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("bbl", "year_built").orderBy("day")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > gap_days, F.lit(True)).cast("int")
    numbered = lots.withColumn("_starts", starts).withColumn("_outage", F.sum("_starts").over(by_day))
    return numbered.groupBy("bbl", "year_built", "_outage").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("complaints")).drop("_outage")
