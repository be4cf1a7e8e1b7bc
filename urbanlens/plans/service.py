"""Jobs on how requests are served: resolution times, open backlog and heat outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import parse_datetime
from urbanlens.functions.text import clean_address
from urbanlens.operators import linkage
from urbanlens.operators import service as S
from urbanlens.operators import versions as V
from urbanlens.plans import inputs


def complaint_resolution_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from created to closed per complaint type and borough."""
    requests = inputs.requests(spark, root).select("complaint_type", "city", "created_date", "closed_date")
    return S.resolution_times(linkage.with_inferred_borough(requests, inputs.gazetteer(spark, root)))


def open_requests_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Each agency's backlog day by day, every request counting once in its newest version."""
    return S.open_by_day(V.upsert(inputs.requests_2009(spark, root), inputs.requests(spark, root)))


def heat_outages(spark: SparkSession, root: str) -> DataFrame:
    """Heat complaints grouped into outages per building, so that many calls about one failure count once."""
    heat = linkage.heat_complaints(inputs.requests(spark, root)).select("city", "incident_address", "created_date")
    complaints = linkage.with_inferred_borough(heat, inputs.gazetteer(spark, root)).select(
        "borough", clean_address("incident_address").alias("address"), F.to_date(parse_datetime("created_date")).alias("day"))
    return S.heat_outages(complaints, linkage.newest_building_per_address(inputs.lots(spark, root)))
