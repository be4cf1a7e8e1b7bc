"""Streaming jobs run over the stored request files until every file is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanlens.plans import inputs
from urbanlens.session import fresh_path
from urbanlens.sources.tables import TableLayout
from urbanlens.streaming import jobs as S


def _source(root: str) -> str:
    """The request files as a stream source: a glob matching the stored file or folder."""
    return TableLayout(root).requests + "*"


def stream_ingest_requests(spark: SparkSession, root: str) -> DataFrame:
    paths = S.StreamPaths(fresh_path(spark, "stream_ingest"))
    S.start_ingest(spark, _source(root), paths).awaitTermination()
    return S.request_table(spark, paths)


def stream_daily_type_counts(spark: SparkSession, root: str) -> DataFrame:
    paths = S.StreamPaths(fresh_path(spark, "stream_daily_counts"))
    S.start_daily_type_counts(spark, _source(root), paths).awaitTermination()
    return S.daily_type_counts(spark, paths)


def stream_base_type_counts(spark: SparkSession, root: str) -> DataFrame:
    paths = S.StreamPaths(fresh_path(spark, "stream_base_types"))
    S.start_base_type_counts(spark, _source(root), paths).awaitTermination()
    return S.base_type_counts(spark, paths)


def stream_heating_by_building_age(spark: SparkSession, root: str) -> DataFrame:
    static = fresh_path(spark, "stream_heating_register")
    S.prepare_static_tables(inputs.lots(spark, root), inputs.gazetteer(spark, root), static)
    paths = S.StreamPaths(fresh_path(spark, "stream_heating"))
    S.start_heating_by_building_age(spark, _source(root), static, paths).awaitTermination()
    return S.heating_by_building_age(spark, static, paths)
