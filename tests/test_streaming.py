"""Streaming jobs give the batch answer, including after a stop and a restart."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct
from urbanlens.operators import linkage, studies
from urbanlens.operators import versions as V
from urbanlens.plans import inputs
from urbanlens.sources import csv as csv_io
from urbanlens.sources.tables import TableLayout
from urbanlens.streaming import jobs as S


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def chunks(spark, sf0001, tmp_path):
    """The smallest extract cut into four files written one after another."""
    src = spark.read.parquet(TableLayout(sf0001).requests)
    parts = src.randomSplit([1.0, 1.0, 1.0, 1.0], seed=11)
    staged = str(tmp_path / "staged")
    for k, part in enumerate(parts):
        part.write.parquet(f"{staged}/{k}")
    return src, staged, str(tmp_path / "incoming")


def _deliver(spark, staged, incoming, k):
    spark.read.parquet(f"{staged}/{k}").coalesce(1).write.mode("append").parquet(incoming)


def test_ingest_resumes_without_loss_or_repeats(spark, chunks, tmp_path):
    src, staged, incoming = chunks
    paths = S.StreamPaths(str(tmp_path / "ingest"))
    _deliver(spark, staged, incoming, 0)
    _deliver(spark, staged, incoming, 1)
    S.start_ingest(spark, incoming, paths).awaitTermination()
    partial = S.compact_request_table(spark, paths).count()
    _deliver(spark, staged, incoming, 2)
    _deliver(spark, staged, incoming, 3)
    S.start_ingest(spark, incoming, paths).awaitTermination()
    good = src.where(F.size(V.stream_reasons(src)) == 0)
    assert partial <= S.request_table(spark, paths).count()
    assert _same(S.request_table(spark, paths), V.newest_versions(good))
    quarantined = spark.read.parquet(paths.quarantine).count()
    assert quarantined == src.count() - good.count()
    assert _same(S.compact_request_table(spark, paths), V.newest_versions(good))


def test_a_file_without_all_columns_is_refused(spark, chunks, tmp_path):
    src, _, incoming = chunks
    paths = S.StreamPaths(str(tmp_path / "refused"))
    src.limit(5).withColumnRenamed("status", "state").write.parquet(incoming)
    with pytest.raises(StreamingQueryException, match="missing columns: status"):
        S.start_ingest(spark, incoming, paths).awaitTermination()
    assert S.request_table(spark, paths).count() == 0


def test_daily_counts_and_base_types_resume(spark, chunks, tmp_path):
    src, staged, incoming = chunks
    daily, types = S.StreamPaths(str(tmp_path / "daily")), S.StreamPaths(str(tmp_path / "types"))
    for k in range(4):
        _deliver(spark, staged, incoming, k)
        S.start_daily_type_counts(spark, incoming, daily).awaitTermination()
        S.start_base_type_counts(spark, incoming, types).awaitTermination()
    day = F.to_date(ct.parse_datetime("created_date"))
    batch = (src.select(day.alias("day"), "complaint_type").where(F.col("day").isNotNull())
             .groupBy("day", "complaint_type").agg(F.count(F.lit(1)).alias("complaints")))
    assert _same(S.daily_type_counts(spark, daily), batch)
    from urbanlens.operators.cells import melt
    cells = melt(src, id_cols=(), columns=src.columns)
    base = cells.select("column_name", ct.base_type("value").alias("base_type")).groupBy("column_name", "base_type").agg(
        F.count(F.lit(1)).alias("cells"))
    assert _same(S.base_type_counts(spark, types), base)


def test_heating_by_age_stream(spark, sf0001, chunks, tmp_path):
    src, staged, incoming = chunks
    static = str(tmp_path / "static")
    lots = inputs.lots(spark, sf0001)
    gaz = inputs.gazetteer(spark, sf0001)
    S.prepare_static_tables(lots, gaz, static)
    paths = S.StreamPaths(str(tmp_path / "heat"))
    for k in range(4):
        _deliver(spark, staged, incoming, k)
        S.start_heating_by_building_age(spark, incoming, static, paths).awaitTermination()
    batch = studies.complaints_by_building_age(linkage.clean_heat_complaints(src, gaz), lots)
    assert _same(S.heating_by_building_age(spark, static, paths), batch)


def test_csv_files_are_read_by_header(spark, sf0001, chunks, tmp_path):
    src, _, _ = chunks
    few = src.limit(40).withColumn("landmark", F.lit(""))
    right, moved = str(tmp_path / "right"), str(tmp_path / "moved")
    csv_io.write_csv(few.coalesce(1), right)
    csv_io.write_csv(few.select("complaint_type", *[c for c in few.columns if c != "complaint_type"]).coalesce(1), moved)
    paths = S.StreamPaths(str(tmp_path / "good"))
    S.start_ingest(spark, right, paths, fmt="csv").awaitTermination()
    assert _same(S.request_table(spark, paths), V.newest_versions(few.where(F.size(V.stream_reasons(few)) == 0)))
    static = str(tmp_path / "static")
    S.prepare_static_tables(inputs.lots(spark, sf0001), inputs.gazetteer(spark, sf0001), static)
    heating = partial(S.start_heating_by_building_age, static_folder=static)
    for n, start in enumerate((S.start_ingest, S.start_daily_type_counts, S.start_base_type_counts, heating)):
        with pytest.raises(StreamingQueryException):
            start(spark, moved, paths=S.StreamPaths(str(tmp_path / f"bad{n}")), fmt="csv").awaitTermination()
