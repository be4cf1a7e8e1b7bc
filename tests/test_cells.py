"""Row ids, column selection, melting and whole-table profile properties."""

import gzip
import logging
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from urbanlens.operators import cells as C
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources.tables import TableLayout, read_extract


def test_row_index_is_dense_and_in_stored_order(spark, sf001):
    path = TableLayout(sf001).requests
    got = C.with_row_index(read_extract(spark, path)).select("id", "unique_key", "created_date").toPandas()
    expected = duckdb.sql(
        f"SELECT file_row_number AS id, unique_key, created_date FROM read_parquet('{path}', file_row_number=true)"
    ).df()
    assert sorted(got.id) == list(range(len(expected)))
    merged = got.merge(expected, on="id", suffixes=("", "_e"))
    assert (merged.unique_key == merged.unique_key_e).all()


def test_row_index_over_many_files_ignores_task_split(spark, sf0001, tmp_path):
    src = spark.read.parquet(TableLayout(sf0001).requests)
    folder = str(tmp_path / "parts")
    src.repartition(5).write.parquet(folder)
    files = sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))
    ordered = duckdb.sql("SELECT unique_key, created_date, filename, file_row_number FROM read_parquet("
                         f"{[os.path.join(folder, f) for f in files]}, filename=true, file_row_number=true)"
                         " ORDER BY filename, file_row_number").df()
    for max_bytes in ["1000000000", "4096"]:
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        ids = C.with_row_index(spark.read.parquet(folder)).select("id", "unique_key", "created_date").toPandas()
        ids = ids.sort_values("id").reset_index(drop=True)
        assert list(ids.id) == list(range(len(ordered)))
        assert list(ids.unique_key) == list(ordered.unique_key)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_row_index_for_csv(spark, tmp_path):
    path = str(tmp_path / "r.csv")
    with open(path, "w") as f:
        f.write("a,b\n" + "".join(f'{i},"x\n{i}"\n' for i in range(50)))
    df = C.with_row_index(spark.read.options(header="true", multiLine="true").csv(path))
    got = sorted((r["id"], r["a"]) for r in df.collect())
    assert got == [(i, str(i)) for i in range(50)]


def test_select_requested_columns(spark, sf0001, caplog):
    df = read_extract(spark, TableLayout(sf0001).requests)
    with caplog.at_level(logging.WARNING):
        out = C.select_requested(df, ["created_date", "Borough", "borough", "no_such_column", "unique_key", "latitude"])
    assert out.columns == ["unique_key", "created_date", "borough", "latitude"]
    assert "Borough" in caplog.text and "no_such_column" in caplog.text
    assert C.select_requested(df, ":all").columns == REQUEST_COLUMNS


def test_melt_keeps_null_cells(spark):
    df = spark.createDataFrame([(0, "a", None), (1, None, None)], "id bigint, x string, y string")
    cells = C.melt(df)
    assert cells.count() == 4
    assert cells.where(F.col("value").isNull()).count() == 3


def test_rows_of_one_row_group_are_spread_although_it_has_many_splits(spark, sf0001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        scan = read_extract(spark, TableLayout(sf0001).requests)
        assert scan.rdd.getNumPartitions() >= 4
        assert C.spread(scan, 4).select(F.spark_partition_id()).distinct().count() == 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
