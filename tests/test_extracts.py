"""Extracts keep the columns that their files have, whatever the headers look like."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from urbanlens.operators.joins import salted_join
from urbanlens.operators.studies import correlation_matrix
from urbanlens.plans import ingest
from urbanlens.schema import REQUEST_COLUMNS
from urbanlens.sources.lookups import neighborhood_gazetteer
from urbanlens.sources.tables import import_export, read_extract, read_register

EXPORTED = ["Unique Key", "Complaint Type", "Vehicle Type (other)"]
NAMES = ["unique_key", "complaint_type", "vehicle_type_other"]


@pytest.fixture(params=["parquet", "csv"])
def extract(request, spark, tmp_path):
    path = str(tmp_path / f"export.{request.param}")
    rows = spark.createDataFrame([("1", "HEATING", "van"), ("2", None, None)], EXPORTED)
    rows.write.format(request.param).option("header", "true").save(path)
    return path


def test_exported_headers_and_extra_columns_stay(spark, extract, tmp_path):
    read = read_extract(spark, extract)
    assert read.columns == NAMES
    assert sorted(map(tuple, read.collect())) == [("1", "HEATING", "van"), ("2", None, None)]
    both = ingest.append_job(spark, extract, extract, str(tmp_path / "both"))
    assert both.columns == NAMES and both.count() == 4
    assert ingest.compact_job(spark, extract, str(tmp_path / "few"), 1).columns == NAMES


def test_a_missing_column_is_named(spark, extract, tmp_path):
    with pytest.raises(AnalysisException, match="created_date|incident|latitude|borough"):
        ingest.reduce_job(spark, extract, str(tmp_path / "reduced"))


def test_a_line_with_a_borough_alone_maps_it_to_itself(spark):
    lines = spark.createDataFrame([("Bronx",), (" Queens , Astoria,,",)], "line string")
    found = {tuple(r) for r in neighborhood_gazetteer(lines).collect()}
    assert found == {("BRONX", "BRONX"), ("QUEENS", "QUEENS"), ("ASTORIA", "QUEENS"), ("NEW YORK", "MANHATTAN")}


def test_correlations_match_numpy(spark):
    x = np.random.default_rng(3).normal(size=(200, 3))
    x[:, 2] = 0.1 * x[:, 0]
    table = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    found = {(r.column_a, r.column_b): r.correlation for r in correlation_matrix(table, "abc").collect()}
    expected = np.corrcoef(x.T)
    assert all(abs(found[a, b] - expected[i, j]) < 1e-9 for i, a in enumerate("abc") for j, b in enumerate("abc"))
    assert all(found[a, a] == 1.0 for a in "abc") and max(found.values()) <= 1.0


def test_rows_without_a_key_stay_once_in_a_salted_left_join(spark):
    big = spark.createDataFrame([(None, n) for n in range(50)] + [("k", n) for n in range(50)], "key string, n int")
    small = spark.createDataFrame([("k", "x"), ("z", "y")], "key string, v string")
    joined = salted_join(big, small, ["key"], "left", hot_share=0.1, buckets=4)
    assert sorted(map(str, joined.collect())) == sorted(map(str, big.join(small, ["key"], "left").collect()))


def test_an_export_is_matched_by_header(spark, tmp_path):
    headers = [c.replace("_", " ").title() for c in reversed(REQUEST_COLUMNS)]
    headers[headers.index("X Coordinate")] += " (State Plane)"
    rows = spark.createDataFrame([[*map(str, range(32)), "extra"], ["", *map(str, range(1, 32)), None]], [*headers, "Bridge Name"])
    rows.write.parquet(str(tmp_path / "export"))
    read = import_export(spark, str(tmp_path / "export"))
    assert read.columns == [*REQUEST_COLUMNS, "bridge_name"]
    assert {(r.unique_key, r.location, r.bridge_name) for r in read.collect()} == {("31", "0", "extra"), ("31", None, None)}
    rows.drop("Status", "City").write.parquet(str(tmp_path / "less"))
    with pytest.raises(ValueError, match="missing columns: city, status"):
        import_export(spark, str(tmp_path / "less"))


def test_a_register_may_lie_in_several_files(spark, sf0001, tmp_path):
    lots = read_register(spark, f"{sf0001}/buildings.parquet")
    for code in ("MN", "BX"):
        lots.where(lots.borough == code).write.parquet(str(tmp_path / code))
    both = read_register(spark, [str(tmp_path / "MN"), str(tmp_path / "BX")])
    assert both.count() == lots.where(lots.borough.isin("MN", "BX")).count() > 0
