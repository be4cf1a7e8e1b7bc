"""Census flattening, label outlines, cohorts and column-name normalization."""

import json

import pytest

from urbanlens.operators import census as K
from urbanlens.sources.census import parse_bodies


def _body(columns, data):
    return json.dumps({"tables": {"T1": {"title": "t", "universe": "u", "denominator_column_id": "T1001",
                                         "columns": columns}}, "data": data})


def test_labels_follow_the_outline(spark):
    cols = {"T1001": {"name": "Total:", "indent": 0}, "T1002": {"name": "Male:", "indent": 1},
            "T1003": {"name": "Under 5 years", "indent": 2}, "T1004": {"name": "Female:", "indent": 1},
            "T1005": {"name": "Deep", "indent": 3}, "T1006": {"name": "Back to two", "indent": 2}}
    df = spark.createDataFrame([(_body(cols, {}),)], "body string")
    got = {r["column_id"]: r["label"] for r in K.labels(parse_bodies(df)).collect()}
    assert got == {"T1001": "Total", "T1002": "Total Male", "T1003": "Total Male Under 5 years",
                   "T1004": "Total Female", "T1005": "Total Female Deep", "T1006": "Total Female Back to two"}


def test_flatten_collapses_repeated_responses(spark):
    data = {"86000US10001": {"T1": {"estimate": {"T1001": 5.0, "T1002": None}, "error": {"T1001": 1.0}}},
            "16000US3699990": {"T1": {"estimate": {"T1001": 50.0}, "error": {}}}}
    body = _body({}, data)
    df = spark.createDataFrame([(body,), (body,)], "body string")
    flat = {(r["code"], r["column_id"]): (r["estimate"], r["error"]) for r in K.flatten(parse_bodies(df)).collect()}
    assert flat == {("10001", "T1001"): (5.0, 1.0), ("10001", "T1002"): (None, None), ("3699990", "T1001"): (50.0, None)}
    zips = K.by_zip(K.flatten(parse_bodies(df))).collect()
    assert {(r["zip"], r["column_id"]) for r in zips} == {("10001", "T1001"), ("10001", "T1002")}


def test_cohorts_by_column_id(spark):
    rows = [("10001", f"B01001{i:03d}", float(i)) for i in range(1, 50)] + [("10045", "B01001001", 0.0)]
    est = spark.createDataFrame(rows, "zip string, column_id string, estimate double")
    got = {r["zip"]: r for r in K.age_cohorts(est).collect()}
    m = sum(range(7, 12)) + sum(range(31, 36))
    g = sum(range(12, 17)) + sum(range(36, 41))
    b = sum(range(17, 26)) + sum(range(41, 50))
    assert (got["10001"]["millennial"], got["10001"]["gen_x"], got["10001"]["baby_boomers"]) == (m, g, b)
    assert got["10001"]["percent_millennial"] == pytest.approx(m / (m + g + b))
    assert got["10045"]["percent_millennial"] is None and got["10045"]["total"] == 0.0


def test_snake_case_and_collisions():
    assert K.snake_case("Total Male Under 5 years") == "total_male_under_5_years"
    assert K.snake_case("5 to 9 years") == "_5_to_9_years"
    assert K.snake_case("  Median (USD)  ") == "median_usd"
    with pytest.raises(ValueError):
        K.normalize_names(["Total Male", "total-male"])
