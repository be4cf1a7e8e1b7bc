"""Histograms, samples, top values and cross-tabs on small tables built here."""

import pytest
from pyspark.sql import functions as F

from urbanlens.operators import explore as X


def test_histogram_bins_and_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 9, 10, 10]], "v double")
    got = {r["bin"]: (r["lower"], r["upper"], r["count"]) for r in X.histogram(df, "v", 5).collect()}
    assert got[0] == (0.0, 2.0, 2) and got[1] == (2.0, 4.0, 1) and got[2][2] == 0 and got[4] == (8.0, 10.0, 3)


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(1930.0,), (1930.0,)], "v double")
    got = X.histogram(df, "v", 3).orderBy("bin").collect()
    assert [(r["lower"], r["upper"], r["count"]) for r in got] == [(1930.0, 1930.0, 2), (1930.0, 1930.0, 0),
                                                                   (1930.0, 1930.0, 0)]
    assert X.histogram(df.where(F.lit(False)), "v", 3).count() == 0


def test_exact_sample_size_and_repeatability(spark):
    rows = [(str(i % 700), f"v{i % 3}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v string")
    a = X.exact_sample(df, 500, seed=7)
    b = X.exact_sample(df.repartition(13), 500, seed=7)
    assert a.count() == 500
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {tuple(r): r2 for r, r2 in zip(df.groupBy("k", "v").count().select("k", "v").collect(),
                                            df.groupBy("k", "v").count().select("count").collect())}
    drawn = a.groupBy("k", "v").count().collect()
    assert all(r["count"] <= counts[(r["k"], r["v"])][0] for r in drawn)
    assert X.exact_sample(df, 5000).count() == 3000


def test_top_values_and_null_share(spark):
    rows = [("A",)] * 3 + [("B",)] * 3 + [("C",)] + [(None,)] * 1
    df = spark.createDataFrame(rows, "a string")
    got = [(r["rank"], r["a"], r["count"], r["null_share"]) for r in X.top_values(df, "a", 2).collect()]
    assert got == [(1, "A", 3, 0.13), (2, "B", 3, 0.13)]


def test_crosstab_fills_zeros(spark):
    df = spark.createDataFrame([("QUEENS", "QUEENS"), ("None", "Unspecified"), ("QUEENS", None)], "a string, b string")
    got = {(r["a"], r["b"]): r["count"] for r in X.crosstab(df, "a", "b").collect()}
    assert got == {("QUEENS", "QUEENS"): 1, ("QUEENS", "Unspecified"): 0, ("None", "QUEENS"): 0,
                   ("None", "Unspecified"): 1}


def test_date_parts(spark):
    df = spark.createDataFrame([("12/31/2016 12:30:00 AM",), ("02/29/2016 11:59:59 PM",), ("02/29/2015 01:00:00 AM",)],
                               "created_date string")
    got = [tuple(r) for r in X.with_date_parts(df).select("year", "day_of_year", "day_of_month", "hour").collect()]
    assert got == [(2016, 366, 31, 0), (2016, 60, 29, 23), (None, None, None, None)]
