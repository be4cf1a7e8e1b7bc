"""Approximate summaries keep their stated error bounds on tables built here."""

import numpy as np
from pyspark.sql import functions as F

from urbanlens.operators import approx as A


def test_distinct_within_five_percent(spark):
    rows = [(str(i), str(i % 37), "" if i % 2 else None) for i in range(40_000)]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = {r["column_name"]: r["distinct_estimate"] for r in A.approx_distinct(df, ["a", "b", "c"]).collect()}
    assert abs(got["a"] - 40_000) <= 0.05 * 40_000
    assert abs(got["b"] - 37) <= 0.05 * 37
    assert got["c"] == 1


def test_top_values_bounds(spark):
    rng = np.random.default_rng(1)
    vals = ["hot"] * 3000 + ["warm"] * 600 + ["rare"] * 50 + [f"u{i}" for i in range(6350)]
    rng.shuffle(vals)
    df = spark.createDataFrame([(v, None) for v in vals], "a string, b string").repartition(7)
    got = {(r["column_name"], r["value"]): r["share"] for r in A.approx_top_values(df, ["a", "b"]).collect()}
    assert abs(got[("a", "hot")] - 0.3) <= 0.005 and abs(got[("a", "warm")] - 0.06) <= 0.005
    assert ("a", "rare") not in got and not any(k[0] == "b" for k in got)


def test_quantile_ranks(spark):
    vals = np.arange(10_000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = A.approx_quantiles(df, ["v"], [0.25, 0.5, 0.75]).collect()
    for r in got:
        rank = r["value"] + 1
        assert abs(rank - r["q"] * 10_000) <= 0.001 * 10_000
