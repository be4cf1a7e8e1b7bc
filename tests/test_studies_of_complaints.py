"""Regression, hotspots, trends and incremental column summaries against NumPy and plain versions."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
import pytest

from urbanlens.operators import hotspots, trends
from urbanlens.operators.regression import least_squares
from urbanlens.plans import effects, matching


def test_least_squares_equals_numpy_and_leaves_out_combinations(spark):
    rng = np.random.default_rng(3)
    year, income = rng.integers(1850, 2017, 500) / 10, rng.normal(60, 20, 500)
    winter = (rng.random(500) < 0.3).astype(float)
    outcome = 0.3 * year - 0.01 * income + 2 * winter + rng.normal(0, 1, 500)
    rows = np.stack([year, income, winter, 1 - winter, 3 * year - income, np.full(500, 0.1), outcome], axis=1)
    names = ["year", "income", "winter", "summer", "mixed", "fixed"]
    found = least_squares(spark.createDataFrame(rows.tolist(), [*names, "y"]).repartition(5), names, "y")
    x = np.stack([np.ones(500), year, income, winter], axis=1)
    slopes, rest, *_ = np.linalg.lstsq(x, outcome)
    errors = np.sqrt(rest[0] / (500 - 4) * np.diag(np.linalg.inv(x.T @ x)))
    assert [r[0] for r in found] == ["intercept", *names] and {r[3] for r in found} == {500}
    assert np.allclose([r[1] for r in found[:4]], slopes, rtol=1e-8) and np.allclose([r[2] for r in found[:4]], errors, rtol=1e-8)
    assert all(r[1:3] == (None, None) for r in found[4:])
    exact = least_squares(spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], ["x", "y"]), ["x"], "y")
    assert np.allclose([r[1] for r in exact], [0, 2]) and [r[2] for r in exact] == [None, None]
    assert least_squares(spark.createDataFrame([], "x double, y double"), ["x"], "y") == []


def test_monthly_observations_count_each_lot(spark):
    lots = spark.createDataFrame(
        [(1, "1 A ST", 1950, "10001", "BRONX"), (2, "1 A ST", 1960, "10001", "BRONX"), (3, "2 A ST", 1900, "99999", "BRONX")],
        "bbl long, address string, year_built int, zip_code string, borough string")
    at = [dt.datetime(2011, 2, 3), dt.datetime(2012, 2, 1), dt.datetime(2012, 3, 1), None]
    complaints = spark.createDataFrame([("1 A ST", "BRONX", t) for t in at], "address string, borough string, created timestamp_ntz")
    incomes = spark.createDataFrame([("10001", 50_000.0)], "zip string, income double")
    rows = effects.monthly_observations(complaints, lots, incomes).collect()
    assert len(rows) == 12 and {(r.decades, r.income) for r in rows} == {(196.0, 50.0)}
    assert sum(r.complaints * r.Feb for r in rows) == 2 and sum(r.complaints * r.Mar for r in rows) == 1 and sum(r.complaints for r in rows) == 3


def test_trends_part_a_made_up_series(spark):
    first = dt.date(2010, 1, 1)
    days = [first + dt.timedelta(n) for n in range(1461)]
    # A level that rises slowly, a yearly season by month, and one outage.
    rows = [("BRONX", d, round(1000 + n / 10 + (300 if d.month < 4 else -100) + (2000 if n == 700 else 0))) for n, d in enumerate(days)]
    counts = spark.createDataFrame([r for r in rows if r[1] != days[900]] + [("QUEENS", first, 1)], "borough string, day date, complaints long")
    found = {r.day: r for r in trends.daily_trends(counts, "borough").where("borough = 'BRONX'").collect()}
    assert len(found) == 1461 and found[days[900]].complaints == 0
    assert found[days[181]].trend is None and abs(found[days[400]].trend - 1040) < 10
    assert found[dt.date(2011, 2, 1)].season - found[dt.date(2011, 7, 1)].season == pytest.approx(400, abs=20)
    assert {d for d, r in found.items() if r.unusual} == {days[700], days[900]}


def test_refreshed_study_adds_up(spark, sf0001):
    stages = {r.stage: r.rows for r in matching.refresh_heating_study(spark, sf0001).collect()}
    assert list(stages) == ["read", "quarantined", "merged", "heat", "assigned", "study"]
    assert stages["read"] > stages["merged"] > stages["heat"] >= stages["assigned"] > stages["study"] > 0
    again = {r.stage: r.rows for r in matching.refresh_heating_study(spark, sf0001).collect()}
    assert stages == again


def test_study_checkpoints_no_whole_requests(spark, sf0001, monkeypatch):
    kept, stored = [], matching.stored
    monkeypatch.setattr(matching, "stored", lambda df: kept.append(df.columns) or stored(df))
    matching.refresh_heating_study(spark, sf0001)
    assert kept and not any("resolution_description" in columns for columns in kept)
