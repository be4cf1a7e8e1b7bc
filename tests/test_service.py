"""Resolution times, backlog, outages, year ranges, dependencies and rankings on small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from urbanlens.operators import dependencies, explore, service, studies


def _day(n):
    return dt.date(2015, 1, n)


def test_resolution_times(spark):
    rows = [("Noise", "BRONX", "03/08/2015 01:00:00 AM", f"03/08/2015 0{h}:00:00 AM") for h in (1, 3, 5, 7)]
    rows += [("Noise", "BRONX", "03/08/2015 01:00:00 AM", late) for late in (None, "N/A", "03/07/2015 01:00:00 AM")]
    table = spark.createDataFrame(rows, "complaint_type string, borough string, created_date string, closed_date string")
    assert [tuple(r) for r in service.resolution_times(table).collect()] == [("Noise", "BRONX", 4, 3.0, 0.0, 2.0, 4.0, 6.0)]


def test_open_by_day(spark):
    at = "01/0{}/2015 10:00:00 AM".format
    rows = [("A", at(1), at(3)), ("A", at(1), None), ("A", at(3), at(3)), ("A", at(5), at(4)), ("A", at(5), "N/A"),
            ("A", "01/01/2027 10:00:00 AM", None), (None, at(2), None)]
    found = service.open_by_day(spark.createDataFrame(rows, "agency string, created_date string, closed_date string"))
    assert {tuple(r) for r in found.collect()} == {("A", _day(1), 2, 0, 2), ("A", _day(3), 1, 2, 1), (None, _day(2), 1, 0, 1)}


def test_outages_part_after_more_than_the_gap(spark):
    days = [_day(1), _day(4), _day(4), _day(8), None]
    complaints = spark.createDataFrame([("1 A ST", "BRONX", d) for d in days] + [("9 B ST", "BRONX", _day(1))],
                                       "address string, borough string, day date")
    lots = spark.createDataFrame([("BRONX", "1 A ST", 7, 1950)], "borough string, address string, bbl long, year_built int")
    found = {tuple(r) for r in service.heat_outages(complaints, lots).collect()}
    assert found == {(7, 1950, _day(1), _day(4), 3), (7, 1950, _day(8), _day(8), 1)}


@pytest.mark.parametrize("bounds,kept", [((None, None), "abc"), ((2014, None), "bc"), ((None, 2014), "ab"), ((2014, 2014), "b")])
def test_either_year_bound_may_be_left_out(spark, bounds, kept):
    rows = [(k, f"01/02/{y} 1:00:00 AM") for k, y in zip("abc", (2013, 2014, 2015))] + [("d", None), ("e", "02/30/2014 1:00:00 AM")]
    table = spark.createDataFrame(rows, "unique_key string, created_date string")
    assert sorted(r.unique_key for r in explore.in_years(table, *bounds).collect()) == list(kept)


def test_column_dependencies(spark):
    rows = [("1", "x", None), ("1", "x", None), ("1", "y", None), ("2", "y", None), (None, "y", None)]
    found = dependencies.column_dependencies(spark.createDataFrame(rows, "a string, b string, c string"), "abc")
    got = {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert len(got) == 6 and got["a", "b"] == (4, 2, 1, 0.75) and got["b", "a"] == (4, 2, 1, 0.75)
    assert got["a", "c"] == (0, 0, 0, None)


def test_paired_correlation_shares_ranks(spark):
    table = spark.createDataFrame([(1.0, 1.0), (2.0, 4.0), (2.0, 9.0), (3.0, 100.0), (None, 1.0)], "x double, y double")
    row = studies.paired_correlation(table, "s").first()
    assert (row.study, row.pairs) == ("s", 4) and abs(row.spearman - 0.9486832980505138) < 1e-12
    constant = studies.paired_correlation(spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double"), "s").first()
    assert tuple(constant) == ("s", 2, None, None)


def test_ranks_put_missing_values_last(spark):
    table = spark.createDataFrame([("3", 1.0), ("2", 1.0), ("1", None), ("4", 5.0)], "zip string, value double")
    order = lambda d: [r.zip for r in studies.rank_by_measure(table, "m", d).orderBy("rank").collect()]
    assert order(True) == ["4", "2", "3", "1"] and order(False) == ["2", "3", "4", "1"]
