"""Borough inference, address cleaning and the two ways of linking complaints to lots."""

import pytest
from pyspark.sql import functions as F

from urbanlens.functions.text import clean_address, expand_borough_code
from urbanlens.operators import linkage, studies
from urbanlens.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from urbanlens.sources.lookups import neighborhood_gazetteer

# Invented gazetteer lines in the raw layout: borough first, names with leading spaces, padding.
LINES = [
    (1, "Brooklyn, Boerum Hill, Park Slope,,,,"),
    (2, "Queens,Astoria, Sunnyside,,,"),
    (3, "Manhattan, Chelsea, Kestrelâ\u0080\u0099s Landing,,"),
    (4, "Bronx, Melrose"),
    (5, "Staten Island, Chelsea, Sunnyside, Bay Terrace"),
    (6, "Queens, Bay Terrace,,,"),
]


@pytest.fixture(scope="module")
def gazetteer(spark):
    return neighborhood_gazetteer(spark.createDataFrame(LINES, "line_no bigint, line string"))


def _requests(spark, rows):
    full = [tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows]
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def test_gazetteer_one_row_per_name_with_priority(gazetteer):
    got = {r["name"]: r["borough"] for r in gazetteer.collect()}
    assert len(got) == gazetteer.count()
    assert got["CHELSEA"] == "MANHATTAN"
    assert got["SUNNYSIDE"] == "QUEENS"
    assert got["BAY TERRACE"] == "QUEENS"
    assert got["NEW YORK"] == "MANHATTAN"
    assert got["STATEN ISLAND"] == "STATEN ISLAND"
    assert got["KESTRELÂ\u0080\u0099S LANDING"] == "MANHATTAN"
    assert "" not in got


@pytest.mark.parametrize("city,borough", [
    ("Queens", "QUEENS"), ("staten island", "STATEN ISLAND"), ("staten", "None"), ("BROOKLYN", "BROOKLYN"),
    ("Unspecified", "None"), ("5", "None"), (None, "None"), ("Boerum Hill", "BROOKLYN"),
    ("Chelsea", "MANHATTAN"), ("Sunnyside", "QUEENS"), ("Queens ", "None"), ("new york", "MANHATTAN"),
])
def test_city_to_borough(spark, gazetteer, city, borough):
    df = _requests(spark, [{"unique_key": "1", "city": city, "borough": "BRONX"}])
    assert linkage.with_inferred_borough(df, gazetteer).first()["borough"] == borough


def test_inference_keeps_row_count(spark, gazetteer):
    rows = [{"unique_key": str(i), "city": c} for i, c in enumerate(["Chelsea", "Sunnyside", None, "x"] * 5)]
    df = _requests(spark, rows)
    assert linkage.with_inferred_borough(df, gazetteer).count() == 20


def test_fill_keeps_recorded_borough(spark, gazetteer):
    df = _requests(spark, [{"unique_key": "1", "city": "Chelsea", "borough": "bronx"},
                           {"unique_key": "2", "city": "Chelsea", "borough": "Unspecified"},
                           {"unique_key": "3", "city": "nowhere", "borough": None}])
    got = {r["unique_key"]: r["filled_borough"] for r in linkage.fill_missing_borough(df, gazetteer).collect()}
    assert got == {"1": "BRONX", "2": "MANHATTAN", "3": "None"}


@pytest.mark.parametrize("raw,clean", [
    ("12 Main St", "12 MAIN ST"), ("  12 MAIN  ST\t", "12 MAIN  ST"), ("   ", ""), ("", None), (None, None),
    ("\n5 ELM AVE\n", "5 ELM AVE"),
])
def test_clean_address(spark, raw, clean):
    df = spark.createDataFrame([(raw,)], "a string")
    assert df.select(clean_address("a")).first()[0] == clean


def test_borough_codes(spark):
    df = spark.createDataFrame([(c,) for c in ["MN", "BX", "BK", "QN", "SI", "XX", None]], "c string")
    assert [r[0] for r in df.select(expand_borough_code("c")).collect()] == [
        "MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND", None, None]


def test_heat_pattern_is_case_sensitive(spark):
    types = ["HEATING", "HEAT/HOT WATER", "heating", "Heat/Hot Water ", "Non-Residential Heat", None]
    df = _requests(spark, [{"unique_key": str(i), "complaint_type": t} for i, t in enumerate(types)])
    assert sorted(r["complaint_type"] for r in linkage.heat_complaints(df).collect()) == ["HEAT/HOT WATER", "HEATING"]
    lower = studies.heat_complaints_any_case(df).count()
    assert lower == 5


def test_two_lots_at_one_address(spark, gazetteer):
    """A complaint at an address with lots built 1920 and 1990 counts under both years in the
    register-wide count, and under 1990 only once lots are deduplicated."""
    lots = spark.createDataFrame(
        [(1, "12 MAIN STREET", 1920, "11201", "BROOKLYN"), (2, "12 MAIN STREET", 1990, "11201", "BROOKLYN"),
         (3, "99 ELM ROAD", 1990, "11201", "BROOKLYN")],
        "bbl bigint, address string, year_built int, zip_code string, borough string")
    complaints = spark.createDataFrame([("7", "HEATING", "BROOKLYN", "12 MAIN STREET")],
                                       "unique_key string, complaint_type string, borough string, address string")
    by_age = {r["year_built"]: (r["total"], r["complaints"]) for r in
              studies.complaints_by_building_age(complaints, lots).collect()}
    assert by_age == {1920: (1, 1), 1990: (2, 1)}
    newest = linkage.newest_building_per_address(lots)
    rate = {r["year_built"]: (r["buildings"], r["complaints"]) for r in
            studies.heating_rate_by_building_age(complaints, newest).collect()}
    assert rate == {1990: (2, 1)}
    pairs = linkage.link_requests_to_buildings(complaints, lots)
    assert sorted(r["bbl"] for r in pairs.collect()) == [1, 2]
    loss = linkage.building_link_loss(complaints, lots).first()
    assert (loss["complaints"], loss["buildings"], loss["joined"], loss["unmatched"]) == (1, 3, 2, 0)
    assert loss["change"] == pytest.approx(1.0)


def test_salted_join_equals_plain_join(spark):
    """A key holding most rows is split over salt buckets without changing the result."""
    from urbanlens.operators.joins import salted_join

    big = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", i) for i in range(5)] + [(None, 1)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), ("none", "d")], "k string, w string")
    for how in ["inner", "left"]:
        salted = salted_join(big, small, ["k"], how=how, hot_share=0.1, buckets=8)
        plain = big.join(small, ["k"], how)
        assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
