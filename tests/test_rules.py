"""Cell labels for rule boundaries, each value assumed to hold its column's dominant type."""

import pytest

from urbanlens.functions import rules as R
from urbanlens.operators import profile as P

# (value, base_type, semantic_type, is_valid) with a postal code set of 501, 10001 and 11201.
CASES = [
    ("10001", "int", "zip", "valid"),
    ("00501", "int", "zip", "valid"),
    ("90210", "int", "zip", "invalid"),
    ("+7", "int", "zip", "invalid"),
    ("0", "int", "undeterminable", "n/a"),
    ("100000", "int", "undeterminable", "n/a"),
    ("2125550100", "int", "phone_num", "valid"),
    ("6465550100", "int", "phone_num", "invalid"),
    ("99999999999999999999", "int", "undeterminable", "n/a"),
    ("40.50", "float", "coordinate", "valid"),
    ("-71.86", "float", "coordinate", "valid"),
    ("45.02", "float", "coordinate", "invalid"),
    ("180.5", "float", "undeterminable", "n/a"),
    ("1e3", "float", "undeterminable", "n/a"),
    ("nan", "float", "undeterminable", "n/a"),
    ("01/01/2009 12:00:00 AM", "datetime", "date", "valid"),
    ("01/01/2017 12:00:00 AM", "datetime", "date", "valid"),
    ("01/01/2017 12:00:01 AM", "datetime", "date", "invalid"),
    ("1/2/2015 3:4:5 pm", "datetime", "date", "valid"),
    ("03/08/2015 02:30:00 AM", "datetime", "date", "valid"),
    ("02/30/2015 01:00:00 AM", "string", "school_num", "invalid"),
    ("staten island", "string", "borough", "valid"),
    ("Region 10", "string", "school_region", "valid"),
    ("District 75", "string", "school_region", "valid"),
    ("Alternative Superintendency", "string", "school_region", "valid"),
    ("Region 11", "string", "school_region", "invalid"),
    ("Alternative High Schools", "string", "school_region", "invalid"),
    ("M123", "string", "school_num", "valid"),
    ("Q7", "string", "school_num", "valid"),
    ("K300A", "string", "address_name", "valid"),
    ("M0123456789", "string", "address_name", "valid"),
    ("123 MAIN STREET", "string", "school_num", "invalid"),
    ("1234 MAIN STREET", "string", "address_name", "valid"),
    ("10001-1234", "string", "address_name", "valid"),
    ("1d", "string", "address_name", "valid"),
    ("#5", "string", "undeterminable", "n/a"),
    ("Unspecified", "string", "undeterminable", "n/a"),
    ("N/A", "string", "undeterminable", "n/a"),
    ("", "string", "undeterminable", "n/a"),
    ("  12 MAIN ST", "string", "undeterminable", "n/a"),
    (None, "string", "undeterminable", "n/a"),
    ("01/01/2015 00:00:00 AM", "string", "school_num", "invalid"),
    ("01/01/2015 13:00:00 PM", "string", "school_num", "invalid"),
    ("1_000", "string", "address_name", "valid"),
    (" 12 ", "int", "zip", "invalid"),
    ("inf", "float", "undeterminable", "n/a"),
    ("-7.39e1", "float", "coordinate", "valid"),
]


@pytest.fixture(scope="module")
def labels(spark):
    zips = spark.createDataFrame([(501,), (10001,), (11201,)], "zip int")
    values = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, value string")
    out = P.check_values(values, R.default_chain(), zips).collect()
    return {r["i"]: (r["base_type"], r["semantic_type"], r["is_valid"]) for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cell_label(labels, i):
    value, base, semantic, valid = CASES[i]
    assert labels[i] == (base, semantic, valid), value


def test_community_board_rule(spark):
    values = spark.createDataFrame(
        [("12 BRONX",), ("05 QUEENS ",), ("0 Unspecified",), ("Unspecified",), ("07 ATLANTIS",), ("BRONX",)],
        "value string")
    chain = [R.community_board_rule()] + R.DEFAULT_RULES["string"]
    got = {r["value"]: (r["semantic_type"], r["is_valid"]) for r in P.check_values(values, chain).collect()}
    assert got["12 BRONX"] == ("community_board", "valid")
    assert got["05 QUEENS "] == ("community_board", "invalid")
    assert got["07 ATLANTIS"] == ("community_board", "invalid")
    assert got["0 Unspecified"] == ("school_num", "invalid")
    assert got["Unspecified"] == ("undeterminable", "n/a")
    assert got["BRONX"] == ("borough", "valid")


def test_school_number_alone(spark):
    values = spark.createDataFrame([("K300A",), ("#12",), ("M0123456789",), ("M123",), ("Q7",)], "value string")
    got = {r["value"]: r["semantic_type"] for r in P.check_values(values, [R.SCHOOL_NUMBER]).collect()}
    assert got == {"K300A": "undeterminable", "#12": "undeterminable", "M0123456789": "undeterminable",
                   "M123": "school_num", "Q7": "school_num"}


def test_word_characters_are_letters_numbers_underscore(spark):
    # Made-up values: a combining accent after the digits, a letter outside ASCII, a fraction sign.
    values = spark.createDataFrame([("M12́",), ("M12é",), ("½ block",), ("́x",)], "value string")
    got = {r["value"]: r["semantic_type"] for r in P.check_values(values, R.default_chain()).collect()}
    assert got["M12́"] == "school_num"
    assert got["M12é"] == "address_name"
    assert got["½ block"] == "address_name"
    assert got["́x"] == "undeterminable"
