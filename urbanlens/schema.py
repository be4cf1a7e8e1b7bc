"""Column layouts shared by readers, jobs and tests."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The request extract's 32 columns, in the order the hotline exports them.
REQUEST_COLUMNS = [
    "unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
    "descriptor", "location_type", "incident_zip", "incident_address", "street_name",
    "cross_street_1", "cross_street_2", "address_type", "city", "landmark", "facility_type",
    "status", "due_date", "resolution_description", "community_board", "borough",
    "x_coordinate", "y_coordinate", "park_borough", "school_name", "school_number",
    "school_region", "school_phone_number", "latitude", "longitude", "location",
]

REQUEST_SCHEMA = StructType([StructField(c, StringType(), True) for c in REQUEST_COLUMNS])

# The seven columns the analyses use, in table order.
REDUCED_COLUMNS = [
    "unique_key", "created_date", "complaint_type", "incident_zip", "borough", "latitude", "longitude",
]

BUILDING_SCHEMA = StructType([
    StructField("bbl", LongType(), True),
    StructField("address", StringType(), True),
    StructField("year_built", IntegerType(), True),
    StructField("zip_code", StringType(), True),
    StructField("borough", StringType(), True),
    StructField("x_coord", DoubleType(), True),
    StructField("y_coord", DoubleType(), True),
    StructField("num_floors", DoubleType(), True),
    StructField("units_res", IntegerType(), True),
    StructField("bldg_class", StringType(), True),
])

PROFILE_SCHEMA = StructType([
    StructField("id", LongType(), True),
    StructField("column_name", StringType(), True),
    StructField("value", StringType(), True),
    StructField("base_type", StringType(), True),
    StructField("semantic_type", StringType(), True),
    StructField("is_valid", StringType(), True),
])

# The five boroughs, as the register and the hotline spell them.
BOROUGHS = ["MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND"]


_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "boolean": BooleanType(),
}


def struct_of(spec: str) -> StructType:
    """A flat schema from ``'name type, ...'`` with simple types, usable before any session exists."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[kind], True))
    return StructType(fields)


__all__ = [
    "REQUEST_COLUMNS", "REQUEST_SCHEMA", "REDUCED_COLUMNS", "BUILDING_SCHEMA", "PROFILE_SCHEMA",
    "BOROUGHS", "struct_of", "BooleanType",
]
