"""Text cleaning and labelling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions.celltypes import strip_space

# Register borough codes and the names they stand for.
BOROUGH_CODES = {
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "BK": "BROOKLYN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}

# English three-letter month abbreviations, January first.
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_address(c: Column | str) -> Column:
    """Upper-case and strip white space at both ends; inner spacing is kept.

    NULL or empty text gives NULL; text of white space only gives the empty string.
    """
    v = _col(c)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("string")).otherwise(strip_space(F.upper(v)))


def expand_borough_code(c: Column | str) -> Column:
    """``MN`` to ``MANHATTAN`` and so on; any other code gives NULL."""
    pairs = [x for k, v in BOROUGH_CODES.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_label(month: Column | str) -> Column:
    """Abbreviated English month name for a month number 1 to 12."""
    return F.try_element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), _col(month))


def title_case(c: Column | str) -> Column:
    """``STATEN ISLAND`` becomes ``Staten Island``."""
    return F.initcap(F.lower(_col(c)))


def geoid_code(c: Column | str) -> Column:
    """The text after the last ``US`` of a census geography id: ``86000US10001`` gives ``10001``."""
    return F.substring_index(_col(c), "US", -1)


def upper_trimmed(c: Column | str) -> Column:
    return F.upper(strip_space(_col(c)))
