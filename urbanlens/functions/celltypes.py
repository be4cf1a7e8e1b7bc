"""Base types of text cells, as native column expressions.

A cell is ``int`` if its text is an integer, else ``float`` if it is a decimal or scientific number
(or ``inf``, ``infinity``, ``nan``), else ``datetime`` if it is a real ``month/day/year
hour:minute:second AM|PM`` moment on a 12-hour clock, else ``string``. NULL is a ``string``.

Spark's regex engine lets ``$`` match before a final line break, so the patterns end in ``\\z``
(the very end of the text) to hold the whole value. ``\\s`` is ASCII white space and ``[0-9]``
only ASCII digits, so ``1_000`` and non-ASCII digits are strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns for the three typed kinds of cell.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
FLOAT_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*\z"
DATETIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]\z"
# The same pattern with its six numeric fields captured: month, day, year, hour, minute, second.
DATETIME_FIELDS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\s+[AaPp][Mm]\z"

# Base types in tie-breaking order: earlier wins when two types hold equally many cells.
BASE_TYPES = ["int", "float", "datetime", "string"]

_EDGE_SPACE = r"^\s+|\s+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_datetime(c: Column | str) -> Column:
    """Parsed local time of a ``datetime`` cell as ``timestamp_ntz``; NULL for any other text.

    A matching value is rewritten to ``year-month-day hour:minute:second`` text and cast, which
    rejects impossible days such as ``02/30/2015`` and minutes or seconds above 59 without any
    time zone or daylight-saving rule. The hour must then be 1 to 12 on the 12-hour clock and the
    year at least 1; PM adds 12 hours and 12 AM becomes hour 0. The cast value is bound once in a
    lambda, so the expression stays small wherever it is used.
    """
    v = _col(c)
    matched = v.rlike(DATETIME_PATTERN)
    clock12 = F.regexp_replace(v, DATETIME_FIELDS, "$3-$1-$2 $4:$5:$6").try_cast("timestamp_ntz")
    pm = F.upper(F.substring(v, -2, 1)) == "P"

    def to_24h(t: Column) -> Column:
        h = F.hour(t)
        shift = F.when(pm & (h != 12), 12).when(~pm & (h == 12), -12).otherwise(0)
        return F.when(h.between(1, 12) & (F.year(t) >= 1), t + F.make_dt_interval(F.lit(0), shift))

    # Text that fails the pattern test never reaches the lambda, which Spark evaluates row by row.
    return F.when(matched, bind(clock12, to_24h))


def base_type(c: Column | str) -> Column:
    """``int``, ``float``, ``datetime`` or ``string`` for a text cell; NULL gives ``string``."""
    v = _col(c)
    return (
        F.when(v.rlike(INT_PATTERN), F.lit("int"))
        .when(v.rlike(FLOAT_PATTERN), F.lit("float"))
        .when(parse_datetime(v).isNotNull(), F.lit("datetime"))
        .otherwise(F.lit("string"))
    )


def int_value(c: Column | str) -> Column:
    """The 64-bit integer of an ``int`` cell; NULL when it is not one or does not fit."""
    v = _col(c)
    return F.when(v.rlike(INT_PATTERN), strip_space(v).try_cast("bigint"))


def number_value(c: Column | str) -> Column:
    """The double of an ``int`` or ``float`` cell (``nan`` is NaN, ``inf`` infinity); else NULL."""
    v = _col(c)
    return F.when(v.rlike(INT_PATTERN) | v.rlike(FLOAT_PATTERN), strip_space(v).try_cast("double"))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def finite_number(c: Column | str) -> Column:
    """Like ``number_value`` but NULL for NaN and the infinities."""
    return bind(number_value(c), lambda x: F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x))


def float_value(c: Column | str) -> Column:
    """The double of a ``float`` cell (not an ``int`` one); NULL for any other text."""
    v = _col(c)
    return F.when(v.rlike(FLOAT_PATTERN) & ~v.rlike(INT_PATTERN), strip_space(v).try_cast("double"))


def type_priority(bt: Column | str) -> Column:
    """Position of a base type in the tie-breaking order (0 for ``int``)."""
    return F.array_position(F.array(*[F.lit(t) for t in BASE_TYPES]), _col(bt)) - 1


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))
