"""Semantic rules: what a cell means and whether its value is valid.

A rule applies to cells of one base type. It *matches* when every match predicate holds and the
value is not one of its null tokens; a matching cell is ``valid`` when every validity predicate holds
and ``invalid`` otherwise. A chain tries rules in order and the first match wins; no match gives
``('undeterminable', 'n/a')``. Verdicts are ``struct<semantic_type: string, is_valid: string>``.

Rules see a ``Cell``: the text, its base type, its integer or double value, its parsed time and
whether its integer is in the postal code set (a column the caller adds with a join). Rules never
see the column name, so a latitude in a longitude column is still a valid coordinate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from urbanlens.functions import celltypes as ct
from urbanlens.schema import BOROUGHS

# Text that stands for a missing value in the hotline export; compared case-sensitively.
NULL_TOKENS = ("Unspecified", "N/A", "")

# Area codes of the city's own phone numbers.
LOCAL_AREA_CODES = ("212", "718", "917")

# Coordinate bounds of the state: latitudes, then longitudes, inclusive.
LATITUDE_RANGE = (40.50, 45.01)
LONGITUDE_RANGE = (-79.76, -71.86)

# Study window for created dates, both ends inclusive.
DATE_WINDOW = ("2009-01-01 00:00:00", "2017-01-01 00:00:00")

# Patterns of the string rules.
PHONE_PATTERN = r"^[1-9][0-9]{9}\z"
PHONE_VALID_PATTERN = r"^(212|718|917)"
SCHOOL_REGION_PATTERN = r"^(Alternative|Region|District)"
SCHOOL_REGION_VALID_PATTERN = r"^.+\s([1-9]|10|75|Superintendency)\z"
# Word characters are Unicode letters and numbers and the underscore; after the digits a school
# number needs a non-word character, the end, or an upper-case letter.
SCHOOL_NUMBER_PATTERN = r"^[BMQRX]?[0-9]{1,3}((?![\p{L}\p{N}_])|[A-Z])"
ADDRESS_PATTERN = r"^[\p{L}\p{N}_,.\-]"

UNDETERMINABLE = ("undeterminable", "n/a")
UNKNOWN = ("unknown", "n/a")


@dataclass(frozen=True)
class Cell:
    """Column expressions describing one cell, handed to rule predicates.

    ``int_value``, ``number`` and ``timestamp`` default to expressions over ``value``; a caller that
    has already computed them as columns passes those, so each is evaluated once per cell.
    """

    value: Column
    base_type: Column
    zip_member: Column = field(default_factory=lambda: F.lit(False))
    int_value: Column | None = None
    number: Column | None = None
    timestamp: Column | None = None

    def __post_init__(self):
        if self.int_value is None:
            object.__setattr__(self, "int_value", ct.int_value(self.value))
        if self.number is None:
            object.__setattr__(self, "number", ct.number_value(self.value))
        if self.timestamp is None:
            object.__setattr__(self, "timestamp", ct.parse_datetime(self.value))


Predicate = Callable[[Cell], Column]


@dataclass(frozen=True)
class Rule:
    """A named semantic rule for cells of one base type."""

    name: str
    base_type: str
    matches: Sequence[Predicate]
    valid: Sequence[Predicate] = ()
    null_tokens: Sequence[str] = ()

    def verdict(self, cell: Cell) -> Column:
        """The verdict struct when the rule matches the cell, else NULL."""
        hit = cell.base_type == F.lit(self.base_type)
        if self.null_tokens:
            hit = hit & ~F.coalesce(cell.value.isin(*self.null_tokens), F.lit(False))
        for p in self.matches:
            hit = hit & F.coalesce(p(cell), F.lit(False))
        ok = reduce(lambda a, b: a & b, [F.coalesce(p(cell), F.lit(False)) for p in self.valid], F.lit(True))
        return F.when(hit, verdict(F.lit(self.name), F.when(ok, "valid").otherwise("invalid")))


def verdict(semantic_type: Column, is_valid: Column) -> Column:
    return F.struct(semantic_type.alias("semantic_type"), is_valid.alias("is_valid"))


def fixed_verdict(pair: tuple[str, str]) -> Column:
    return verdict(F.lit(pair[0]), F.lit(pair[1]))


def chain(rules: Sequence[Rule], cell: Cell) -> Column:
    """First matching rule's verdict, else ``('undeterminable', 'n/a')``."""
    return F.coalesce(*[r.verdict(cell) for r in rules], fixed_verdict(UNDETERMINABLE))


# --- built-in rules -------------------------------------------------------------------------

ZIP = Rule(
    "zip", "int",
    matches=[lambda c: c.zip_member | c.int_value.between(1, 99999)],
    valid=[lambda c: c.zip_member],
)

PHONE = Rule(
    "phone_num", "int",
    matches=[lambda c: c.value.rlike(PHONE_PATTERN)],
    valid=[lambda c: c.value.rlike(PHONE_VALID_PATTERN)],
    null_tokens=NULL_TOKENS,
)

COORDINATE = Rule(
    "coordinate", "float",
    matches=[lambda c: c.number.between(-180.0, 180.0)],
    valid=[lambda c: c.number.between(*LATITUDE_RANGE) | c.number.between(*LONGITUDE_RANGE)],
)

DATE = Rule(
    "date", "datetime",
    matches=[lambda c: c.timestamp.isNotNull()],
    valid=[lambda c: c.timestamp.between(
        F.lit(DATE_WINDOW[0]).cast("timestamp_ntz"), F.lit(DATE_WINDOW[1]).cast("timestamp_ntz"))],
)

BOROUGH = Rule(
    "borough", "string",
    matches=[lambda c: F.upper(c.value).isin(*BOROUGHS)],
)

SCHOOL_REGION = Rule(
    "school_region", "string",
    matches=[lambda c: c.value.rlike(SCHOOL_REGION_PATTERN)],
    valid=[lambda c: c.value.rlike(SCHOOL_REGION_VALID_PATTERN)],
    null_tokens=NULL_TOKENS,
)

SCHOOL_NUMBER = Rule(
    "school_num", "string",
    matches=[lambda c: c.value.rlike(SCHOOL_NUMBER_PATTERN)],
    valid=[lambda c: F.length(c.value) <= 8],
    null_tokens=NULL_TOKENS,
)

ADDRESS = Rule(
    "address_name", "string",
    matches=[lambda c: c.value.rlike(ADDRESS_PATTERN)],
    null_tokens=NULL_TOKENS,
)

# Rule order per base type; the first match wins.
DEFAULT_RULES: dict[str, list[Rule]] = {
    "int": [ZIP, PHONE],
    "float": [COORDINATE],
    "datetime": [DATE],
    "string": [BOROUGH, SCHOOL_REGION, SCHOOL_NUMBER, ADDRESS],
}


def default_chain() -> list[Rule]:
    """All built-in rules in chain order (base types never overlap, so one list serves)."""
    return [r for bt in ct.BASE_TYPES for r in DEFAULT_RULES[bt]]


def with_rule_first(rule: Rule, rules: Sequence[Rule] | None = None) -> list[Rule]:
    """A chain with ``rule`` tried before the other rules of its base type."""
    rules = list(default_chain() if rules is None else rules)
    return [rule] + rules


def custom_rule(
    name: str,
    base_type: str,
    matches: Sequence[Predicate],
    valid: Sequence[Predicate] = (),
    null_tokens: Sequence[str] = (),
) -> Rule:
    """Build a user rule; predicates take a ``Cell`` and return a boolean Column."""
    return Rule(name, base_type, tuple(matches), tuple(valid), tuple(null_tokens))


def community_board_rule() -> Rule:
    """Community boards: ``NN BOROUGH``; valid when the text after the first space is a borough."""
    return custom_rule(
        "community_board", "string",
        matches=[lambda c: c.value.rlike(r"^[0-9]{2} ")],
        # The match fixes the first space at position 3, so the borough text starts at 4.
        valid=[lambda c: c.value.substr(F.lit(4), F.length(c.value)).isin(*BOROUGHS)],
        null_tokens=("0 Unspecified", "Unspecified"),
    )
