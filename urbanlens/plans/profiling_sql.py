"""Reference SQL (DuckDB dialect) stating what the profiling jobs return.

DuckDB's regex engine has no Unicode mode flag and its ``\\s`` lacks the vertical tab, so white space
is spelled out and ``\\w`` becomes ``[\\pL\\pN_]``.
"""

from urbanlens.schema import REQUEST_COLUMNS

WS = r"[ \t\n\x0B\f\r]"
INT_RE = rf"^{WS}*[+-]?[0-9]+{WS}*$"
FLOAT_RE = rf"(?i)^{WS}*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan){WS}*$"
DT_RE = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{WS}+[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}{WS}+[AaPp][Mm]$"
TRIM_RE = rf"^{WS}+|{WS}+$"


def _stripped(v: str) -> str:
    return f"regexp_replace({v}, '{TRIM_RE}', '', 'g')"


def ts_expr(v: str) -> str:
    """Parsed timestamp of a datetime cell, else NULL."""
    p = f"string_split_regex({v}, '[^0-9A-Za-z]+')"
    part = [f"TRY_CAST({p}[{i}] AS INTEGER)" for i in range(1, 7)]
    m, d, y, h, mi, s = part
    pm = f"upper(substr({p}[7], 1, 1)) = 'P'"
    h24 = f"({h} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END)"
    iso = f"printf('%04d-%02d-%02d %02d:%02d:%02d', {y}, {m}, {d}, {h24}, {mi}, {s})"
    return (f"CASE WHEN regexp_matches({v}, '{DT_RE}') AND {h} BETWEEN 1 AND 12 AND {mi} <= 59 "
            f"AND {s} <= 59 AND {y} >= 1 THEN TRY_CAST({iso} AS TIMESTAMP) END")


def base_type_expr(v: str, ts: str) -> str:
    return (f"CASE WHEN {v} IS NULL THEN 'string' WHEN regexp_matches({v}, '{INT_RE}') THEN 'int' "
            f"WHEN regexp_matches({v}, '{FLOAT_RE}') THEN 'float' WHEN {ts} IS NOT NULL THEN 'datetime' "
            f"ELSE 'string' END")


def int_expr(v: str) -> str:
    return f"TRY_CAST({_stripped(v)} AS BIGINT)"


def num_expr(v: str) -> str:
    return f"TRY_CAST({_stripped(v)} AS DOUBLE)"


NOT_TOKEN = "value NOT IN ('Unspecified', 'N/A', '')"

ZIPSET_CTE = f"""zipset AS (
    SELECT DISTINCT TRY_CAST({_stripped('zip')} AS INTEGER) AS zip FROM postal_codes
    WHERE regexp_matches({_stripped('zip')}, '^[0-9]+$') AND TRY_CAST({_stripped('zip')} AS INTEGER) IS NOT NULL
)"""

# Verdicts of the single rules, as (match, valid) SQL over columns value, base_type, ts, iv, num, member.
RULES = {
    "zip": ("base_type = 'int' AND (member OR iv BETWEEN 1 AND 99999)", "member"),
    "phone_num": (f"base_type = 'int' AND {NOT_TOKEN} AND regexp_matches(value, '^[1-9][0-9]{{9}}$')",
                  "regexp_matches(value, '^(212|718|917)')"),
    "coordinate": ("base_type = 'float' AND num BETWEEN -180 AND 180",
                   "(num BETWEEN 40.50 AND 45.01 OR num BETWEEN -79.76 AND -71.86)"),
    "date": ("base_type = 'datetime' AND ts IS NOT NULL",
             "ts BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2017-01-01 00:00:00'"),
    "borough": ("base_type = 'string' AND upper(value) IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')",
                "true"),
    "school_region": (f"base_type = 'string' AND {NOT_TOKEN} AND regexp_matches(value, '^(Alternative|Region|District)')",
                      rf"regexp_matches(value, '^.+{WS}([1-9]|10|75|Superintendency)$')"),
    "school_num": (f"base_type = 'string' AND {NOT_TOKEN} AND regexp_matches(value, '^[BMQRX]?[0-9]{{1,3}}([^\\pL\\pN_]|$|[A-Z])')",
                   "length(value) <= 8"),
    "address_name": (f"base_type = 'string' AND {NOT_TOKEN} AND regexp_matches(value, '^[\\pL\\pN_,.\\-]')", "true"),
}

CHAIN = ["zip", "phone_num", "coordinate", "date", "borough", "school_region", "school_num", "address_name"]


def chain_expr(names) -> tuple[str, str]:
    sem = " ".join(f"WHEN coalesce({RULES[n][0]}, false) THEN '{n}'" for n in names)
    val = " ".join(f"WHEN coalesce({RULES[n][0]}, false) THEN CASE WHEN coalesce({RULES[n][1]}, false) "
                   f"THEN 'valid' ELSE 'invalid' END" for n in names)
    return f"CASE {sem} ELSE 'undeterminable' END", f"CASE {val} ELSE 'n/a' END"


def _typed_cte(source: str) -> str:
    """``source`` must provide ``value``; adds ts, base_type, iv, num and member."""
    return f"""t0 AS (SELECT *, {ts_expr('value')} AS ts FROM {source}),
typed AS (
    SELECT t0.*, {base_type_expr('value', 'ts')} AS base_type, {int_expr('value')} AS iv, {num_expr('value')} AS num,
           ({int_expr('value')} IN (SELECT zip FROM zipset)) IS TRUE AS member
    FROM t0
)"""


def column_check_sql(column: str, rule: str) -> str:
    sem, val = chain_expr([rule])
    return f"""WITH {ZIPSET_CTE},
vals AS (SELECT {column} AS value, count(*)::BIGINT AS rows FROM service_requests GROUP BY {column}),
{_typed_cte('vals')}
SELECT value, rows, base_type, {sem} AS semantic_type, {val} AS is_valid FROM typed"""


ZIP_VALIDITY_SQL = column_check_sql("incident_zip", "zip")
PHONE_VALIDITY_SQL = column_check_sql("school_phone_number", "phone_num")
DATE_VALIDITY_SQL = column_check_sql("created_date", "date")
BOROUGH_VALIDITY_SQL = column_check_sql("borough", "borough")
SCHOOL_REGION_VALIDITY_SQL = column_check_sql("school_region", "school_region")
SCHOOL_NUMBER_VALIDITY_SQL = column_check_sql("school_number", "school_num")
ADDRESS_NAME_VALIDITY_SQL = column_check_sql("incident_address", "address_name")

_COORD_SEM, _COORD_VAL = chain_expr(["coordinate"])
COORDINATE_VALIDITY_SQL = f"""WITH {ZIPSET_CTE},
vals AS (
    SELECT 'latitude' AS column_name, latitude AS value, count(*)::BIGINT AS rows FROM service_requests GROUP BY latitude
    UNION ALL
    SELECT 'longitude', longitude, count(*)::BIGINT FROM service_requests GROUP BY longitude
),
{_typed_cte('vals')}
SELECT column_name, value, rows, base_type, {_COORD_SEM} AS semantic_type, {_COORD_VAL} AS is_valid FROM typed"""

_ALL = ", ".join(f'"{c}"' for c in REQUEST_COLUMNS)
CELLS_CTE = f"""cells AS (
    SELECT column_name, value FROM (SELECT {_ALL} FROM service_requests)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_ALL}))
)"""

CELL_BASE_TYPES_SQL = f"""WITH {ZIPSET_CTE}, {CELLS_CTE},
vals AS (SELECT value, count(*)::BIGINT AS cells FROM cells GROUP BY value),
{_typed_cte('vals')}
SELECT value, cells, base_type FROM typed"""

_TYPED_CELLS = f"""{ZIPSET_CTE}, {CELLS_CTE},
vals AS (SELECT column_name, value, count(*)::BIGINT AS n FROM cells GROUP BY column_name, value),
{_typed_cte('vals')},
per_type AS (SELECT column_name, base_type, sum(n)::BIGINT AS n FROM typed GROUP BY column_name, base_type),
dominant AS (
    SELECT column_name, base_type AS dominant_base_type, n AS dominant_cells, sum(n) OVER (PARTITION BY column_name) AS cells,
           row_number() OVER (PARTITION BY column_name ORDER BY n DESC,
               CASE base_type WHEN 'int' THEN 0 WHEN 'float' THEN 1 WHEN 'datetime' THEN 2 ELSE 3 END) AS rk
    FROM per_type
)"""

DOMINANT_BASE_TYPE_SQL = f"""WITH {_TYPED_CELLS}
SELECT column_name, cells::BIGINT AS cells, dominant_base_type, dominant_cells FROM dominant WHERE rk = 1"""

_CHAIN_SEM, _CHAIN_VAL = chain_expr(CHAIN)
PROFILE_VALUES_CTE = f"""{_TYPED_CELLS},
profiled AS (
    SELECT t.column_name, t.value, t.n, t.base_type,
           CASE WHEN t.base_type <> d.dominant_base_type THEN 'unknown' ELSE {_CHAIN_SEM} END AS semantic_type,
           CASE WHEN t.base_type <> d.dominant_base_type THEN 'n/a' ELSE {_CHAIN_VAL} END AS is_valid
    FROM typed t JOIN dominant d ON d.column_name = t.column_name AND d.rk = 1
)"""

BASE_TYPE_FREQUENCY_SQL = f"""WITH {PROFILE_VALUES_CTE}
SELECT column_name, base_type, sum(n)::BIGINT AS count,
       100.0 * sum(n) / sum(sum(n)) OVER (PARTITION BY column_name) AS frequency_percentile
FROM profiled GROUP BY column_name, base_type"""

BASE_TYPE_BREAKDOWN_SQL = f"""WITH {PROFILE_VALUES_CTE}
SELECT column_name,
       coalesce(sum(n) FILTER (WHERE base_type = 'int'), 0) / sum(n) AS percent_int,
       coalesce(sum(n) FILTER (WHERE base_type = 'float'), 0) / sum(n) AS percent_float,
       coalesce(sum(n) FILTER (WHERE base_type = 'datetime'), 0) / sum(n) AS percent_datetime,
       coalesce(sum(n) FILTER (WHERE base_type = 'string'), 0) / sum(n) AS percent_string
FROM profiled GROUP BY column_name"""

VALIDITY_STATISTICS_SQL = f"""WITH {PROFILE_VALUES_CTE}
SELECT column_name, semantic_type,
       coalesce(sum(n) FILTER (WHERE is_valid = 'valid'), 0)::BIGINT AS count_valid_semantic,
       coalesce(sum(n) FILTER (WHERE is_valid = 'invalid'), 0)::BIGINT AS count_invalid_semantic,
       coalesce(sum(n) FILTER (WHERE is_valid = 'n/a'), 0)::BIGINT AS count_NA_semantic
FROM profiled GROUP BY column_name, semantic_type"""

MOST_COMMON_VALUE_SQL = f"""WITH {CELLS_CTE},
c AS (SELECT column_name, value, count(*)::BIGINT AS count FROM cells WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS rk FROM c)
SELECT column_name, value, count FROM r WHERE rk = 1"""

REQUEST_QUALITY_SCORECARD_SQL = f"""WITH {PROFILE_VALUES_CTE}
SELECT p.column_name, sum(p.n)::BIGINT AS cells,
       coalesce(sum(p.n) FILTER (WHERE p.value IS NULL), 0) / sum(p.n) AS null_share,
       any_value(d.dominant_base_type) AS dominant_base_type,
       coalesce(sum(p.n) FILTER (WHERE p.is_valid = 'valid'), 0) / sum(p.n) AS valid_share,
       coalesce(sum(p.n) FILTER (WHERE p.is_valid = 'invalid'), 0) / sum(p.n) AS invalid_share,
       count(p.value)::BIGINT AS distinct_values
FROM profiled p JOIN dominant d ON d.column_name = p.column_name AND d.rk = 1
GROUP BY p.column_name"""

_CB_SEM = ("CASE WHEN base_type = 'string' AND value NOT IN ('0 Unspecified', 'Unspecified') "
           "AND regexp_matches(value, '^[0-9]{2} ') THEN 'community_board' ")
_CB_VAL = ("CASE WHEN base_type = 'string' AND value NOT IN ('0 Unspecified', 'Unspecified') "
           "AND regexp_matches(value, '^[0-9]{2} ') THEN CASE WHEN substr(value, 4) IN "
           "('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND') THEN 'valid' ELSE 'invalid' END ")
_STR_SEM, _STR_VAL = chain_expr(["borough", "school_region", "school_num", "address_name"])
CUSTOM_RULE_PROFILE_SQL = f"""WITH {ZIPSET_CTE},
vals AS (SELECT community_board AS value, count(*)::BIGINT AS rows FROM service_requests GROUP BY community_board),
{_typed_cte('vals')}
SELECT value, rows, {_CB_SEM} ELSE {_STR_SEM} END AS semantic_type, {_CB_VAL} ELSE {_STR_VAL} END AS is_valid
FROM typed"""

SELECT_REQUESTED_COLUMNS_SQL = "SELECT unique_key, created_date, borough, latitude FROM service_requests"

POSTAL_CODE_SET_SQL = f"WITH {ZIPSET_CTE} SELECT zip FROM zipset"
