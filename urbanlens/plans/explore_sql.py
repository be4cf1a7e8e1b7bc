"""Reference SQL (DuckDB dialect) stating what the exploration jobs return."""

from urbanlens.plans.profiling_sql import INT_RE, FLOAT_RE, num_expr, ts_expr
from urbanlens.plans.reference_sql import GAZETTEER_CTES, HEAT_CTES
from urbanlens.schema import REQUEST_COLUMNS

_TS = ts_expr("created_date")

REQUEST_DATE_PARTS_SQL = f"""WITH t AS (SELECT unique_key, {_TS} AS created FROM service_requests)
SELECT unique_key, created, year(created)::INTEGER AS year, dayofyear(created)::INTEGER AS day_of_year,
       day(created)::INTEGER AS day_of_month, hour(created)::INTEGER AS hour FROM t"""

COUNTS_BY_DAY_OF_YEAR_SQL = f"""WITH t AS (SELECT {_TS} AS created FROM service_requests WHERE complaint_type = 'HEATING')
SELECT dayofyear(created)::INTEGER AS day_of_year, count(*)::BIGINT AS complaints FROM t
WHERE created IS NOT NULL GROUP BY 1"""

COUNTS_BY_DAY_OF_MONTH_SQL = f"""WITH t AS (SELECT {_TS} AS created FROM service_requests)
SELECT day(created)::INTEGER AS day_of_month, count(*)::BIGINT AS requests FROM t WHERE created IS NOT NULL GROUP BY 1"""

COUNTS_BY_HOUR_SQL = f"""WITH t AS (SELECT {_TS} AS created FROM service_requests)
SELECT hour(created)::INTEGER AS hour, count(*)::BIGINT AS requests FROM t WHERE created IS NOT NULL GROUP BY 1"""

NULL_FRACTION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN \"{c}\" IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM service_requests"
    for c in REQUEST_COLUMNS)

VALUE_SHARE_SQL = """SELECT borough, count(*)::BIGINT AS count,
       count(*)::DOUBLE / (SELECT count(*) FROM service_requests) AS share
FROM service_requests WHERE borough IS NOT NULL GROUP BY borough"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT complaint_type FROM service_requests"

BOROUGH_CROSSTAB_SQL = f"""WITH {GAZETTEER_CTES},
t AS (SELECT coalesce(g.borough, 'None') AS inferred_borough, r.borough AS original_borough
      FROM service_requests r LEFT JOIN gazetteer g ON upper(r.city) = g.name WHERE r.borough IS NOT NULL),
a AS (SELECT DISTINCT inferred_borough FROM t), b AS (SELECT DISTINCT original_borough FROM t),
c AS (SELECT inferred_borough, original_borough, count(*) AS n FROM t GROUP BY ALL)
SELECT a.inferred_borough, b.original_borough, coalesce(c.n, 0)::BIGINT AS count
FROM a CROSS JOIN b LEFT JOIN c ON c.inferred_borough = a.inferred_borough AND c.original_borough = b.original_borough"""

GROUP_NON_NULL_COUNTS_SQL = ("SELECT complaint_type, " + ", ".join(
    f'count("{c}")::BIGINT AS "{c}"' for c in REQUEST_COLUMNS if c != "complaint_type")
    + " FROM service_requests WHERE complaint_type IS NOT NULL GROUP BY complaint_type")

_LAT = num_expr("latitude")
LATITUDE_HISTOGRAM_SQL = f"""WITH v AS (
    SELECT {_LAT} AS x FROM service_requests
    WHERE (regexp_matches(latitude, '{INT_RE}') OR regexp_matches(latitude, '{FLOAT_RE}'))
), f AS (SELECT x FROM v WHERE NOT isnan(x) AND NOT isinf(x)),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM f),
c AS (SELECT CASE WHEN m.w > 0 THEN least(floor((x - m.lo) / m.w), 9) ELSE 0 END::INTEGER AS bin, count(*) AS n
      FROM f, m GROUP BY 1)
SELECT b.bin::INTEGER AS bin, CASE WHEN m.w > 0 THEN m.lo + b.bin * m.w ELSE m.lo END AS lower,
       CASE WHEN m.w > 0 AND b.bin < 9 THEN m.lo + (b.bin + 1) * m.w ELSE m.hi END AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM range(10) b(bin) CROSS JOIN m LEFT JOIN c ON c.bin = b.bin WHERE m.lo IS NOT NULL"""

YEAR_BUILT_HISTOGRAM_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES},
f AS (SELECT year_built::DOUBLE AS x FROM lots WHERE year_built >= 1880),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 136 AS w FROM f),
c AS (SELECT CASE WHEN m.w > 0 THEN least(floor((x - m.lo) / m.w), 135) ELSE 0 END::INTEGER AS bin, count(*) AS n
      FROM f, m GROUP BY 1)
SELECT b.bin::INTEGER AS bin, CASE WHEN m.w > 0 THEN m.lo + b.bin * m.w ELSE m.lo END AS lower,
       CASE WHEN m.w > 0 AND b.bin < 135 THEN m.lo + (b.bin + 1) * m.w ELSE m.hi END AS upper,
       coalesce(c.n, 0)::BIGINT AS buildings
FROM range(136) b(bin) CROSS JOIN m LEFT JOIN c ON c.bin = b.bin WHERE m.lo IS NOT NULL"""

TOP_ADDRESSES_SQL = """WITH c AS (SELECT address, count(*)::BIGINT AS count FROM buildings WHERE address IS NOT NULL GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY count DESC, address)::INTEGER AS rank, address, count FROM c)
SELECT rank, address, count,
       round((SELECT count(*) FILTER (WHERE address IS NULL)::DECIMAL(38, 10) / count(*) FROM buildings), 2)::DOUBLE
       AS null_share
FROM r WHERE rank <= 10"""

TABLE_SHAPE_SQL = f"""SELECT (SELECT count(*) FROM service_requests)::BIGINT AS rows, {len(REQUEST_COLUMNS)}::INTEGER AS columns,
       min(year_built) FILTER (WHERE year_built > 0)::INTEGER AS min_year_built,
       max(year_built) FILTER (WHERE year_built > 0)::INTEGER AS max_year_built FROM buildings"""

_ALL = ", ".join(f'"{c}"' for c in REQUEST_COLUMNS)
FILTER_HEAT_COMPLAINTS_SQL = f"SELECT {_ALL} FROM service_requests WHERE complaint_type LIKE '%HEAT%'"
FILTER_NOISE_COMPLAINTS_SQL = f"SELECT {_ALL} FROM service_requests WHERE lower(complaint_type) LIKE '%noise%'"

LOOKUP_REQUEST_BY_KEY_SQL = f"""SELECT {_ALL} FROM service_requests
WHERE unique_key = (SELECT unique_key FROM service_requests LIMIT 1)"""
