"""Reference SQL (DuckDB dialect) stating what the jobs on trends, value formats and column rules return."""

from urbanlens.plans.profiling_sql import CELLS_CTE, RULES, ZIPSET_CTE, base_type_expr, int_expr, num_expr, ts_expr
from urbanlens.plans.reference_sql import GAZETTEER_CTES

DAILY_HEAT_TRENDS_SQL = f"""WITH {GAZETTEER_CTES},
r AS (SELECT city, complaint_type, created_date FROM requests_2009 UNION ALL SELECT city, complaint_type, created_date FROM service_requests),
heat AS (SELECT g.borough, {ts_expr('created_date')} AS created FROM r JOIN gazetteer g ON upper(r.city) = g.name
    WHERE lower(complaint_type) LIKE '%heat%'),
counted AS (SELECT borough, created::DATE AS day, count(*) AS n FROM heat
    WHERE created BETWEEN TIMESTAMP '2009-01-01 00:00:00' AND TIMESTAMP '2017-01-01 00:00:00' GROUP BY ALL),
days AS (SELECT unnest(range((SELECT min(day) FROM counted), (SELECT max(day) FROM counted) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day),
filled AS (SELECT b.borough, d.day, coalesce(c.n, 0)::BIGINT AS complaints
    FROM (SELECT DISTINCT borough FROM counted) b CROSS JOIN days d LEFT JOIN counted c ON c.borough = b.borough AND c.day = d.day),
trended AS (SELECT *, CASE WHEN count(*) OVER w = 365 THEN avg(complaints) OVER w END AS trend FROM filled
    WINDOW w AS (PARTITION BY borough ORDER BY day RANGE BETWEEN INTERVAL 182 DAYS PRECEDING AND INTERVAL 182 DAYS FOLLOWING)),
seasonal AS (SELECT *, avg(complaints - trend) OVER (PARTITION BY borough, month(day)) AS season FROM trended),
parted AS (SELECT *, complaints - trend - season AS remainder FROM seasonal)
SELECT *, abs(remainder) > 3 * stddev_samp(remainder) OVER (PARTITION BY borough) AS unusual FROM parted"""

_SHORT = "regexp_replace(regexp_replace(regexp_replace(full_format, '9+', '9', 'g'), 'A+', 'A', 'g'), 'a+', 'a', 'g')"


def _usual_share(fmt: str) -> str:
    """The share of a column's cells in its ten most frequent formats."""
    return f"""SELECT column_name, sum(n) / any_value(total) AS usual FROM (
        SELECT column_name, count(*) AS n, sum(count(*)) OVER (PARTITION BY column_name) AS total,
            row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS place
        FROM formats GROUP BY column_name, {fmt}) WHERE place <= 10 GROUP BY column_name"""


COLUMN_VALUE_FORMATS_SQL = f"""WITH {CELLS_CTE},
fulls AS (SELECT column_name, value, translate(value, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz',
    '{"9" * 10 + "A" * 26 + "a" * 26}') AS full_format FROM cells WHERE value IS NOT NULL),
formats AS (SELECT *, {_SHORT} AS short_format FROM fulls),
f AS ({_usual_share('full_format')}), s AS ({_usual_share('short_format')}),
named AS (SELECT column_name, value, CASE WHEN f.usual >= 0.95 THEN full_format WHEN s.usual >= 0.95 THEN short_format ELSE '*' END AS format
    FROM formats JOIN f USING (column_name) JOIN s USING (column_name)),
counted AS (SELECT column_name, format, count(*)::BIGINT AS cells, min(value) AS example FROM named GROUP BY ALL)
SELECT column_name, format, cells, cells / sum(cells) OVER c AS share, example, cells / sum(cells) OVER c < 0.01 AS suspect
FROM counted WINDOW c AS (PARTITION BY column_name)"""

_COLUMN_RULES = {
    "incident_zip": "zip", "school_phone_number": "phone_num", "latitude": "coordinate", "longitude": "coordinate",
    "created_date": "date", "closed_date": "date", "due_date": "date", "borough": "borough", "park_borough": "borough",
    "school_region": "school_region", "school_number": "school_num", "incident_address": "address_name",
}


def _judged(column: str, rule: str) -> str:
    match, valid = RULES[rule]
    return f"""SELECT '{column}' AS column_name, '{rule}' AS rule, value, n, CASE
        WHEN value IS NULL OR value IN ('', 'Unspecified', 'N/A') THEN 'missing'
        WHEN NOT coalesce({match}, false) THEN 'unmatched' WHEN coalesce({valid}, false) THEN 'valid' ELSE 'invalid' END AS verdict
    FROM typed WHERE column_name = '{column}'"""


PROFILE_BY_COLUMN_RULES_SQL = f"""WITH {ZIPSET_CTE}, {CELLS_CTE},
counted AS (SELECT column_name, value, count(*) AS n FROM cells WHERE column_name IN {tuple(_COLUMN_RULES)} GROUP BY ALL),
timed AS (SELECT *, {ts_expr('value')} AS ts FROM counted),
based AS (SELECT *, {base_type_expr('value', 'ts')} AS base_type FROM timed),
typed AS (SELECT *, CASE WHEN base_type = 'int' THEN {int_expr('value')} END AS iv, {num_expr('value')} AS num,
    base_type = 'int' AND coalesce({int_expr('value')} IN (SELECT zip FROM zipset), false) AS member FROM based),
judged AS ({" UNION ALL ".join(_judged(c, r) for c, r in _COLUMN_RULES.items())}),
offenders AS (SELECT column_name, value FROM judged WHERE verdict IN ('invalid', 'unmatched')
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1)
SELECT j.column_name, j.rule, {", ".join(f"coalesce(sum(n) FILTER (verdict = '{v}'), 0)::BIGINT AS {v}" for v in ("missing", "valid", "invalid", "unmatched"))},
    any_value(o.value) AS top_offender
FROM judged j LEFT JOIN offenders o USING (column_name) GROUP BY ALL"""
