"""Reference SQL (DuckDB dialect) stating what the census jobs return."""

from urbanlens.operators.census import COHORTS
from urbanlens.plans.profiling_sql import ts_expr
from urbanlens.plans.reference_sql import GAZETTEER_CTES

FLAT_CTES = """b AS (SELECT DISTINCT body::JSON AS j FROM census_responses),
g AS (SELECT j, unnest(json_keys(j, '$.data')) AS geo_id FROM b),
t AS (SELECT j, geo_id, unnest(json_keys(j->'data'->geo_id)) AS table_id FROM g),
c AS (SELECT j, geo_id, table_id, unnest(json_keys(j->'data'->geo_id->table_id->'estimate')) AS column_id FROM t),
flat AS (
    SELECT geo_id,
           CASE WHEN contains(geo_id, 'US') THEN regexp_extract(geo_id, '.*US(.*)', 1) ELSE geo_id END AS code,
           table_id, column_id,
           max(TRY_CAST(j->'data'->geo_id->table_id->'estimate'->>column_id AS DOUBLE)) AS estimate,
           max(TRY_CAST(j->'data'->geo_id->table_id->'error'->>column_id AS DOUBLE)) AS error
    FROM c GROUP BY geo_id, table_id, column_id
),
zips AS (SELECT code AS zip, column_id, sum(estimate) AS estimate FROM flat WHERE length(code) = 5 GROUP BY 1, 2)"""

CENSUS_FLATTEN_SQL = f"WITH {FLAT_CTES} SELECT geo_id, code, table_id, column_id, estimate, error FROM flat"

CENSUS_BY_ZIP_SQL = f"WITH {FLAT_CTES} SELECT zip, column_id, estimate FROM zips"

CENSUS_LABELS_SQL = r"""WITH RECURSIVE b AS (SELECT DISTINCT body::JSON AS j FROM census_responses),
t AS (SELECT j, unnest(json_keys(j, '$.tables')) AS table_id FROM b),
k AS (SELECT j, table_id, unnest(json_keys(j->'tables'->table_id->'columns')) AS column_id FROM t),
cols AS (
    SELECT table_id, column_id,
           min(j->'tables'->table_id->'columns'->column_id->>'name') AS name,
           min((j->'tables'->table_id->'columns'->column_id->>'indent')::INTEGER) AS indent
    FROM k GROUP BY 1, 2
),
named AS (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'),
              ':+$', ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS clean,
           (SELECT max(p.column_id) FROM cols p WHERE p.table_id = c.table_id AND p.column_id < c.column_id
              AND p.indent < c.indent) AS parent
    FROM cols c
),
path(table_id, column_id, ancestor, label) AS (
    SELECT table_id, column_id, parent, clean FROM named
    UNION ALL
    SELECT p.table_id, p.column_id, n.parent, n.clean || ' ' || p.label
    FROM path p JOIN named n ON n.table_id = p.table_id AND n.column_id = p.ancestor
)
SELECT n.table_id, n.column_id, n.name, n.indent, p.label
FROM named n JOIN path p ON p.table_id = n.table_id AND p.column_id = n.column_id AND p.ancestor IS NULL"""


def _sum_of(ids):
    quoted = ", ".join(f"'{i}'" for i in ids)
    return f"coalesce(sum(coalesce(estimate, 0)) FILTER (WHERE column_id IN ({quoted})), 0)"


COHORT_CTE = f"""cohorts AS (
    SELECT zip, max(estimate) FILTER (WHERE column_id = 'B01001001') AS total,
           {_sum_of(COHORTS['millennial'])} AS millennial,
           {_sum_of(COHORTS['gen_x'])} AS gen_x,
           {_sum_of(COHORTS['baby_boomers'])} AS baby_boomers
    FROM zips WHERE column_id LIKE 'B01001%' GROUP BY zip
)"""

AGE_COHORTS_SQL = f"""WITH {FLAT_CTES}, {COHORT_CTE}
SELECT zip, total, millennial, gen_x, baby_boomers,
       CASE WHEN millennial + gen_x + baby_boomers = 0 THEN NULL
            ELSE millennial / (millennial + gen_x + baby_boomers) END AS percent_millennial
FROM cohorts"""

ZIPS_BY_INCOME_SQL = f"""WITH {FLAT_CTES},
inc AS (SELECT zip, max(estimate) FILTER (WHERE column_id = 'B19013001') AS income FROM zips GROUP BY zip)
SELECT zip, income, row_number() OVER (ORDER BY income ASC NULLS LAST, zip)::INTEGER AS rank FROM inc"""

HEAT_INCOME_BY_ZIP_SQL = f"""WITH {FLAT_CTES},
cz AS (SELECT zip, sum(estimate) FILTER (WHERE column_id = 'B19013001') AS income,
              sum(estimate) FILTER (WHERE column_id = 'B01001001') AS total_population FROM zips GROUP BY zip),
h AS (SELECT incident_zip AS zip, count(*)::BIGINT AS heating_complaints FROM service_requests
      WHERE lower(complaint_type) LIKE '%heat%' AND incident_zip IS NOT NULL GROUP BY 1)
SELECT h.zip, h.heating_complaints, cz.income, cz.total_population,
       CASE WHEN cz.total_population = 0 THEN NULL ELSE h.heating_complaints / cz.total_population END AS normalized
FROM h JOIN cz ON cz.zip = h.zip"""

NOISE_CTE = f"""{GAZETTEER_CTES},
noise AS (
    SELECT coalesce(g.borough, 'None') AS borough, r.incident_zip, r.created_date
    FROM service_requests r LEFT JOIN gazetteer g ON upper(r.city) = g.name
    WHERE lower(r.complaint_type) LIKE '%noise%'
),
known AS (SELECT * FROM noise WHERE borough <> 'None'),
pop AS (
    SELECT k.borough, sum(z.estimate) AS population
    FROM (SELECT DISTINCT borough, incident_zip FROM known) k
    JOIN zips z ON z.zip = k.incident_zip AND z.column_id = 'B01001001' GROUP BY k.borough
)"""

NOISE_BY_ZIP_AGE_SQL = f"""WITH {FLAT_CTES}, {COHORT_CTE}, {NOISE_CTE},
cnt AS (SELECT borough, incident_zip AS zip, count(*)::BIGINT AS complaints FROM known
        WHERE incident_zip IS NOT NULL GROUP BY 1, 2)
SELECT cnt.borough, cnt.zip, cnt.complaints, c.millennial, c.gen_x, c.baby_boomers,
       CASE WHEN c.millennial + c.gen_x + c.baby_boomers = 0 THEN NULL
            ELSE c.millennial / (c.millennial + c.gen_x + c.baby_boomers) END AS percent_millennial,
       CASE WHEN c.millennial + c.gen_x + c.baby_boomers = 0 THEN NULL
            ELSE cnt.complaints / (c.millennial + c.gen_x + c.baby_boomers) END AS normalized
FROM cnt JOIN cohorts c ON c.zip = cnt.zip"""

BOROUGH_POPULATION_SQL = f"WITH {FLAT_CTES}, {NOISE_CTE} SELECT borough, population FROM pop"

_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"

MONTHLY_NOISE_PER_CAPITA_SQL = f"""WITH {FLAT_CTES}, {NOISE_CTE},
m AS (SELECT borough, month({ts_expr('created_date')})::INTEGER AS month FROM known),
cnt AS (SELECT borough, month, count(*)::BIGINT AS complaints FROM m WHERE month IS NOT NULL GROUP BY 1, 2)
SELECT cnt.borough, cnt.month, {_MONTHS}[cnt.month] AS month_label, cnt.complaints, pop.population,
       CASE WHEN pop.population = 0 THEN NULL ELSE cnt.complaints / pop.population END AS proportion
FROM cnt JOIN pop ON pop.borough = cnt.borough"""

MONTHLY_HEAT_BY_BOROUGH_SQL = f"""WITH {GAZETTEER_CTES},
h AS (
    SELECT coalesce(g.borough, 'None') AS borough, month({ts_expr('r.created_date')})::INTEGER AS month
    FROM service_requests r LEFT JOIN gazetteer g ON upper(r.city) = g.name
    WHERE lower(r.complaint_type) LIKE '%heat%'
)
SELECT CASE borough WHEN 'STATEN ISLAND' THEN 'Staten Island' ELSE upper(substr(borough, 1, 1)) || lower(substr(borough, 2)) END
       AS borough, month, {_MONTHS}[month] AS month_label, count(*)::BIGINT AS complaints
FROM h WHERE borough <> 'None' AND month IS NOT NULL GROUP BY ALL"""
