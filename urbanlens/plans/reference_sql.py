"""Reference SQL (DuckDB dialect) stating what the linkage and study jobs return.

Each constant is a complete query over views named after the tables (``service_requests``,
``buildings``, ``neighborhood_lines``, ...). Tests run them in DuckDB and compare with the Spark jobs.
Shared pieces are common table expressions composed into the full queries below.
"""

# ASCII white space at either end of a value.
WS_EDGES = r"'^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$'"

GAZETTEER_CTES = f"""
gz_fields AS (
    SELECT string_split(line, ',') AS f FROM neighborhood_lines
),
gz_listed AS (
    SELECT upper(regexp_replace(f[1], {WS_EDGES}, '', 'g')) AS borough, unnest(f[2:]) AS raw_name
    FROM gz_fields WHERE len(f) > 1
),
gz_entries AS (
    SELECT upper(regexp_replace(raw_name, {WS_EDGES}, '', 'g')) AS name, borough FROM gz_listed
    UNION ALL SELECT DISTINCT b AS name, b AS borough
    FROM (SELECT upper(regexp_replace(f[1], {WS_EDGES}, '', 'g')) AS b FROM gz_fields)
    UNION ALL SELECT 'NEW YORK' AS name, 'MANHATTAN' AS borough
),
gz_ranked AS (
    SELECT name, borough, row_number() OVER (
        PARTITION BY name
        ORDER BY CASE borough WHEN 'QUEENS' THEN 1 WHEN 'BROOKLYN' THEN 2 WHEN 'MANHATTAN' THEN 3
                 WHEN 'STATEN ISLAND' THEN 4 WHEN 'BRONX' THEN 5 ELSE 6 END, borough) AS rk
    FROM gz_entries WHERE name <> '' AND borough <> ''
),
gazetteer AS (
    SELECT name, borough FROM gz_ranked WHERE rk = 1
)"""

HEAT_CTES = f"""
heat AS (
    SELECT r.unique_key, r.complaint_type, coalesce(g.borough, 'None') AS borough,
           CASE WHEN r.incident_address IS NULL OR r.incident_address = '' THEN NULL
                ELSE regexp_replace(upper(r.incident_address), {WS_EDGES}, '', 'g') END AS address
    FROM service_requests r LEFT JOIN gazetteer g ON upper(r.city) = g.name
    WHERE r.complaint_type LIKE '%HEAT%'
),
lots AS (
    SELECT bbl,
           CASE WHEN address IS NULL OR address = '' THEN NULL
                ELSE regexp_replace(upper(address), {WS_EDGES}, '', 'g') END AS address,
           year_built, zip_code,
           CASE borough WHEN 'MN' THEN 'MANHATTAN' WHEN 'BX' THEN 'BRONX' WHEN 'BK' THEN 'BROOKLYN'
                        WHEN 'QN' THEN 'QUEENS' WHEN 'SI' THEN 'STATEN ISLAND' END AS borough
    FROM buildings WHERE year_built > 0
),
linked AS (
    SELECT h.unique_key, h.address, h.borough, l.bbl, l.year_built
    FROM heat h JOIN lots l ON h.address = l.address AND h.borough = l.borough
)"""

NEIGHBORHOOD_GAZETTEER_SQL = f"WITH {GAZETTEER_CTES} SELECT name, borough FROM gazetteer"

CITY_TO_BOROUGH_SQL = f"""WITH {GAZETTEER_CTES}
SELECT r.city, count(*)::BIGINT AS rows, coalesce(any_value(g.borough), 'None') AS borough
FROM service_requests r LEFT JOIN gazetteer g ON upper(r.city) = g.name
GROUP BY r.city"""

CLEAN_HEAT_COMPLAINTS_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT unique_key, complaint_type, borough, address FROM heat"""

CLEAN_BUILDINGS_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT bbl, address, year_built, zip_code, borough FROM lots"""

LINK_REQUESTS_TO_BUILDINGS_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT unique_key, address, borough, bbl, year_built FROM linked"""

REQUESTS_WITH_BUILDING_AGE_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT h.unique_key, h.address, h.borough, l.bbl, l.year_built
FROM heat h LEFT JOIN lots l ON h.address = l.address AND h.borough = l.borough"""

BUILDINGS_BY_YEAR_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT year_built, count(*)::BIGINT AS total FROM lots GROUP BY year_built"""

COMPLAINTS_BY_YEAR_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT year_built, count(*)::BIGINT AS complaints FROM linked GROUP BY year_built"""

HEATING_COMPLAINTS_BY_BUILDING_AGE_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}
SELECT t.year_built, t.total, c.complaints
FROM (SELECT year_built, count(*)::BIGINT AS total FROM lots GROUP BY year_built) t
JOIN (SELECT year_built, count(*)::BIGINT AS complaints FROM linked GROUP BY year_built) c USING (year_built)"""

BUILDING_LINK_LOSS_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES},
j AS (SELECT h.unique_key, l.bbl FROM heat h LEFT JOIN lots l ON h.address = l.address AND h.borough = l.borough)
SELECT (SELECT count(*) FROM heat)::BIGINT AS complaints,
       (SELECT count(*) FROM lots)::BIGINT AS buildings,
       (SELECT count(*) FROM linked)::BIGINT AS joined,
       (SELECT count(*) FROM j WHERE bbl IS NULL)::BIGINT AS unmatched,
       CASE WHEN (SELECT count(*) FROM heat) = 0 THEN NULL
            ELSE (SELECT count(*) FROM linked)::DOUBLE / (SELECT count(*) FROM heat) - 1 END AS change"""

NEWEST_CTES = """
newest_ranked AS (
    SELECT borough, address, bbl, year_built,
           row_number() OVER (PARTITION BY borough, address ORDER BY year_built DESC, bbl) AS rk
    FROM lots WHERE borough IS NOT NULL AND address IS NOT NULL
),
newest AS (SELECT borough, address, bbl, year_built FROM newest_ranked WHERE rk = 1),
rate AS (
    SELECT n.year_built, b.buildings, count(*)::BIGINT AS complaints,
           count(*)::DOUBLE / b.buildings AS complaints_per_building
    FROM heat h JOIN newest n ON h.address = n.address AND h.borough = n.borough
    JOIN (SELECT year_built, count(*)::BIGINT AS buildings FROM newest GROUP BY year_built) b
      ON b.year_built = n.year_built
    WHERE h.complaint_type = 'HEATING'
    GROUP BY n.year_built, b.buildings
)"""

NEWEST_BUILDING_PER_ADDRESS_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}, {NEWEST_CTES}
SELECT borough, address, bbl, year_built FROM newest"""

HEATING_RATE_BY_BUILDING_AGE_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}, {NEWEST_CTES}
SELECT year_built, buildings, complaints, complaints_per_building FROM rate"""

ERA_RATE_COMPARISON_SQL = f"""WITH {GAZETTEER_CTES}, {HEAT_CTES}, {NEWEST_CTES},
m AS (
    SELECT avg(complaints_per_building) FILTER (WHERE year_built < 1900) AS mean_before_1900,
           avg(complaints_per_building) FILTER (WHERE year_built < 1975) AS mean_before_1975,
           avg(complaints_per_building) FILTER (WHERE year_built >= 1975) AS mean_from_1975
    FROM rate
)
SELECT *, CASE WHEN mean_from_1975 = 0 THEN NULL ELSE mean_before_1975 / mean_from_1975 END AS ratio FROM m"""

FILL_MISSING_BOROUGH_SQL = f"""WITH {GAZETTEER_CTES}
SELECT r.unique_key, r.city, r.borough,
       CASE WHEN upper(r.borough) IN ('MANHATTAN', 'BRONX', 'BROOKLYN', 'QUEENS', 'STATEN ISLAND')
            THEN upper(r.borough) ELSE coalesce(g.borough, 'None') END AS filled_borough
FROM service_requests r LEFT JOIN gazetteer g ON upper(r.city) = g.name"""
