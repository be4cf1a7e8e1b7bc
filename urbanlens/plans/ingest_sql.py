"""Reference SQL (DuckDB dialect) stating what the batch ingestion jobs return."""

from urbanlens.plans.profiling_sql import FLOAT_RE, INT_RE, num_expr, ts_expr
from urbanlens.schema import REDUCED_COLUMNS, REQUEST_COLUMNS

_ALL = ", ".join(f'"{c}"' for c in REQUEST_COLUMNS)
_REST = [c for c in REQUEST_COLUMNS if c != "status"]
_ORDER = ", ".join([f"{ts_expr('closed_date')} DESC NULLS LAST", "status DESC NULLS LAST"]
                   + [f'"{c}" DESC NULLS LAST' for c in _REST])

MERGE_REQUEST_VERSIONS_SQL = f"""WITH u AS (SELECT {_ALL} FROM requests_2009 UNION ALL SELECT {_ALL} FROM service_requests),
r AS (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_ORDER}) AS rk FROM u)
SELECT {_ALL} FROM r WHERE rk = 1"""


def _number(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{INT_RE}') OR regexp_matches({c}, '{FLOAT_RE}') "
            f"THEN {num_expr(c)} END AS {c}")


TYPED_REQUESTS_SQL = f"""SELECT CASE WHEN regexp_matches(unique_key, '^[0-9]+$') THEN TRY_CAST(unique_key AS BIGINT) END AS unique_key,
       {ts_expr('created_date')} AS created_date, {ts_expr('closed_date')} AS closed_date,
       {ts_expr('due_date')} AS due_date, complaint_type, incident_zip, borough,
       {_number('latitude')}, {_number('longitude')}, {_number('x_coordinate')}, {_number('y_coordinate')}
FROM service_requests"""

REDUCE_REQUESTS_SQL = "SELECT " + ", ".join(REDUCED_COLUMNS) + " FROM service_requests"

APPEND_REQUEST_EXTRACTS_SQL = f"SELECT {_ALL} FROM requests_2009 UNION ALL SELECT {_ALL} FROM service_requests"

COMPACT_REQUEST_FILES_SQL = f"SELECT {_ALL} FROM service_requests"
