"""DuckDB SQL reference queries for the ``streams`` whose final results don't depend on batching."""

from ordersieve.plans.shared_sql import (
    ARRIVAL_DAY,
    FIELDS,
    KEY_FIELDS,
    LATEST_FIRST,
    ORDERS_CTES,
    RESENDS_CTE,
)

STREAM_ROUTE_ROWS = f"""
WITH {ORDERS_CTES}
SELECT source_file, line_no, {FIELDS}, CASE WHEN is_valid THEN 'valid' ELSE 'invalid' END AS route
FROM judged"""

STREAM_CURRENT_ORDERS = f"""
WITH {ORDERS_CTES}, {RESENDS_CTE}
SELECT {FIELDS}, source_file, line_no, arrived_at
FROM (SELECT *, false AS resent FROM valid UNION ALL SELECT *, true FROM valid_resends)
QUALIFY row_number() OVER (PARTITION BY {KEY_FIELDS} ORDER BY {LATEST_FIRST}, resent DESC) = 1"""

STREAM_HOURLY_QUALITY = f"""
WITH {ORDERS_CTES}
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS window_start, count(*) AS raw_rows,
    count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND {ARRIVAL_DAY} - order_date > 7) AS late_rows,
    coalesce(sum(sales) FILTER (is_valid AND isfinite(sales)), 0) AS valid_sales
FROM judged GROUP BY window_start"""

STREAM_WATCH_STATE = """
SELECT file_name, min(polled_at) AS first_seen, max(polled_at) AS last_seen,
    arg_max(mtime, polled_at) AS mtime, arg_max(ctime, polled_at) AS ctime,
    arg_max(size, polled_at) AS size, count(DISTINCT polled_at) AS polls,
    count(DISTINCT (mtime, ctime, size)) AS signatures,
    max(polled_at) = (SELECT max(polled_at) FROM folder_polls) AS present
FROM folder_polls GROUP BY file_name"""
