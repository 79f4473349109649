"""DuckDB SQL equivalents of the plans in ``incremental``."""

from ordersieve.plans.shared_sql import (
    NON_KEY_FIELDS,
    FIELDS,
    IS_INPUT_FILE,
    KEY_FIELDS,
    LATEST_FIRST,
    ORDERS_CTES,
    RESENDS_CTE,
    render_for_each,
)

UPSERT_RESENT_ORDERS = f"""
WITH {ORDERS_CTES}, {RESENDS_CTE},
candidates AS (
    SELECT * EXCLUDE (valid_rows), false AS resent FROM latest
    UNION ALL
    SELECT *, true FROM valid_resends)
SELECT {FIELDS}, source_file, arrived_at,
    CASE WHEN NOT resent THEN 'kept' WHEN bool_and(resent) OVER (PARTITION BY {KEY_FIELDS}) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY {KEY_FIELDS} ORDER BY arrived_at DESC, resent, {LATEST_FIRST}) = 1"""

REPLACE_RESENT_FILES = f"""
WITH {ORDERS_CTES}, {RESENDS_CTE},
files AS (
    SELECT source_file, resent_at,
        CASE WHEN resent_at IS NULL THEN 'untouched' WHEN first_at IS NULL THEN 'added'
            WHEN resent_at > first_at THEN 'replaced' ELSE 'stale' END AS outcome
    FROM (SELECT source_file, max(arrived_at) AS first_at FROM order_rows GROUP BY 1)
    FULL JOIN (SELECT source_file, max(arrived_at) AS resent_at FROM order_resends GROUP BY 1)
        USING (source_file)),
applied AS (
    SELECT source_file, resent_at AS arrived_at FROM files WHERE outcome IN ('added', 'replaced')),
keys_after AS (
    SELECT * FROM file_keys ANTI JOIN applied USING (source_file)
    UNION
    SELECT source_file, {KEY_FIELDS} FROM valid_resends JOIN applied USING (source_file, arrived_at)),
compared AS (
    SELECT * FROM (SELECT *, true AS had FROM file_keys)
    FULL JOIN (SELECT *, true AS has FROM keys_after) USING (source_file, {KEY_FIELDS}))
SELECT source_file, outcome, count(had) AS rows_before, count(has) AS rows_after,
    count(had) FILTER (has IS NULL) AS keys_gone, count(has) FILTER (had IS NULL) AS keys_new
FROM files LEFT JOIN compared USING (source_file)
GROUP BY source_file, outcome"""

PURGE_REMOVED_FILES = f"""
WITH {ORDERS_CTES},
gone AS (
    SELECT file_name FROM watch_state EXCEPT SELECT file_name FROM input_files WHERE {IS_INPUT_FILE}),
marked AS (
    SELECT *, bool_and(removed) OVER (PARTITION BY {KEY_FIELDS}) AS lost
    FROM (SELECT *, source_file IN (FROM gone) AS removed FROM file_keys))
SELECT source_file, removed, count(*) AS rows_before, count(*) FILTER (NOT removed) AS rows_after,
    count(*) FILTER (lost) AS keys_lost
FROM marked GROUP BY source_file, removed"""

RESEND_CHANGES = f"""
WITH {ORDERS_CTES}, {RESENDS_CTE},
steps AS (
    SELECT source_file, arrived_at AS later_at,
        lag(arrived_at) OVER (PARTITION BY source_file ORDER BY arrived_at) AS earlier_at
    FROM (
        SELECT source_file, arrived_at FROM order_rows
        UNION SELECT source_file, arrived_at FROM order_resends)
    QUALIFY earlier_at IS NOT NULL),
contents AS (
    SELECT * FROM (
        SELECT * FROM valid ANTI JOIN order_resends USING (source_file, arrived_at)
        UNION ALL SELECT * FROM valid_resends)
    QUALIFY row_number() OVER (
        PARTITION BY source_file, arrived_at, {KEY_FIELDS} ORDER BY line_no DESC) = 1),
a AS (SELECT * FROM contents JOIN steps USING (source_file) WHERE arrived_at = earlier_at),
b AS (SELECT * FROM contents JOIN steps USING (source_file) WHERE arrived_at = later_at)
SELECT source_file, later_at AS arrived_at, {KEY_FIELDS},
    CASE WHEN a.line_no IS NULL THEN 'insert' WHEN b.line_no IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    list_filter(
        [{render_for_each(NON_KEY_FIELDS, "CASE WHEN change = 'update' AND a.@ IS DISTINCT FROM b.@ THEN '@' END")}],
        lambda name: name IS NOT NULL) AS changed_fields
FROM a FULL JOIN b USING (source_file, later_at, {KEY_FIELDS})
WHERE change <> 'update' OR len(changed_fields) > 0"""

QUARANTINE_RESOLUTION = f"""
WITH {ORDERS_CTES}, {RESENDS_CTE},
earliest AS (
    SELECT {KEY_FIELDS}, arrived_at AS match_at, source_file AS match_by
    FROM (SELECT * FROM valid UNION ALL SELECT * FROM valid_resends)
    QUALIFY row_number() OVER (PARTITION BY {KEY_FIELDS} ORDER BY arrived_at, source_file) = 1)
SELECT source_file, line_no,
    CASE WHEN order_date IS NULL
            OR (order_id <> '' AND product_id <> '' AND customer_id <> '') IS NOT TRUE THEN 'no_key'
        WHEN match_at <= arrived_at THEN 'covered' WHEN match_at > arrived_at THEN 'mended'
        ELSE 'open' END AS resolution,
    CASE WHEN resolution = 'mended' THEN match_at END AS mended_at,
    CASE WHEN resolution = 'mended' THEN match_by END AS mended_by
FROM judged LEFT JOIN earliest USING ({KEY_FIELDS}) WHERE NOT is_valid"""
