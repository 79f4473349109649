"""DuckDB SQL reference queries for ``watching``."""

from ordersieve.plans.shared_sql import MANIFEST, WORK_SET_CTES

_POLL_EVENTS_CTES = """
polls AS (
    SELECT polled_at, lag(polled_at) OVER (ORDER BY polled_at) AS previous
    FROM (SELECT DISTINCT polled_at FROM folder_polls)),
later AS (SELECT * FROM polls JOIN folder_polls USING (polled_at) WHERE previous IS NOT NULL),
earlier AS (
    SELECT polls.polled_at, file_name, mtime, ctime, size
    FROM polls JOIN folder_polls ON folder_polls.polled_at = previous),
poll_events AS (
    SELECT polled_at, file_name,
        CASE WHEN earlier.size IS NULL THEN 'added' WHEN later.size IS NULL THEN 'removed'
            WHEN earlier.mtime <> later.mtime OR earlier.ctime <> later.ctime
                OR earlier.size <> later.size THEN 'changed' END AS change,
        earlier.size AS old_size, later.size AS new_size
    FROM earlier FULL JOIN later USING (polled_at, file_name)
    WHERE change IS NOT NULL)"""

LOAD_WATCH_STATE = f"WITH {MANIFEST} SELECT * FROM saved"

MANIFEST_DIFF = f"WITH {MANIFEST} SELECT * FROM changes"

WATCHER_WORK_SET = f"WITH {MANIFEST}, {WORK_SET_CTES} SELECT * FROM work_set"

FILE_CHANGE_EVENTS = f"WITH {_POLL_EVENTS_CTES} SELECT * FROM poll_events"

WATCHER_POLL_DECISIONS = f"""
WITH {_POLL_EVENTS_CTES},
listed AS (
    SELECT polled_at, count(*) AS listed_files, sum(size) AS listed_bytes
    FROM folder_polls GROUP BY polled_at),
decided AS (
    SELECT polled_at,
        count(*) FILTER (change = 'added') AS added_files,
        count(*) FILTER (change = 'changed') AS changed_files,
        count(*) FILTER (change = 'removed') AS removed_files,
        sum(new_size) AS new_bytes,
        CASE WHEN previous IS NULL THEN 'baseline'
            WHEN added_files + changed_files > 0 THEN 'incremental'
            WHEN removed_files > 0 THEN 'full' ELSE 'skip' END AS action
    FROM polls LEFT JOIN poll_events USING (polled_at) GROUP BY polled_at, previous)
SELECT polled_at, action, listed_files, added_files, changed_files, removed_files,
    CASE action WHEN 'full' THEN listed_files ELSE added_files + changed_files END AS work_files,
    CAST(CASE action WHEN 'full' THEN listed_bytes ELSE coalesce(new_bytes, 0) END AS BIGINT)
        AS work_bytes
FROM decided JOIN listed USING (polled_at)"""
