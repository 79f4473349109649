"""DuckDB SQL reference queries for ``runs``."""

from ordersieve.plans.shared_sql import (
    COUNT_FIELDS,
    FOLDER_CTES,
    IS_INPUT_FILE,
    KEY_FIELDS,
    MANIFEST,
    WORK_SET_CTES,
    render_for_each,
    file_counts_sql,
    folder,
    clean_dataset_sql,
)

_INPUT_SELECTION_CTES = r"""
modes AS (
    SELECT request_id, paths,
        CASE WHEN paths <> '' THEN 'list' WHEN asked <> '' THEN 'glob' ELSE 'default' END
            AS chosen_by,
        CASE WHEN asked <> '' THEN string_split(asked, '/')[-1] ELSE '*.csv' END AS pattern
    FROM (
        SELECT request_id,
            regexp_replace(file_list, '^\s+|\s+$', '', 'g') AS paths,
            regexp_replace(file_glob, '^\s+|\s+$', '', 'g') AS asked
        FROM run_requests)),
selection AS (
    SELECT *, file_name IN (SELECT file_name FROM input_files) AS listed FROM (
        SELECT request_id, generate_subscripts(kept, 1) AS position,
            string_split(unnest(kept), '/')[-1] AS file_name
        FROM (
            SELECT *, list_filter(string_split(paths, ':'), lambda p: regexp_matches(p, '\S'))
                AS kept
            FROM modes WHERE chosen_by = 'list')
        UNION ALL
        SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY file_name), file_name
        FROM modes JOIN input_files
            ON file_name GLOB pattern AND (pattern LIKE '.%' OR file_name NOT LIKE '.%')
        WHERE chosen_by <> 'list'))"""

_TOTAL_COUNT_EXPRS = """
    CAST(coalesce(sum(rows_in_dataset), 0) AS BIGINT) AS raw_rows,
    CAST(coalesce(sum(valid_rows_before_dedup), 0) AS BIGINT) AS valid_rows_before_dedup,
    CAST(coalesce(sum(final_rows_after_cleaning), 0) AS BIGINT) AS clean_rows,
    CAST(coalesce(sum(invalid_rows_detected), 0) AS BIGINT) AS invalid_rows,
    CAST(coalesce(sum(duplicate_rows_detected), 0) AS BIGINT) AS duplicate_rows"""

DAILY_FULL_RUN = f"""
WITH {FOLDER_CTES}
SELECT '20260401_050000' AS run_id, *, 'SUCCESS' AS status FROM counts"""

RUN_SUMMARY = f"WITH {FOLDER_CTES} SELECT count(*) AS reported_files, {_TOTAL_COUNT_EXPRS} FROM counts"

WATCHER_TRIGGERED_RUN = f"""
WITH {FOLDER_CTES}, {MANIFEST}, {WORK_SET_CTES}
SELECT '20260331_000100' AS run_id, input_file, cause, {COUNT_FIELDS}, 'SUCCESS' AS status
FROM counts JOIN work_set ON file_name = input_file"""

MANUAL_GLOB_RUN = f"""
WITH {folder("file_name GLOB 'web_*.csv'")},
pooled AS (SELECT * REPLACE ('web_*.csv' AS source_file) FROM judged_records)
SELECT '20260331_093000' AS run_id,
    CASE WHEN EXISTS (FROM inputs) THEN 'success' ELSE 'failed' END AS status, {_TOTAL_COUNT_EXPRS}
FROM ({file_counts_sql("pooled")})"""

REQUESTED_RUNS = f"""
WITH {folder("true")}, {_INPUT_SELECTION_CTES},
verdicts AS (
    SELECT request_id, strftime(make_timestamp(epoch_us(requested_at)), '%Y%m%d_%H%M%S') AS run_id,
        count(file_name) AS selected_files,
        CASE WHEN count(file_name) = 0 THEN 'No input files were selected'
            ELSE 'Not in the input folder: ' || min(file_name) FILTER (NOT listed) END AS reason
    FROM run_requests LEFT JOIN selection USING (request_id)
    GROUP BY request_id, requested_at)
SELECT request_id, run_id, CASE WHEN reason IS NULL THEN 'success' ELSE 'failed' END AS status,
    reason, selected_files, {_TOTAL_COUNT_EXPRS}
FROM verdicts
LEFT JOIN selection USING (request_id)
LEFT JOIN counts ON input_file = file_name AND reason IS NULL
GROUP BY request_id, run_id, reason, selected_files"""

SELECT_RUN_INPUTS = f"""
WITH {_INPUT_SELECTION_CTES}
SELECT request_id, coalesce(position, 0) AS position, file_name, chosen_by,
    coalesce(listed, false) AS listed
FROM modes LEFT JOIN selection USING (request_id)"""

RERUN_AFTER_STOP = f"""
WITH {FOLDER_CTES}
{clean_dataset_sql("(FROM judged_records WHERE is_valid)")}"""

RETRY_FAILED_INPUTS = f"""
WITH {FOLDER_CTES},
attempts AS (
    SELECT run_id, coalesce(lower(status) = 'success', false) AS succeeded,
        string_split(unnest(input_paths), '/')[-1] AS input_file
    FROM run_log),
owed AS (
    SELECT input_file, count(DISTINCT run_id) AS failed_runs, max(run_id) AS last_failed_run,
        input_file IN (SELECT file_name FROM inputs) AS present
    FROM attempts failure
    WHERE NOT succeeded AND input_file IS NOT NULL AND NOT EXISTS (
        FROM attempts
        WHERE succeeded AND input_file = failure.input_file AND run_id >= failure.run_id)
    GROUP BY input_file)
SELECT owed.*, {render_for_each(COUNT_FIELDS, "CASE WHEN present THEN coalesce(@, 0) END AS @")}
FROM owed LEFT JOIN counts USING (input_file)"""

PUBLISH_CURATED_TABLE = f"""
WITH {FOLDER_CTES}
SELECT strftime(order_date, '%Y-%m') AS order_month, count(*) AS clean_rows,
    count(DISTINCT source_file) AS source_files, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT DISTINCT source_file, {KEY_FIELDS} FROM judged_records WHERE is_valid)
GROUP BY order_month"""

ARCHIVE_PROCESSED_INPUTS = f"""
SELECT file_name, {IS_INPUT_FILE} AS archived,
    CASE WHEN archived THEN 'processed_20260401_050000' END AS archive_folder,
    CASE WHEN archived THEN count(line_text) END AS line_count,
    CASE WHEN archived THEN CAST(coalesce(sum(length(line_text)), 0) AS BIGINT) END AS char_count
FROM input_files LEFT JOIN csv_lines ON source_file = file_name
GROUP BY file_name"""
