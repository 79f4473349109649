"""DuckDB SQL reference queries for the exact results of ``reports``."""

from ordersieve.plans.shared_sql import (
    ARRIVAL_DAY,
    COUNT_FIELDS,
    IS_INPUT_FILE,
    KEY_FIELDS,
    ORDERS_CTES,
    render_for_each,
    expand_compact_rows_sql,
    file_counts_sql,
    judged,
)

FILE_QUALITY_REPORT = f"""
WITH pooled AS (SELECT * FROM order_rows UNION ALL BY NAME {expand_compact_rows_sql("compact_rows")}),
judged AS ({judged("pooled")}),
counts AS ({file_counts_sql("judged")})
SELECT 'file' AS scope, * FROM counts
UNION ALL
SELECT 'run', NULL, {render_for_each(COUNT_FIELDS, "CAST(coalesce(sum(@), 0) AS BIGINT)")} FROM counts"""

LOAD_RECONCILIATION = f"""
WITH {ORDERS_CTES},
winners AS (SELECT {KEY_FIELDS}, source_file AS won_file, line_no AS won_line FROM latest)
SELECT source_file,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN won_file <> source_file THEN 'superseded'
        WHEN won_line = line_no THEN 'current' ELSE 'repeat_in_file' END AS fate,
    count(*) AS row_count, coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS sales_total,
    count(*) FILTER (isfinite(sales) IS NOT TRUE) AS rows_without_amount
FROM judged LEFT JOIN winners USING ({KEY_FIELDS})
GROUP BY source_file, fate"""

DAILY_QUALITY_TREND = f"""
WITH {ORDERS_CTES},
days AS (
    SELECT {ARRIVAL_DAY} AS arrival_day, count(DISTINCT source_file) AS files,
        count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows
    FROM judged GROUP BY arrival_day)
SELECT *, invalid_rows / raw_rows AS invalid_share,
    sum(invalid_rows) OVER past / sum(raw_rows) OVER past AS prior_share,
    coalesce(
        2 * invalid_rows * sum(raw_rows) OVER past > 3 * raw_rows * sum(invalid_rows) OVER past,
        false) AS alert
FROM days
WINDOW past AS (
    ORDER BY arrival_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

LATE_ARRIVAL_REPORT = f"""
WITH {ORDERS_CTES},
delays AS (
    SELECT order_date, CAST(min({ARRIVAL_DAY}) - order_date AS INTEGER) AS delay
    FROM valid GROUP BY {KEY_FIELDS})
SELECT order_date, count(*) AS order_lines, count(*) FILTER (delay < 0) AS ahead,
    count(*) FILTER (delay BETWEEN 0 AND 3) AS within_3_days,
    count(*) FILTER (delay BETWEEN 4 AND 30) AS within_30_days,
    count(*) FILTER (delay > 30) AS later,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay, max(delay) AS max_delay
FROM delays GROUP BY order_date"""

FEED_FRESHNESS = rf"""
WITH deliveries AS (
    SELECT regexp_extract(source_file, '^\pL*') AS sender, {ARRIVAL_DAY} AS arrival_day,
        count(*) AS size
    FROM order_rows GROUP BY source_file, arrived_at),
gaps AS (
    SELECT *, arrival_day - lag(arrival_day) OVER (PARTITION BY sender ORDER BY arrival_day) AS gap,
        max(arrival_day) OVER () - arrival_day AS age
    FROM deliveries)
SELECT sender, count(*) AS deliveries, CAST(sum(size) AS BIGINT) AS delivered_rows,
    min(arrival_day) AS first_day, max(arrival_day) AS last_day,
    CAST(nullif(max(gap), 0) AS INTEGER) AS longest_gap_days,
    CAST(min(age) AS INTEGER) AS silent_days,
    coalesce(silent_days > longest_gap_days, false) AS overdue
FROM gaps GROUP BY sender"""

VALUE_DRIFT_BY_MONTH = f"""
WITH {ORDERS_CTES},
cells AS (
    SELECT date_trunc('month', {ARRIVAL_DAY}) AS first_day,
        unnest(['ship_mode', 'segment', 'region', 'category']) AS field,
        coalesce(unnest([ship_mode, segment, region, category]), '') AS cell
    FROM valid),
shares AS (
    SELECT first_day, field, cell,
        CAST(sum(count(*)) OVER (PARTITION BY first_day, field) AS BIGINT) AS size,
        count(*) / size AS share
    FROM cells GROUP BY first_day, field, cell),
shifted AS (SELECT * REPLACE (first_day + INTERVAL 1 MONTH AS first_day) FROM shares)
SELECT field, strftime(first_day, '%Y-%m') AS arrival_month,
    max(shares.size) AS month_rows, max(shifted.size) AS previous_rows,
    sum(abs(coalesce(shares.share, 0) - coalesce(shifted.share, 0))) / 2 AS drift,
    count(*) FILTER (shifted.share IS NULL) AS new_values,
    count(*) FILTER (shares.share IS NULL) AS vanished_values
FROM shares FULL JOIN shifted USING (first_day, field, cell)
GROUP BY 1, 2 HAVING month_rows > 0 AND previous_rows > 0"""

RUN_HEALTH_BY_DAY = r"""
WITH attempts AS (
    SELECT *, try_strptime(run_id, '%Y%m%d_%H%M%S') AS started, CAST(started AS DATE) AS run_day
    FROM (SELECT DISTINCT * FROM run_log)
    WHERE regexp_full_match(run_id, '\d{8}_\d{6}') AND started IS NOT NULL),
reasons AS (
    SELECT run_day, split_part(reason, chr(10), 1) AS first_line
    FROM attempts WHERE lower(status) = 'failed' AND reason IS NOT NULL
    GROUP BY run_day, first_line
    QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY count(*) DESC, first_line) = 1)
SELECT run_day, count(*) AS attempts,
    count(*) FILTER (lower(status) = 'success') AS succeeded,
    count(*) FILTER (lower(status) = 'failed') AS failed,
    count(*) - succeeded - failed AS unfinished,
    count(DISTINCT run_id) FILTER (sharing > 1) AS shared_run_ids,
    max(epoch_us(generated_at_utc) - epoch_us(started)) / 1e6 AS longest_seconds,
    any_value(first_line) AS top_reason
FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS sharing FROM attempts)
LEFT JOIN reasons USING (run_day)
GROUP BY run_day"""

UNPROCESSED_INPUTS = rf"""
WITH successes AS (
    SELECT string_split(unnest(input_paths), '/')[-1] AS file_name,
        epoch(try_strptime(run_id, '%Y%m%d_%H%M%S')) AS started
    FROM run_log
    WHERE lower(status) = 'success' AND regexp_full_match(run_id, '\d{{8}}_\d{{6}}'))
SELECT file_name,
    CASE WHEN max(started) IS NULL THEN 'never_cleaned' ELSE 'changed_since' END AS state,
    mtime, size, to_timestamp(max(started)) AS last_cleaned_at
FROM input_files LEFT JOIN successes USING (file_name)
WHERE {IS_INPUT_FILE}
GROUP BY file_name, mtime, size
HAVING count(*) FILTER (started >= mtime) = 0"""
