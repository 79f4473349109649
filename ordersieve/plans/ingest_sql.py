"""DuckDB SQL equivalents of the plans in ``ingest``."""

from ordersieve.plans.shared_sql import (
    FIELDS,
    FOLDER_CTES,
    HAS_CONTENT,
    IS_INPUT_FILE,
    ORDERS_CTES,
    conformed,
    parse_date_sql,
    render_for_each,
    expand_compact_rows_sql,
    split_fields_sql,
    judged,
    normalize_header_sql,
)

_FIELD_NAMES = "[" + render_for_each(FIELDS, "'@'") + "]"

SCAN_CSV_FOLDER = (
    f"WITH {FOLDER_CTES} SELECT source_file, line_no, header, fields FROM records"
)

CONFORM_MIXED_LAYOUTS = f"WITH {FOLDER_CTES} SELECT * FROM conformed"

ADAPT_COMPACT_ROWS = expand_compact_rows_sql("compact_rows")

POOLED_ORDER_ROWS = f"""
SELECT {FIELDS}, source_file FROM order_rows
UNION ALL
SELECT {FIELDS}, source_file FROM ({ADAPT_COMPACT_ROWS})"""

TYPE_ORDER_ROWS = (
    f"WITH {ORDERS_CTES} SELECT source_file, line_no, {FIELDS} FROM judged"
)

RECOVER_MISREAD_FILES = f"""
WITH {FOLDER_CTES},
separated AS (
    SELECT source_file, line_no, header_line, line_text,
        header_line LIKE '%;%' AND header_line NOT LIKE '%,%' AS semicolons
    FROM records),
resplit AS (
    SELECT source_file, line_no,
        {split_fields_sql("header_line", "';'")} AS names, {split_fields_sql("line_text", "';'")} AS found
    FROM separated WHERE semicolons
    UNION ALL
    SELECT source_file, line_no, {split_fields_sql("header_line")}, {split_fields_sql("line_text")}
    FROM separated WHERE NOT semicolons),
reread AS (
    SELECT source_file, line_no,
        list_transform(names, lambda n: lower(trim(n, ' '))) AS header,
        list_transform(found, lambda v: nullif(v, '')) AS fields
    FROM resplit),
lenient AS ({conformed("reread")})
SELECT source_file, line_no, {FIELDS}
FROM ({judged("lenient")})
SEMI JOIN (FROM judged_records WHERE NOT is_valid) USING (source_file, line_no)
WHERE is_valid"""

LAYOUT_INVENTORY = f"""
WITH {FOLDER_CTES},
layouts AS (
    SELECT header_line, header, count(DISTINCT source_file) AS files,
        count(*) FILTER (place > 1) AS records, min(source_file) AS first_file
    FROM headers JOIN content USING (source_file)
    GROUP BY header_line, header),
described AS (
    SELECT *,
        list_filter({_FIELD_NAMES}, lambda f: NOT is_compact AND NOT list_contains(usable, f))
            AS missing_fields,
        list_filter(header, lambda _, i: CASE
            WHEN is_compact THEN lowered[i] NOT IN ('id', 'name', 'amount')
            ELSE NOT list_contains({_FIELD_NAMES}, usable[i]) END) AS unused_columns
    FROM ({normalize_header_sql("layouts")}))
SELECT header_line,
    CASE WHEN is_compact THEN 'compact' WHEN len(missing_fields) = 0 THEN 'full'
        WHEN len(missing_fields) = 20 THEN 'foreign' ELSE 'partial' END AS layout,
    missing_fields, unused_columns, files, records, first_file
FROM described"""

MALFORMED_RECORDS = f"""
WITH {FOLDER_CTES}
SELECT source_file, line_no,
    CASE WHEN line_text = header_line THEN 'repeated_header'
        WHEN len(found) < len(header) THEN 'too_short'
        WHEN len(found) > len(header) THEN 'too_long'
        WHEN list_count(fields) = 0 THEN 'all_empty' END AS problem,
    CAST(len(header) AS INTEGER) AS expected_fields, CAST(len(found) AS INTEGER) AS found_fields,
    line_text
FROM records WHERE problem IS NOT NULL"""

INFER_COLUMN_TYPES = rf"""
WITH {FOLDER_CTES},
cells AS (
    SELECT source_file, CAST(generate_subscripts(header, 1) AS INTEGER) AS position,
        unnest(header) AS column_name, nullif(trim(unnest(fields), ' '), '') AS cell
    FROM records)
SELECT source_file, position, column_name,
    count(cell) AS filled_values,
    count(*) FILTER (regexp_full_match(cell, '[+-]?\d{{1,18}}')) AS integer_values,
    count(*) FILTER (regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
        AS number_values,
    count({parse_date_sql("cell")}) AS date_values,
    count(*) FILTER (lower(cell) IN ('true', 'false')) AS boolean_values,
    CASE filled_values WHEN 0 THEN 'string' WHEN integer_values THEN 'bigint'
        WHEN number_values THEN 'double' WHEN date_values THEN 'date'
        WHEN boolean_values THEN 'boolean' ELSE 'string' END AS inferred_type
FROM cells GROUP BY source_file, position, column_name"""

EVOLVE_ORDER_SCHEMA = f"""
WITH {FOLDER_CTES},
loaded AS (
    SELECT source_file, fields, list_transform(header, lambda n: lower(trim(n, ' '))) AS names
    FROM records WHERE list_contains(names, 'order_id')),
cells AS (
    SELECT source_file, column_name, fields[list_position(names, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM loaded)
    WHERE column_name <> '')
SELECT column_name, list_contains({_FIELD_NAMES}, column_name) AS is_order_field,
    count(DISTINCT source_file) AS files,
    first(source_file ORDER BY mtime, source_file) AS first_file,
    count(*) FILTER (trim(cell, ' ') <> '') AS filled_values,
    (SELECT count(*) FROM loaded) AS table_rows
FROM cells JOIN inputs ON file_name = source_file
GROUP BY column_name"""

FOLDER_COVERAGE = f"""
WITH files AS (
    SELECT coalesce(file_name, source_file) AS file_name, size, count(line_text) AS line_count,
        count(*) FILTER ({HAS_CONTENT}) AS kept
    FROM input_files FULL JOIN csv_lines ON source_file = file_name
    GROUP BY 1, 2)
SELECT file_name,
    CASE WHEN size IS NULL THEN 'unlisted' WHEN NOT {IS_INPUT_FILE} THEN 'ignored_name'
        WHEN kept = 0 THEN 'empty' WHEN kept = 1 THEN 'header_only' ELSE 'reported' END AS coverage,
    size, line_count, line_count - kept AS skipped_lines, greatest(kept - 1, 0) AS records
FROM files"""
