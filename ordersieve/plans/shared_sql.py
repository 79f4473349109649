"""Shared column lists and common table expressions (CTEs) for the DuckDB reference queries.

Nothing is imported from the Spark code, so a bug there cannot carry over and go undetected.
"""

FIELDS = (
    "order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, "
    "city, state, postal_code, region, product_id, category, sub_category, product_name, "
    "sales, quantity, discount, profit"
)
KEY_FIELDS = "order_id, product_id, order_date, customer_id"
NON_KEY_FIELDS = ", ".join(
    name for name in FIELDS.split(", ") if name not in KEY_FIELDS.split(", ")
)
CAST_FIELDS = "order_date, ship_date, sales, quantity, discount, profit"
COUNT_FIELDS = (
    "rows_in_dataset, valid_rows_before_dedup, duplicate_rows_detected, invalid_rows_detected, "
    "final_rows_after_cleaning"
)
LATEST_FIRST = "arrived_at DESC, source_file DESC, line_no DESC"
ARRIVAL_DAY = "CAST(make_timestamp(epoch_us(arrived_at)) AS DATE)"
IS_VALID = """coalesce(
    order_id <> '' AND customer_id <> '' AND product_id <> ''
    AND order_date IS NOT NULL AND ship_date IS NOT NULL
    AND sales >= 0 AND quantity > 0 AND discount BETWEEN 0 AND 1, false)"""

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
HAS_CONTENT = f"trim(line_text, {_WHITESPACE}) <> ''"
IS_INPUT_FILE = "(file_name LIKE '%.csv' AND file_name NOT LIKE '.%')"


def render_for_each(names: str, template: str, separator: str = ", ") -> str:
    """Substitute each comma-separated name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names.split(", "))


def parse_date_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'
        THEN TRY_CAST({expr} AS DATE) END"""


def parse_double_sql(expr: str) -> str:
    normalized = f"lower(trim({expr}, {_WHITESPACE}))"
    return rf"""CASE
        WHEN regexp_full_match({normalized}, 'nan|[+-]?inf(inity)?') THEN CAST({normalized} AS DOUBLE)
        WHEN regexp_full_match({normalized}, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?')
        THEN TRY_CAST(rtrim({normalized}, 'df') AS DOUBLE) END"""


def parse_money_sql(expr: str) -> str:
    return parse_double_sql(f"translate({expr}, '$,', '')")


def parse_int_sql(expr: str) -> str:
    trimmed = f"trim({expr}, {_WHITESPACE})"
    return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN TRY_CAST(regexp_replace({trimmed}, '\.\d*', '.0') AS INTEGER) END"""


def split_fields_sql(line: str, separator: str = "','") -> str:
    return rf"""list_transform(
        regexp_extract_all(
            {separator} || {line},
            {separator} || '("(?:[^"\\]|\\.)*"|[^' || {separator} || ']*)', 1),
        lambda v: CASE WHEN v LIKE '"%"' THEN replace(v[2:-2], '\"', '"') ELSE v END)"""


def judged(source: str) -> str:
    """Build a query that trims and casts the rows in ``source`` and adds an ``is_valid`` flag."""
    return f"""SELECT *, {IS_VALID} AS is_valid FROM (
    SELECT * REPLACE (
        {parse_date_sql("order_date")} AS order_date,
        {parse_date_sql("ship_date")} AS ship_date,
        {parse_money_sql("sales")} AS sales,
        {parse_int_sql("quantity")} AS quantity,
        {parse_double_sql("discount")} AS discount,
        {parse_money_sql("profit")} AS profit)
    FROM (SELECT * REPLACE ({render_for_each(FIELDS, "trim(@, ' ') AS @")}) FROM {source}))"""


def file_counts_sql(source: str) -> str:
    """Build a query for the per-file ``COUNT_FIELDS`` of the validated rows in ``source``."""
    return f"""SELECT source_file AS input_file,
    count(*) AS rows_in_dataset,
    count(*) FILTER (is_valid) AS valid_rows_before_dedup,
    count(*) FILTER (is_valid AND copies > 1) AS duplicate_rows_detected,
    count(*) FILTER (NOT is_valid) AS invalid_rows_detected,
    count(DISTINCT ({KEY_FIELDS})) FILTER (is_valid) AS final_rows_after_cleaning
FROM (SELECT *, count(*) OVER (PARTITION BY source_file, is_valid, {KEY_FIELDS}) AS copies FROM {source})
GROUP BY source_file"""


def expand_compact_rows_sql(source: str) -> str:
    """Build a query that expands the compact rows in ``source`` to the order schema."""
    return f"""SELECT source_file, line_no,
    id AS order_id, '2026-03-14' AS order_date, '2026-03-16' AS ship_date,
    'Standard Class' AS ship_mode, 'CUST-' || id AS customer_id, name AS customer_name,
    'Consumer' AS segment, 'India' AS country, 'DemoCity' AS city, 'DemoState' AS state,
    '000000' AS postal_code, 'Demo' AS region, 'PROD-' || id AS product_id,
    'General' AS category, 'General' AS sub_category, 'Item-' || name AS product_name,
    amount AS sales, '1' AS quantity, '0' AS discount, '0' AS profit
FROM (SELECT source_file, line_no, {render_for_each("id, name, amount", "trim(@, ' ') AS @")} FROM {source})"""


def normalize_header_sql(source: str) -> str:
    """Build a query that adds ``usable`` (unambiguous) and ``lowered`` headers and ``is_compact``."""
    return f"""SELECT *,
    list_has_all(lowered, ['id', 'name', 'amount'])
        AND NOT list_contains(lowered, 'order_id') AS is_compact
FROM (
    SELECT *, list_transform(usable, lambda n: lower(n)) AS lowered
    FROM (
        SELECT *, list_transform(header, lambda n: CASE
            WHEN len(list_filter(header, lambda m: lower(m) = lower(n))) = 1 THEN n ELSE '' END
        ) AS usable
        FROM (SELECT DISTINCT header FROM {source})))
JOIN {source} USING (header)"""


def conformed(source: str) -> str:
    """Build a query that maps ``header`` and ``fields`` in ``source`` to the order schema."""
    compact_exprs = render_for_each(
        "id, name, amount", "fields[list_position(lowered, '@')] AS @"
    )
    return f"""WITH named AS ({normalize_header_sql(source)})
SELECT source_file, line_no, {render_for_each(FIELDS, "fields[list_position(usable, '@')] AS @")}
FROM named WHERE NOT is_compact
UNION ALL
{expand_compact_rows_sql(f"(SELECT source_file, line_no, {compact_exprs} FROM named WHERE is_compact)")}"""


def folder(file_filter: str = IS_INPUT_FILE) -> str:
    """Build the CTEs that parse, validate and count rows in the files matching ``file_filter``."""
    return f"""
inputs AS (SELECT * FROM input_files WHERE {file_filter}),
content AS (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no) AS place
    FROM csv_lines WHERE source_file IN (SELECT file_name FROM inputs) AND {HAS_CONTENT}),
headers AS (
    SELECT source_file, line_text AS header_line, {split_fields_sql("line_text")} AS header
    FROM content WHERE place = 1),
records AS (
    SELECT *, list_transform(header, lambda _, i: nullif(found[i], '')) AS fields
    FROM (SELECT *, {split_fields_sql("line_text")} AS found FROM content WHERE place > 1)
    JOIN headers USING (source_file)),
conformed AS ({conformed("records")}),
judged_records AS ({judged("conformed")}),
counts AS ({file_counts_sql("judged_records")})"""


FOLDER_CTES = folder()

ORDERS_CTES = f"""
judged AS ({judged("order_rows")}),
valid AS (SELECT * EXCLUDE (is_valid) FROM judged WHERE is_valid),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY {KEY_FIELDS}) AS valid_rows FROM valid
    QUALIFY row_number() OVER (PARTITION BY {KEY_FIELDS} ORDER BY {LATEST_FIRST}) = 1),
file_keys AS (SELECT DISTINCT source_file, {KEY_FIELDS} FROM valid)"""

RESENDS_CTE = f"""
valid_resends AS (SELECT * EXCLUDE (is_valid) FROM ({judged("order_resends")}) WHERE is_valid)"""

MANIFEST = f"""
entries AS (
    SELECT file_name, CASE WHEN json_valid(entry_json) THEN json(entry_json) END AS entry
    FROM watch_state),
saved AS (
    SELECT file_name,
        CASE WHEN json_type(entry) = 'OBJECT' THEN 'current'
            WHEN json_type(entry) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'legacy'
            ELSE 'unreadable' END AS entry_format,
        CASE WHEN entry_format = 'legacy' THEN CAST(entry AS DOUBLE)
            WHEN json_type(entry, '$.mtime') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(entry ->> '$.mtime' AS DOUBLE) END AS mtime,
        CASE WHEN json_type(entry, '$.ctime') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(entry ->> '$.ctime' AS DOUBLE) END AS ctime,
        CASE WHEN json_type(entry, '$.size') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(entry ->> '$.size' AS BIGINT) END AS size
    FROM entries),
changes AS (
    SELECT file_name,
        CASE WHEN now.size IS NULL THEN 'removed'
            WHEN file_name NOT IN (SELECT file_name FROM seen_files) THEN 'added'
            WHEN now.mtime = saved.mtime AND now.ctime = saved.ctime AND now.size = saved.size
            THEN 'unchanged' ELSE 'changed' END AS change,
        now.mtime, now.ctime, now.size,
        saved.mtime AS saved_mtime, saved.ctime AS saved_ctime, saved.size AS saved_size
    FROM (SELECT * FROM input_files WHERE {IS_INPUT_FILE}) now FULL JOIN saved USING (file_name))"""

WORK_SET_CTES = """
fresh AS (
    SELECT file_name, change AS cause, size FROM changes WHERE change IN ('added', 'changed')),
remaining AS (
    SELECT file_name, 'reprocessed' AS cause, size FROM changes
    WHERE change <> 'removed'
        AND NOT EXISTS (FROM fresh) AND EXISTS (FROM changes WHERE change = 'removed')),
work_set AS (FROM (FROM fresh UNION ALL FROM remaining) WHERE EXISTS (FROM watch_state))"""


def csv_round_trip_sql(source: str) -> str:
    """Build a query that mimics a CSV round trip of ``source``: empty strings become null."""
    string_fields = ", ".join(
        name for name in FIELDS.split(", ") if name not in CAST_FIELDS.split(", ")
    )
    nullif_exprs = render_for_each(string_fields, "nullif(@, '') AS @")
    return f"SELECT * REPLACE ({nullif_exprs}) FROM {source}"


def clean_dataset_sql(source: str) -> str:
    """Build a query for the daily run's clean dataset from the valid rows in ``source``."""
    return f"""SELECT {FIELDS}, source_file,
    TIMESTAMPTZ '2026-04-01 05:00:00+00' AS processing_timestamp
FROM ({csv_round_trip_sql(source)})
QUALIFY row_number() OVER (PARTITION BY source_file, {KEY_FIELDS} ORDER BY line_no) = 1"""


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build a query for each ``node``'s ``root``, the smallest reachable via symmetric ``edges``."""
    return f"""WITH RECURSIVE reach(node, root) AS (
    SELECT node, node FROM {nodes}
    UNION
    SELECT b, root FROM reach JOIN {edges} ON a = node WHERE root < b)
SELECT node, min(root) AS root FROM reach GROUP BY node"""
