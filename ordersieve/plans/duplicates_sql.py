"""DuckDB SQL equivalents of the plans in ``duplicates``."""

from ordersieve.plans.shared_sql import (
    NON_KEY_FIELDS,
    FIELDS,
    FOLDER_CTES,
    KEY_FIELDS,
    ORDERS_CTES,
    render_for_each,
    expand_compact_rows_sql,
    judged,
    connected_components_sql,
    clean_dataset_sql,
)

_DUPLICATES_CTE = f"""
duplicates AS (
    SELECT source_file, {KEY_FIELDS}, {NON_KEY_FIELDS} FROM valid
    QUALIFY count(*) OVER (PARTITION BY source_file, {KEY_FIELDS}) > 1)"""

CLEAN_ORDER_ROWS = f"WITH {ORDERS_CTES} {clean_dataset_sql('valid')}"

DUPLICATE_KEYS = f"""
WITH {ORDERS_CTES}
SELECT source_file, {KEY_FIELDS}, count(*) AS copies FROM valid GROUP BY ALL HAVING copies > 1"""

DUPLICATE_ROWS_REPORT = (
    f"WITH {ORDERS_CTES}, {_DUPLICATES_CTE} SELECT * FROM duplicates"
)

DUPLICATES_BY_INPUT = rf"""
WITH {ORDERS_CTES}, {_DUPLICATES_CTE},
files AS (
    SELECT DISTINCT source_file,
        regexp_replace(regexp_replace(source_file, '\.[^.]*$', ''), '[^A-Za-z0-9_-]', '_', 'g')
            AS report_key
    FROM order_rows)
SELECT source_file, report_key, count(*) OVER (PARTITION BY report_key) AS files_with_key,
    count(order_id) AS duplicate_rows,
    count(DISTINCT ({KEY_FIELDS})) FILTER (order_id IS NOT NULL) AS duplicate_keys
FROM files LEFT JOIN duplicates USING (source_file)
GROUP BY source_file, report_key"""

DUPLICATE_KEY_CONFLICTS = f"""
WITH {ORDERS_CTES}, {_DUPLICATES_CTE}
SELECT source_file, {KEY_FIELDS}, count(*) AS copies, count(DISTINCT ({NON_KEY_FIELDS})) AS variants,
    list_filter(
        [{render_for_each(NON_KEY_FIELDS, "CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END")}],
        lambda name: name IS NOT NULL) AS differing_fields
FROM duplicates GROUP BY source_file, {KEY_FIELDS}"""

COMPACT_DEDUP_LOSSES = f"""
WITH judged AS ({judged("(" + expand_compact_rows_sql("compact_rows") + ")")}),
dropped AS (
    SELECT source_file, if(isfinite(sales), sales, 0) AS amount,
        sales IS DISTINCT FROM first_value(sales) OVER same_key AS is_other
    FROM judged WHERE is_valid
    WINDOW same_key AS (PARTITION BY source_file, {KEY_FIELDS} ORDER BY line_no)
    QUALIFY row_number() OVER same_key > 1)
SELECT source_file, count(*) AS dropped_rows, sum(amount) AS dropped_sales,
    count(*) FILTER (is_other) AS other_amount_rows,
    sum(if(is_other, amount, 0)) AS other_amount_sales
FROM dropped GROUP BY source_file"""

ID_SPELLING_VARIANTS = rf"""
WITH {ORDERS_CTES},
spellings AS (
    SELECT field, written_id, count(*) AS written_rows,
        lower(regexp_replace(written_id, '[\s\v\x{{a0}}]', '', 'g')) AS plain
    FROM (UNPIVOT valid ON order_id, customer_id, product_id INTO NAME field VALUE written_id)
    GROUP BY field, written_id),
usual AS (
    SELECT field, plain, written_id AS usual_id, written_rows AS usual_rows FROM spellings
    QUALIFY row_number() OVER (PARTITION BY field, plain ORDER BY usual_rows DESC, usual_id) = 1)
SELECT field, written_id, written_rows, usual_id, usual_rows
FROM spellings JOIN usual USING (field, plain) WHERE written_id <> usual_id"""

CURRENT_ORDERS = f"""
WITH {ORDERS_CTES}
SELECT {FIELDS}, source_file, line_no, arrived_at, valid_rows FROM latest"""

SUSPECTED_DOUBLE_ORDERS = f"""
WITH {ORDERS_CTES}
SELECT customer_id, product_id, order_date, quantity, sales, count(DISTINCT order_id) AS orders,
    min(order_id) AS first_order_id, max(order_id) AS last_order_id,
    sales * (count(DISTINCT order_id) - 1) AS excess_sales
FROM latest WHERE isfinite(sales)
GROUP BY customer_id, product_id, order_date, quantity, sales
HAVING count(DISTINCT order_id) > 1"""

IDENTICAL_FILES = f"""
WITH {FOLDER_CTES},
texts AS (
    SELECT source_file AS file_name, list(line_text ORDER BY line_no) AS lines
    FROM content GROUP BY source_file HAVING count(*) > 1)
SELECT file_name,
    first_value(file_name) OVER (PARTITION BY lines ORDER BY mtime, file_name) AS original_file,
    count(*) OVER (PARTITION BY lines) AS group_size, len(lines) - 1 AS records
FROM texts JOIN inputs USING (file_name)
QUALIFY group_size > 1"""

FILE_OVERLAP_PAIRS = f"""
WITH {ORDERS_CTES},
sized AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS size FROM file_keys)
SELECT a.source_file AS file_a, b.source_file AS file_b, a.size AS keys_a, b.size AS keys_b,
    count(*) AS shared_keys, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b USING ({KEY_FIELDS})
WHERE a.source_file < b.source_file
GROUP BY 1, 2, 3, 4"""

REDELIVERY_FAMILIES = f"""
WITH {ORDERS_CTES},
files AS (SELECT DISTINCT source_file AS node FROM order_rows),
links AS MATERIALIZED (
    SELECT DISTINCT x.source_file AS a, y.source_file AS b
    FROM file_keys x JOIN file_keys y USING ({KEY_FIELDS})),
members AS ({connected_components_sql("files", "links")}),
families AS (
    SELECT root, count(DISTINCT node) AS family_files,
        count(DISTINCT ({KEY_FIELDS})) FILTER (order_id IS NOT NULL) AS family_keys
    FROM members LEFT JOIN file_keys ON source_file = node GROUP BY root)
SELECT node AS source_file, root AS family, family_files, family_keys
FROM members JOIN families USING (root)"""
