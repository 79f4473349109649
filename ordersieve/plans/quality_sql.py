"""DuckDB SQL equivalents of the plans in ``quality``."""

from ordersieve.plans.shared_sql import (
    CAST_FIELDS,
    FIELDS,
    IS_VALID,
    KEY_FIELDS,
    ORDERS_CTES,
    render_for_each,
    csv_round_trip_sql,
)

_VALIDATED_FIELDS = "order_id, customer_id, product_id, order_date, ship_date, sales, quantity, discount"


def _cells_cte(fields: str) -> str:
    field_template = """
    SELECT source_file, line_no, '@' AS field, raw.@ AS raw_value, judged.@ IS NULL AS is_null,
        judged.sales, judged.quantity, judged.discount
    FROM order_rows raw JOIN judged USING (source_file, line_no)"""
    return f"cells AS ({render_for_each(fields, field_template, ' UNION ALL')})"


def _parse_date_lenient_sql(expr: str) -> str:
    return rf"""CAST(CASE
        WHEN regexp_matches({expr}, '^0000|/0000$') THEN NULL
        WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({expr}, '%d/%m/%Y')
        WHEN regexp_full_match({expr}, '\d{{4}}/\d\d/\d\d') THEN try_strptime({expr}, '%Y/%m/%d')
        WHEN regexp_full_match({expr}, '\d{{8}}') THEN try_strptime({expr}, '%Y%m%d')
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({expr}, '%Y-%m-%d')
        WHEN regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d ')
            THEN try_strptime({expr}[:10], '%Y-%m-%d')
        END AS DATE)"""


_REJECT_REASONS_CTES = f"""
{_cells_cte(_VALIDATED_FIELDS)},
reasons AS (
    SELECT source_file, line_no, field,
        CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'missing'
            WHEN is_null THEN 'unreadable'
            WHEN field = 'sales' AND sales < 0 OR field = 'quantity' AND quantity <= 0
                OR field = 'discount' AND discount NOT BETWEEN 0 AND 1 THEN 'out_of_range'
        END AS reason,
        raw_value
    FROM cells WHERE reason IS NOT NULL)"""

VALID_ORDER_ROWS = (
    f"WITH {ORDERS_CTES} SELECT source_file, line_no, {FIELDS} FROM valid"
)

QUARANTINE_INVALID_ROWS = f"""
WITH {ORDERS_CTES}
SELECT {FIELDS}, source_file FROM ({csv_round_trip_sql("judged")}) WHERE NOT is_valid"""

REJECT_REASONS = f"WITH {ORDERS_CTES}, {_REJECT_REASONS_CTES} SELECT * FROM reasons"

RULE_FAILURE_COUNTS = f"""
WITH {ORDERS_CTES}, {_REJECT_REASONS_CTES},
possible AS (
    SELECT unnest([{render_for_each(_VALIDATED_FIELDS, "'@'")}]) AS field, 'missing' AS reason
    UNION ALL
    SELECT unnest(['order_date', 'ship_date', 'sales', 'quantity', 'discount']), 'unreadable'
    UNION ALL
    SELECT unnest(['sales', 'quantity', 'discount']), 'out_of_range'),
failures AS (SELECT *, count(*) OVER (PARTITION BY source_file, line_no) AS in_row FROM reasons)
SELECT field, reason, count(line_no) AS failed_rows,
    count(*) FILTER (in_row = 1) AS sole_cause_rows, count(DISTINCT source_file) AS files,
    count(line_no) / greatest((SELECT count(*) FROM order_rows), 1) AS failed_share
FROM possible LEFT JOIN failures USING (field, reason)
GROUP BY field, reason"""

UNREADABLE_VALUE_SHAPES = f"""
WITH {ORDERS_CTES}, {_cells_cte(CAST_FIELDS)}
SELECT field,
    regexp_replace(translate(written, '012345678', '999999999'), '[A-Za-z]+', 'A', 'g') AS shape,
    count(*) AS occurrences, count(DISTINCT source_file) AS files, min(written) AS example
FROM (SELECT *, trim(raw_value, ' ') AS written FROM cells)
WHERE is_null AND written <> ''
GROUP BY field, shape"""

_FIELD_CELLS_TEMPLATE = (
    "SELECT '@' AS field, @ AS raw, trim(@, ' ') AS cell FROM order_rows"
)

COLUMN_PROFILE = f"""
WITH cells AS ({render_for_each(FIELDS, _FIELD_CELLS_TEMPLATE, " UNION ALL ")}),
commonest AS (
    SELECT field, cell AS top_value, count(*) AS top_count FROM cells WHERE cell <> ''
    GROUP BY field, cell
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY top_count DESC, cell) = 1)
SELECT field,
    count(cells.field) FILTER (raw IS NULL) AS null_values,
    count(*) FILTER (cell = '') AS empty_values,
    count(*) FILTER (cell <> '') AS filled_values,
    count(*) FILTER (cell <> '' AND cell <> raw) AS padded_values,
    count(DISTINCT nullif(cell, '')) AS distinct_values,
    CAST(min(length(nullif(cell, ''))) AS INTEGER) AS min_length,
    CAST(max(length(nullif(cell, ''))) AS INTEGER) AS max_length,
    any_value(top_value) AS top_value, coalesce(any_value(top_count), 0) AS top_count
FROM (SELECT unnest([{render_for_each(FIELDS, "'@'")}]) AS field)
LEFT JOIN cells USING (field) LEFT JOIN commonest USING (field)
GROUP BY 1"""

QUALITY_GATE = f"""
WITH {ORDERS_CTES}
SELECT source_file, count(*) AS raw_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
    invalid_rows / raw_rows AS invalid_share,
    CASE WHEN 4 * invalid_rows > raw_rows THEN 'held' ELSE 'published' END AS decision,
    CASE WHEN decision = 'held' THEN 0 ELSE count(DISTINCT ({KEY_FIELDS})) FILTER (is_valid) END
        AS published_rows,
    CASE WHEN decision = 'held' THEN raw_rows ELSE invalid_rows END AS held_rows
FROM judged GROUP BY source_file"""

REPAIR_REJECTED_ROWS = rf"""
WITH {ORDERS_CTES},
written AS (
    SELECT source_file, line_no, trim(order_date, ' ') AS ordered, trim(ship_date, ' ') AS shipped,
        trim(discount, ' ') AS percent
    FROM order_rows),
repaired AS (
    SELECT judged.* REPLACE (
            {_parse_date_lenient_sql("ordered")} AS order_date,
            {_parse_date_lenient_sql("shipped")} AS ship_date,
            CASE WHEN regexp_full_match(percent, '\d+(\.\d+)?%')
                THEN CAST(percent[:-2] AS DOUBLE) / 100 ELSE discount END AS discount),
        list_filter(
            [{render_for_each("order_date, ship_date, discount", "CASE WHEN judged.@ IS NULL THEN '@' END")}],
            lambda name: name IS NOT NULL) AS repaired_fields
    FROM judged JOIN written USING (source_file, line_no) WHERE NOT is_valid)
SELECT source_file, line_no, {FIELDS}, repaired_fields FROM repaired WHERE {IS_VALID}"""

ORDER_CONSISTENCY_CHECK = f"""
WITH {ORDERS_CTES}
SELECT order_id, count(*) AS valid_rows, count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_date) AS order_dates,
    count(*) FILTER (ship_date < order_date) AS early_shipments,
    count(DISTINCT source_file) AS files
FROM valid GROUP BY order_id
HAVING customers > 1 OR order_dates > 1 OR early_shipments > 0"""

FIELD_DEPENDENCY_CHECK = f"""
WITH {ORDERS_CTES},
cells AS (UNPIVOT (SELECT source_file, line_no, COLUMNS(* EXCLUDE (
    source_file, line_no, arrived_at, {CAST_FIELDS})) FROM valid)
    ON COLUMNS(* EXCLUDE (source_file, line_no)) INTO NAME field VALUE cell),
pairs(determinant, dependent) AS (VALUES
    ('order_id', 'customer_id'), ('customer_id', 'segment'), ('postal_code', 'city'),
    ('city', 'state'), ('state', 'country'), ('product_id', 'product_name'),
    ('product_id', 'category'), ('sub_category', 'category')),
observed AS (
    SELECT determinant, dependent, a.cell AS fixing,
        b.cell <> mode(b.cell) OVER (PARTITION BY determinant, dependent, a.cell) AS dissents
    FROM pairs
    JOIN cells a ON a.field = determinant
    JOIN cells b ON b.field = dependent AND b.source_file = a.source_file AND b.line_no = a.line_no
    WHERE a.cell <> '' AND b.cell <> '')
SELECT determinant, dependent, count(*) AS checked_rows, count(DISTINCT fixing) AS checked_keys,
    count(DISTINCT fixing) FILTER (dissents) AS conflicting_keys,
    count(*) FILTER (dissents) AS conflicting_rows,
    conflicting_rows / checked_rows AS conflict_share
FROM observed GROUP BY determinant, dependent"""

_AMOUNT_CELLS_TEMPLATE = """
    SELECT source_file, line_no, '@' AS field, raw.@ AS raw_value,
        CAST(valid.@ AS DOUBLE) AS typed_value
    FROM order_rows raw JOIN valid USING (source_file, line_no)"""

LOSSY_CONVERSIONS = rf"""
WITH {ORDERS_CTES}, amounts AS ({render_for_each("sales, quantity, profit", _AMOUNT_CELLS_TEMPLATE, " UNION ALL")})
SELECT source_file, line_no, field,
    CASE WHEN typed_value IS NULL THEN if(trim(raw_value, ' ') <> '', 'unreadable', NULL)
        WHEN NOT isfinite(typed_value) THEN 'not_finite'
        WHEN regexp_replace(raw_value, ',\d\d\d\b', '', 'g') LIKE '%,%' THEN 'decimal_comma'
        WHEN field = 'quantity' AND regexp_matches(raw_value, '\.0*[1-9]') THEN 'fraction_cut'
    END AS loss,
    raw_value, typed_value
FROM amounts WHERE loss IS NOT NULL"""

RESTORE_POSTAL_CODES = rf"""
WITH {ORDERS_CTES},
codes AS (
    SELECT state, city, postal_code, count(*) AS affected_rows FROM valid
    WHERE state <> '' AND city <> '' AND regexp_full_match(postal_code, '\d+')
    GROUP BY state, city, postal_code)
SELECT short.*, arg_max(long.postal_code, length(long.postal_code)) AS restored_code
FROM codes short JOIN codes long USING (state, city)
WHERE regexp_full_match(long.postal_code, '0+' || short.postal_code)
GROUP BY ALL"""

UNIT_PRICE_OUTLIERS = f"""
WITH {ORDERS_CTES},
priced AS (SELECT *, sales / quantity AS unit_price FROM valid WHERE isfinite(sales) AND sales > 0),
medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY product_id HAVING count(*) >= 5)
SELECT source_file, line_no, product_id, unit_price, median_price,
    CASE WHEN unit_price > 10 * median_price THEN 'high'
        WHEN median_price > 10 * unit_price THEN 'low' END AS direction
FROM priced JOIN medians USING (product_id) WHERE direction IS NOT NULL"""
