"""DuckDB SQL reference implementations of the ``analytics`` queries."""

from ordersieve.plans.shared_sql import (
    KEY_FIELDS,
    LATEST_FIRST,
    ORDERS_CTES,
    RESENDS_CTE,
    render_for_each,
    connected_components_sql,
)

_CUSTOMER_COLUMNS = "customer_name, segment, country, city, state, postal_code, region"

_NAMED_CTE = """
named AS (
    SELECT customer_id, postal_code, lower(customer_name) AS name
    FROM valid WHERE customer_name <> '' AND postal_code <> '')"""

_MOST_FREQUENT_CTE = """
chosen_@ AS (
    SELECT product_id, @ FROM latest WHERE @ <> '' GROUP BY product_id, @
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, @) = 1)"""

FILL_MISSING_ATTRIBUTES = f"""
WITH {ORDERS_CTES},
filled AS (
    SELECT source_file, line_no, customer_id, order_date,
        {render_for_each(_CUSTOMER_COLUMNS, "last_value(nullif(@, '') IGNORE NULLS) OVER history AS @")},
        list_count([{render_for_each(_CUSTOMER_COLUMNS, "nullif(valid.@, '')")}]) AS given
    FROM valid
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, source_file, line_no))
SELECT * EXCLUDE (given), CAST(list_count([{_CUSTOMER_COLUMNS}]) - given AS INTEGER) AS filled_fields
FROM filled"""

MISSPELLED_CUSTOMER_NAMES = f"""
WITH {ORDERS_CTES}, {_NAMED_CTE},
names AS (SELECT postal_code, name, count(*) AS size FROM named GROUP BY postal_code, name),
pairs AS (
    SELECT postal_code, a.name AS name_a, b.name AS name_b, a.size AS rows_a, b.size AS rows_b
    FROM names a JOIN names b USING (postal_code)
    WHERE a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1)
SELECT * FROM pairs
WHERE list_bool_or(list_transform(range(length(name_a) + 1), lambda i:
    left(name_a, i) = left(name_b, i) AND (
        substr(name_a, i + 2) IN (substr(name_b, i + 1), substr(name_b, i + 2))
        OR substr(name_a, i + 1) = substr(name_b, i + 2))))"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH {ORDERS_CTES}, {_NAMED_CTE},
ids AS (SELECT DISTINCT customer_id AS node FROM valid),
places AS (SELECT DISTINCT * FROM named),
links AS MATERIALIZED (
    SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
    FROM places x JOIN places y USING (name, postal_code))
SELECT node AS customer_id, root AS master_id, count(*) OVER (PARTITION BY root) AS cluster_size
FROM ({connected_components_sql("ids", "links")})"""

CUSTOMER_ADDRESS_HISTORY = f"""
WITH {ORDERS_CTES},
daily AS (
    SELECT *, [city, state, postal_code] AS address FROM latest
    WHERE city <> '' AND state <> '' AND postal_code <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY {LATEST_FIRST}) = 1),
moves AS (
    SELECT * FROM daily
    QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY customer_id ORDER BY order_date))
SELECT customer_id, CAST(row_number() OVER history AS INTEGER) AS version, city, state, postal_code,
    order_date AS valid_from, lead(order_date) OVER history AS valid_to
FROM moves
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)"""

PRODUCT_MASTER = f"""
WITH {ORDERS_CTES}, {render_for_each("product_name, category, sub_category", _MOST_FREQUENT_CTE)}
SELECT product_id, n.product_name, c.category, s.sub_category, count(*) AS order_lines,
    count(*) FILTER (latest.category NOT IN ('', c.category)) AS category_conflicts,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM latest
LEFT JOIN chosen_product_name n USING (product_id)
LEFT JOIN chosen_category c USING (product_id)
LEFT JOIN chosen_sub_category s USING (product_id)
GROUP BY 1, 2, 3, 4"""

EXPORT_ORDER_MART = f"""
WITH facts AS (WITH {ORDERS_CTES} SELECT {KEY_FIELDS}, sales, quantity, discount, profit FROM latest),
periods AS ({CUSTOMER_ADDRESS_HISTORY}),
products AS ({PRODUCT_MASTER})
SELECT facts.*, version AS address_version, city, state, postal_code,
    product_name, category, sub_category
FROM facts
ASOF LEFT JOIN periods ON facts.customer_id = periods.customer_id AND order_date >= valid_from
LEFT JOIN products USING (product_id)"""

MONTH_END_RESTATEMENTS = f"""
WITH {ORDERS_CTES}, {RESENDS_CTE},
pooled AS (
    SELECT *, strftime(make_timestamp(epoch_us(arrived_at)), '%Y-%m') AS arrival_month
    FROM (SELECT *, false AS resent FROM valid UNION ALL SELECT *, true FROM valid_resends)),
held AS (
    SELECT close_month, {KEY_FIELDS}, sales
    FROM pooled JOIN (SELECT DISTINCT arrival_month AS close_month FROM pooled)
        ON arrival_month <= close_month
    QUALIFY 1 = row_number() OVER (
        PARTITION BY close_month, {KEY_FIELDS} ORDER BY {LATEST_FIRST}, resent DESC))
SELECT close_month, strftime(order_date, '%Y-%m') AS order_month, count(*) AS order_lines,
    coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS sales_total,
    count(*) FILTER (earlier IS NULL) AS new_lines,
    count(*) FILTER (earlier <> sales) AS restated_lines
FROM (SELECT *, lag(sales) OVER (PARTITION BY {KEY_FIELDS} ORDER BY close_month) AS earlier FROM held)
GROUP BY 1, 2"""

SALES_ROLLUP = f"""
WITH {ORDERS_CTES},
lines AS (
    SELECT * REPLACE ({render_for_each("region, category", "coalesce(nullif(@, ''), 'unknown') AS @")}),
        strftime(order_date, '%Y-%m') AS order_month
    FROM latest)
SELECT CAST(3 - bit_count(grouping(order_month, region, category)) AS INTEGER) AS level,
    order_month, region, category, count(*) AS order_lines, count(DISTINCT order_id) AS orders,
    count(DISTINCT customer_id) AS customers, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
    coalesce(sum(sales) FILTER (isfinite(sales)), 0) AS sales_total,
    coalesce(sum(profit) FILTER (isfinite(profit)), 0) AS profit_total
FROM lines GROUP BY ROLLUP (order_month, region, category)"""
