"""DuckDB SQL fragments shared across the query modules."""

ORDER = "order_id, order_date, customer_id, product_id, product_name, category, quantity, unit_price, discount, region"
REQUIRED_NOT_NULL = """order_id IS NOT NULL AND order_date IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL"""
POSITIVE_AMOUNTS = "quantity > 0 AND (unit_price > 0 OR isnan(unit_price))"
NET_REVENUE_EXPR = "quantity * unit_price * (1 - discount)"
DERIVED_COLUMN_EXPRS = f"""quantity * unit_price AS gross_revenue, {NET_REVENUE_EXPR} AS net_revenue,
    year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day"""
SALES_AGGREGATES = "sum(net_revenue) AS total_net_revenue, count(*) AS total_orders, avg(net_revenue) AS avg_net_revenue"
CUSTOMER_AGGREGATES = """count(*) AS total_orders, sum(net_revenue) AS total_net_revenue,
    avg(net_revenue) AS avg_order_value, min(order_date) AS first_order_date, max(order_date) AS last_order_date"""
ORDER_BY_REVENUE = "ORDER BY round(total_net_revenue, 4) DESC"
RECEIVED_DAY = "(received_at AT TIME ZONE 'UTC')::DATE"


def parse_date_sql(
    expr: str, regex: str = r"\d{4}-\d\d-\d\d", date_format: str = "%Y-%m-%d"
) -> str:
    """Return SQL that strictly parses ``expr`` as a date, yielding null for invalid input."""
    date_expr = f"try_strptime({expr}, '{date_format}')::DATE"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') AND year({date_expr}) > 0 THEN {date_expr} END"


def clean_orders_sql(
    table: str,
    date_expr: str = parse_date_sql("order_date"),
    keep: str = f"{REQUIRED_NOT_NULL} AND {POSITIVE_AMOUNTS}",
) -> str:
    """Return SQL for the cleaned rows of ``table`` that satisfy the ``keep`` predicate."""
    return f"(SELECT * REPLACE ({date_expr} AS order_date, coalesce(discount, 0) AS discount) FROM {table} WHERE {keep})"


def deduplicate_orders_sql(table: str, order_by: str = ORDER) -> str:
    """Return SQL that keeps the first row per order, sorted by ``order_by``, and adds revenue and date parts."""
    is_first = f"row_number() OVER (PARTITION BY order_id ORDER BY {order_by}) = 1"
    return f"(SELECT *, {DERIVED_COLUMN_EXPRS} FROM {table} QUALIFY {is_first})"


def top_products_sql(sales: str) -> str:
    """Return SQL for the top ten products in ``sales`` by net revenue."""
    return f"""
SELECT *, rank() OVER ({ORDER_BY_REVENUE})::INT AS rank
FROM (SELECT product_id, product_name, sum(net_revenue) AS total_net_revenue, count(*) AS total_orders
      FROM {sales} GROUP BY ALL)
QUALIFY rank <= 10"""


def reference_prices_sql(orders: str) -> str:
    """Return SQL for each product's most frequent daily price, among those within a factor of 4 of its lower median."""
    return f"""(
    SELECT product_id, order_date, unit_price
    FROM {orders} JOIN (SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual
                        FROM {orders} GROUP BY product_id) USING (product_id)
    WHERE order_date IS NOT NULL AND NOT (unit_price > usual * 4 OR unit_price < usual / 4)
    GROUP BY product_id, order_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price) = 1)"""


LATEST_FIRST = f"received_at DESC, {ORDER}"
BOOKED_SALES = f"(SELECT *, {DERIVED_COLUMN_EXPRS} FROM booked_orders)"
VALID_FEED = clean_orders_sql("order_feed")
DEDUPLICATED_SALES = deduplicate_orders_sql(VALID_FEED, f"{ORDER}, received_at")
LATEST_VERSIONS = deduplicate_orders_sql(VALID_FEED, LATEST_FIRST)
PARTNER_AS_FEED = f"(FROM partner_orders AS partner({ORDER}, received_at))"
VALID_PARTNER_ORDERS = clean_orders_sql(
    PARTNER_AS_FEED, parse_date_sql("order_date", r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y")
)

CSV_FIELDS = r"""(
    SELECT file_id, line_no, line_text, received_at,
           [nullif(CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS f
    FROM order_csv_lines WHERE line_no <> 1 AND line_text <> '')"""


def csv_orders_sql(fields_sql: str = CSV_FIELDS) -> str:
    """Return SQL that extracts the order columns by position from the list column ``f`` of ``fields_sql``."""
    return rf"""(
    SELECT file_id, line_no, line_text, received_at, f[1] AS order_id, f[2] AS order_date, f[3] AS customer_id,
           f[4] AS product_id, f[5] AS product_name, f[6] AS category,
           CASE WHEN regexp_full_match(f[7], '[+-]?\d+') THEN try_cast(f[7] AS INT) END AS quantity,
           try_cast(f[8] AS DOUBLE) AS unit_price, try_cast(f[9] AS DOUBLE) AS discount, f[10] AS region
    FROM {fields_sql})"""


CSV_ORDERS = csv_orders_sql()

JSON_OBJECTS = """(
    SELECT received_at, unnest(objects) AS o
    FROM (SELECT received_at, CASE json_type(doc) WHEN 'ARRAY' THEN json_extract(doc, '$[*]') ELSE [doc] END AS objects
          FROM (SELECT received_at, try_cast(body AS JSON) AS doc FROM order_json_files WHERE json_valid(body)))
    WHERE list_bool_and([coalesce(json_type(o) = 'OBJECT', false) FOR o IN objects]))"""
JSON_ORDERS = f"""(
    SELECT o ->> 'order_id' AS order_id, o ->> 'order_date' AS order_date, o ->> 'customer_id' AS customer_id,
           o ->> 'product_id' AS product_id, o ->> 'product_name' AS product_name, o ->> 'category' AS category,
           CASE WHEN json_type(o, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(o ->> 'quantity' AS INT) END AS quantity,
           CASE WHEN json_type(o, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(o ->> 'unit_price' AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(o, 'discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(o ->> 'discount' AS DOUBLE) END AS discount,
           o ->> 'region' AS region, received_at
    FROM {JSON_OBJECTS})"""
JSON_ENTRIES = f"""(
    SELECT received_at, key AS field_name, nullif(replace(type, 'UBIGINT', 'BIGINT'), 'NULL') AS kind
    FROM {JSON_OBJECTS}, json_each(o))"""
JSON_TYPE = """CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
    WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double' WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
    WHEN bool_and(kind = 'ARRAY') THEN 'array' WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END"""


def label_mapping_sql(table: str) -> str:
    """Return SQL that maps each category and region label in ``table`` to its most frequent spelling."""
    return rf"""
WITH labels AS (
    SELECT field, raw_label, count(*) AS row_count,
           trim(regexp_replace(lower(nfc_normalize(raw_label)), '[ \t\x{{a0}}]+', ' ', 'g'), ' ') AS plain
    FROM (UNPIVOT (SELECT category, region FROM {table}) ON category, region INTO NAME field VALUE raw_label)
    GROUP BY field, raw_label)
SELECT field, raw_label,
       first(raw_label) OVER (PARTITION BY field, plain ORDER BY row_count DESC, raw_label) AS clean_label, row_count
FROM labels WHERE plain <> ''"""
