"""Data quality reports on files, the feed and the booked orders."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import valid_orders
from orderloom.operators.dedup import latest_versions
from orderloom.plans.channels import rename_partner_columns, clean_partner_orders
from orderloom.quality import feed, files, orders, values
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    REQUIRED_NOT_NULL,
    LATEST_FIRST,
    LATEST_VERSIONS,
    ORDER,
    PARTNER_AS_FEED,
    POSITIVE_AMOUNTS,
    RECEIVED_DAY,
    VALID_FEED,
    VALID_PARTNER_ORDERS,
    reference_prices_sql,
    deduplicate_orders_sql,
    parse_date_sql,
    label_mapping_sql,
)
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.datasets import read_booked_sales, load

_KEY_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "category",
    "region",
)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV files before loading: validate headers, count data lines and detect duplicate files."""
    return files.audit_csv_files(load(spark, data_dir, "order_csv_lines"))


CSV_FILE_AUDIT_SQL = f"""
SELECT file_id,
       CASE WHEN names = {list(ORDER_COLUMNS)} THEN 'ok'
            WHEN list_sort(names) = {sorted(ORDER_COLUMNS)} THEN 'reordered' ELSE 'bad' END AS header_status,
       data_lines, nullif(min(file_id) OVER (PARTITION BY content), file_id) AS duplicate_of
FROM (SELECT *, [trim(name, ' ') FOR name IN string_split(lower(header), ',')] AS names
      FROM (SELECT file_id, list(line_text ORDER BY line_no) AS content,
                   max(line_text) FILTER (line_no = 1) AS header,
                   count(*) FILTER (line_no <> 1 AND line_text <> '') AS data_lines
            FROM order_csv_lines GROUP BY file_id))"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw feed and silver for each arrival date."""
    return feed.reconcile_layers(load(spark, data_dir, "order_feed"))


LAYER_RECONCILIATION_SQL = f"""
WITH judged AS (
    SELECT order_id, {RECEIVED_DAY} AS received_day,
           CASE WHEN NOT ({REQUIRED_NOT_NULL}) THEN 'missing' WHEN {POSITIVE_AMOUNTS} THEN 'valid' ELSE 'void' END AS fate
    FROM order_feed)
SELECT received_day, count(*) AS raw_rows, count(*) FILTER (fate = 'missing') AS missing_required,
       count(*) FILTER (fate = 'void') AS non_positive,
       count(*) FILTER (fate = 'valid' AND nth > 1) AS repeated_rows,
       count(*) FILTER (fate = 'valid' AND nth = 1) AS new_orders
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, fate ORDER BY received_day) AS nth FROM judged)
GROUP BY ALL"""


def daily_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that fail each quality rule per arrival date, including rows that cleaning does not drop."""
    return feed.count_daily_rule_failures(load(spark, data_dir, "order_feed"))


_RULE_FAILURE_CONDITIONS = {
    "missing_required": f"NOT ({REQUIRED_NOT_NULL})",
    "bad_date": f"order_date IS NOT NULL AND {parse_date_sql('order_date')} IS NULL",
    "future_date": f"{parse_date_sql('order_date')} > {RECEIVED_DAY}",
    "bad_quantity": "quantity <= 0",
    "bad_price": "unit_price <= 0 OR isnan(unit_price)",
    "bad_discount": "discount < 0 OR discount > 1 OR isnan(discount)",
    "missing_label": "'' IN (coalesce(product_name, ''), coalesce(category, ''), coalesce(region, ''))",
}
DAILY_QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"""
SELECT {RECEIVED_DAY} AS received_day, '{rule}' AS rule, count(*) AS checked_rows,
       count(*) FILTER ({failure_condition}) AS failed_rows, failed_rows / checked_rows AS failed_share
FROM order_feed GROUP BY 1"""
    for rule, failure_condition in _RULE_FAILURE_CONDITIONS.items()
)


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs with conflicting rows, where results depend on which row deduplication keeps."""
    return feed.find_conflicting_orders(load(spark, data_dir, "order_feed"))


_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ORDER_COLUMNS[1:]
)
CONFLICTING_DUPLICATES_SQL = f"""
SELECT order_id, count(*) AS row_count, count(DISTINCT struct_pack({ORDER})) AS version_count,
       concat_ws(',', {_DIFFERING_COLUMN_EXPRS}) AS differing_columns
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id HAVING version_count > 1"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag between order date and first arrival, to decide when a month can be closed."""
    return feed.profile_arrival_lags(load(spark, data_dir, "order_feed"))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH arrivals AS (
    SELECT {parse_date_sql("order_date")} AS ordered, {RECEIVED_DAY} - ordered AS lag FROM order_feed
    WHERE order_id IS NOT NULL AND ordered IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, ordered) = 1)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY year, month) AS share
FROM (SELECT year(ordered)::INT AS year, month(ordered)::INT AS month,
             CASE WHEN lag < 0 THEN 'early' WHEN lag = 0 THEN 'same_day' WHEN lag <= 7 THEN 'week'
                  WHEN lag <= 30 THEN 'month' ELSE 'later' END AS lag_band,
             count(*) AS order_count, max(lag)::INT AS max_lag_days
      FROM arrivals GROUP BY ALL)"""


def label_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of each category and region to a canonical label, so that they aggregate together."""
    return values.build_label_mapping(load(spark, data_dir, "order_feed"))


LABEL_CLEANUP_SQL = label_mapping_sql("order_feed")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked orders priced far from their product's median, for example due to a misplaced decimal point."""
    return values.find_price_outliers(load(spark, data_dir, "booked_orders"))


PRICE_OUTLIERS_SQL = """
SELECT order_id, product_id, unit_price, usual_price,
       CASE WHEN unit_price > 4 * usual_price THEN 'high' WHEN unit_price < usual_price / 4 THEN 'low' END AS direction
FROM booked_orders
JOIN (SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
      FROM booked_orders GROUP BY product_id) USING (product_id)
WHERE direction IS NOT NULL"""


def partner_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile partner orders with the internal feed, marking each as equal, different or missing from one source."""
    partner_orders = rename_partner_columns(load(spark, data_dir, "partner_orders"))
    return feed.reconcile_with_partner(
        load(spark, data_dir, "order_feed"), partner_orders
    )


_LATEST_AMOUNTS = """WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, quantity, unit_price) = 1"""
PARTNER_RECONCILIATION_SQL = f"""
SELECT order_id,
       CASE WHEN p.received_at IS NULL THEN 'feed_only' WHEN f.received_at IS NULL THEN 'partner_only'
            WHEN f.quantity IS NOT DISTINCT FROM p.quantity AND f.unit_price IS NOT DISTINCT FROM p.unit_price
            THEN 'equal' ELSE 'different' END AS status,
       f.quantity AS feed_quantity, p.quantity AS partner_quantity,
       f.unit_price AS feed_price, p.unit_price AS partner_price
FROM (FROM order_feed {_LATEST_AMOUNTS}) f FULL JOIN (FROM {PARTNER_AS_FEED} {_LATEST_AMOUNTS}) p USING (order_id)"""


def partner_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partner order's price with the product's internal reference price as of the order date."""
    partner_orders = latest_versions(
        clean_partner_orders(load(spark, data_dir, "partner_orders"))
    )
    feed_orders = valid_orders(load(spark, data_dir, "order_feed"))
    internal_orders = latest_versions(
        feed_orders.unionByName(
            load(spark, data_dir, "booked_orders"), allowMissingColumns=True
        )
    )
    return values.compare_to_reference_prices(partner_orders, internal_orders)


_INTERNAL_ORDERS = f"""(
    SELECT {ORDER} FROM {LATEST_VERSIONS} UNION ALL FROM booked_orders ANTI JOIN {VALID_FEED} USING (order_id))"""
PARTNER_PRICE_CHECK_SQL = f"""
WITH house AS {reference_prices_sql(_INTERNAL_ORDERS)}
SELECT *, quantity * (unit_price - house_price) AS overcharge
FROM (SELECT order_id, order_date, product_id, quantity, unit_price,
             (SELECT arg_max(h.unit_price, h.order_date) FROM house h
              WHERE h.product_id = p.product_id AND h.order_date <= p.order_date) AS house_price
      FROM {deduplicate_orders_sql(VALID_PARTNER_ORDERS, LATEST_FIRST)} p)"""


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find booked orders that duplicate a customer's same-day purchase under a different order ID."""
    return orders.find_duplicate_purchases(read_booked_sales(spark, data_dir))


SUSPECTED_DOUBLE_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, product_id, quantity, unit_price, net_revenue,
       min(order_id) OVER (PARTITION BY customer_id, order_date, product_id, quantity, unit_price) AS repeats_order
FROM {BOOKED_SALES} WHERE customer_id <> 'AC-WALKIN' AND order_date IS NOT NULL
QUALIFY order_id <> repeats_order"""


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence gaps across booked and valid feed order IDs, so that missing orders can be requested again."""
    booked_ids = load(spark, data_dir, "booked_orders").select("order_id")
    return orders.find_sequence_gaps(
        booked_ids.union(
            valid_orders(load(spark, data_dir, "order_feed")).select("order_id")
        )
    )


ORDER_NUMBER_GAPS_SQL = rf"""
WITH numbered AS (
    SELECT DISTINCT regexp_replace(order_id, '\d+$', '') AS series, regexp_extract(order_id, '\d+$')::HUGEINT AS n
    FROM (SELECT order_id FROM booked_orders UNION SELECT order_id FROM {VALID_FEED})
    WHERE regexp_matches(order_id, '\d$'))
SELECT series, (n + 1)::TEXT AS first_missing, (next_n - 1)::TEXT AS last_missing,
       (next_n - n - 1)::DOUBLE AS missing_orders
FROM (SELECT *, lead(n) OVER (PARTITION BY series ORDER BY n) AS next_n FROM numbered) WHERE next_n > n + 1"""


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile skew in each key column of the feed: its cardinality and the row share of its most frequent value."""
    return values.profile_most_frequent_values(
        load(spark, data_dir, "order_feed"), _KEY_COLUMNS
    )


KEY_SKEW_PROFILE_SQL = " UNION ALL ".join(
    f"""
(SELECT '{name}' AS column_name, (sum(count(*)) OVER ())::BIGINT AS row_count, count(*) OVER () AS distinct_values,
        {name} AS top_value, count(*) / row_count AS top_share
 FROM order_feed GROUP BY {name} ORDER BY top_share DESC, top_value NULLS FIRST LIMIT 1)"""
    for name in _KEY_COLUMNS
)
