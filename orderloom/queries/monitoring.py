"""Monitoring of incoming data for volume anomalies, schema drift and value drift."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.cleaning import valid_orders
from orderloom.plans.channels import rename_partner_columns
from orderloom.quality import drift
from orderloom.queries.sql_parts import (
    JSON_ENTRIES,
    JSON_OBJECTS,
    JSON_TYPE,
    RECEIVED_DAY,
    VALID_FEED,
)
from orderloom.sources.datasets import load

_RECEIVED_MONTH = f"date_trunc('month', {RECEIVED_DAY})::DATE"


def delivery_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a channel's row count is unexpectedly zero, low or high relative to its weekday baseline."""
    channels = {
        "feed": load(spark, data_dir, "order_feed"),
        "csv": load(spark, data_dir, "order_csv_lines"),
        "json": load(spark, data_dir, "order_json_files"),
        "partner": rename_partner_columns(load(spark, data_dir, "partner_orders")),
    }
    return drift.detect_volume_anomalies(channels)


DELIVERY_VOLUME_ALERTS_SQL = f"""
WITH days AS (
    SELECT channel, {RECEIVED_DAY} AS received_day, count(*) AS delivered
    FROM (SELECT 'feed' AS channel, received_at FROM order_feed
          UNION ALL SELECT 'csv', received_at FROM order_csv_lines
          UNION ALL SELECT 'json', received_at FROM order_json_files
          UNION ALL SELECT 'partner', sent_at FROM partner_orders)
    GROUP BY ALL),
series AS (
    SELECT channel, received_day, coalesce(delivered, 0) AS row_count
    FROM (SELECT channel, unnest(generate_series(first_day, (SELECT max(received_day) FROM days), INTERVAL 1 DAY))::DATE
                 AS received_day
          FROM (SELECT channel, min(received_day) AS first_day FROM days GROUP BY channel))
    LEFT JOIN days USING (channel, received_day))
SELECT *, CASE WHEN usual_rows IS NULL THEN 'new'
               WHEN abs(row_count - usual_rows) <= (
                   SELECT 2 * quantile_cont(abs(e.row_count - f.row_count), 0.75)
                   FROM series e JOIN series f ON e.channel = f.channel AND e.received_day = f.received_day + 7
                   WHERE e.channel = d.channel AND d.received_day - e.received_day BETWEEN 1 AND 56) THEN 'ok'
               WHEN row_count = 0 AND usual_rows > 0 THEN 'silent'
               WHEN row_count < usual_rows / 2 THEN 'low' WHEN row_count > usual_rows * 2 THEN 'high'
               ELSE 'ok' END AS status
FROM (SELECT *, (SELECT CASE WHEN count(*) = 4 THEN median(e.row_count) END FROM series e
                 WHERE e.channel = s.channel AND s.received_day - e.received_day IN (7, 14, 21, 28)) AS usual_rows
      FROM series s) d"""


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly schema drift in the JSON order files: added fields, dropped fields and type changes."""
    return drift.detect_schema_drift(load(spark, data_dir, "order_json_files"))


JSON_SCHEMA_DRIFT_SQL = f"""
WITH fields AS (SELECT {_RECEIVED_MONTH} AS month, field_name, {JSON_TYPE} AS data_type, count(kind) AS filled
                FROM {JSON_ENTRIES} GROUP BY ALL),
earlier AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, field_name, data_type AS earlier_type FROM fields)
SELECT month, field_name, data_type, earlier_type,
       CASE WHEN earlier_type IS NULL THEN 'added' WHEN data_type IS NULL THEN 'dropped'
            WHEN data_type = earlier_type THEN 'none' ELSE 'retyped' END AS change,
       coalesce(filled, 0) / objects AS filled_share
FROM fields FULL JOIN earlier USING (month, field_name)
JOIN (SELECT {_RECEIVED_MONTH} AS month, count(*) AS objects FROM {JSON_OBJECTS} GROUP BY ALL) USING (month)"""


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly distribution drift in the feed's amounts, categories and regions against booked orders."""
    return drift.measure_value_drift(
        valid_orders(load(spark, data_dir, "order_feed")),
        load(spark, data_dir, "booked_orders"),
    )


_BIN_EXPRS = {
    name: "CASE "
    + " ".join(f"WHEN {name} <= {bound} THEN 'up to {bound}'" for bound in upper_bounds)
    + " ELSE 'more' END"
    for name, upper_bounds in drift.NUMBER_BINS.items()
} | {"category": "category", "region": "region"}
_UNPIVOTED_BINS = f"unnest({list(_BIN_EXPRS)}) AS column_name, unnest([{', '.join(_BIN_EXPRS.values())}]) AS bin"
FEED_VALUE_DRIFT_SQL = f"""
WITH monthly AS (
    SELECT month, column_name, bin, sum(count(*)) OVER (PARTITION BY month, column_name)::BIGINT AS order_count,
           count(*) / order_count AS share
    FROM (SELECT {_RECEIVED_MONTH} AS month, {_UNPIVOTED_BINS} FROM {VALID_FEED}) GROUP BY month, column_name, bin),
usual AS (
    SELECT column_name, bin, count(*) / (SELECT count(*) FROM booked_orders) AS usual_share
    FROM (SELECT {_UNPIVOTED_BINS} FROM booked_orders) GROUP BY column_name, bin)
SELECT month, m.column_name, order_count, 1 - sum(least(share, coalesce(usual_share, 0))) AS distance,
       first(m.bin ORDER BY share - coalesce(usual_share, 0) DESC, m.bin DESC NULLS LAST) AS rising_bin
FROM monthly m LEFT JOIN usual u ON m.column_name = u.column_name AND m.bin IS NOT DISTINCT FROM u.bin
GROUP BY ALL"""
