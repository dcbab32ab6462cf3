"""Customer reports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import accounts, customers, lifecycle, sketches
from orderloom.plans.corrections import get_latest_sales
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    CUSTOMER_AGGREGATES,
    LATEST_VERSIONS,
)
from orderloom.sources.datasets import read_booked_sales, load
from orderloom.sources.tables import write_table
from orderloom.workspace import new_scratch_path

_DATED_SALES = f"(FROM {BOOKED_SALES} WHERE order_date IS NOT NULL)"
_KNOWN_CUSTOMER_SALES = f"(FROM {_DATED_SALES} WHERE customer_id <> 'AC-WALKIN')"
_PURCHASES = f"(FROM {_KNOWN_CUSTOMER_SALES} WHERE order_date <> DATE '1970-01-01')"
_LAST_ORDER_DATE = "(SELECT max(order_date) FROM booked_orders)"


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_booked_sales(spark, data_dir))


CUSTOMER_RFM_SQL = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY round(total_net_revenue, 4)) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, ({_LAST_ORDER_DATE} - max(order_date))::INT AS recency_days, count(*) AS total_orders,
             sum(net_revenue) AS total_net_revenue
      FROM {_DATED_SALES} GROUP BY customer_id)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(read_booked_sales(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH members AS (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
                 FROM {_DATED_SALES} GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(net_revenue) AS net_revenue
FROM {_DATED_SALES} JOIN members USING (customer_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's monthly revenue by new, returning and anonymous customers."""
    return customers.compute_revenue_by_customer_type(
        read_booked_sales(spark, data_dir)
    )


NEW_AND_RETURNING_REVENUE_SQL = f"""
SELECT year, month, region,
       CASE WHEN customer_id = 'AC-WALKIN' THEN 'anonymous' WHEN order_date = first_day THEN 'new'
            ELSE 'returning' END AS buyer_kind,
       count(*) AS total_orders, count(DISTINCT customer_id) AS customers, sum(net_revenue) AS net_revenue
FROM {_DATED_SALES}
JOIN (SELECT customer_id, min(order_date) AS first_day FROM booked_orders GROUP BY ALL) USING (customer_id)
GROUP BY ALL"""


def customer_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month, excluding anonymous customers."""
    return lifecycle.count_monthly_lifecycle_states(read_booked_sales(spark, data_dir))


CUSTOMER_LIFECYCLE_SQL = f"""
WITH active AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS month, sum(net_revenue) AS spent
    FROM {_PURCHASES} GROUP BY 1, 2),
earlier AS (SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, spent AS spent_before FROM active),
starts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id)
SELECT month, count(spent) AS active_customers, count(*) FILTER (month = first_month) AS new_customers,
       count(spent + spent_before) AS retained_customers,
       count(*) FILTER (month > first_month AND spent_before IS NULL) AS reactivated_customers,
       count(*) FILTER (spent IS NULL) AS lapsed_customers,
       coalesce(sum(spent_before) FILTER (spent IS NULL), 0) AS lapsed_revenue
FROM active FULL JOIN earlier USING (customer_id, month) JOIN starts USING (customer_id)
WHERE month <= {_LAST_ORDER_DATE} GROUP BY month"""


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative second-purchase rate (Kaplan-Meier), with and without a first-purchase discount."""
    return lifecycle.estimate_second_purchase_curve(
        load(spark, data_dir, "booked_orders")
    )


SECOND_PURCHASE_CURVE_SQL = f"""
WITH buyers AS (
    SELECT bool_or(discount > 0 OR isnan(discount)) FILTER (order_date = first_day) AS started_with_discount,
           min(order_date) FILTER (order_date > first_day) - first_day AS back_after,
           coalesce(back_after, {_LAST_ORDER_DATE} - first_day) AS watched
    FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day FROM {_PURCHASES})
    GROUP BY customer_id, first_day),
steps AS (
    SELECT started_with_discount, days, count(*) FILTER (watched >= days) AS waiting_customers,
           count(*) FILTER (back_after = days) AS returning_customers
    FROM (SELECT DISTINCT started_with_discount, back_after::INT AS days FROM buyers WHERE back_after IS NOT NULL)
    JOIN buyers USING (started_with_discount) GROUP BY ALL)
SELECT *, 1 - product(1 - returning_customers / waiting_customers)
              OVER (PARTITION BY started_with_discount ORDER BY days) AS share_back
FROM steps"""


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repurchase intervals per customer and flag customers who are overdue."""
    return customers.compute_repurchase_intervals(
        load(spark, data_dir, "booked_orders")
    )


REPURCHASE_GAPS_SQL = f"""
SELECT *, coalesce(idle_days > max_gap_days, false) AS overdue
FROM (SELECT customer_id, count(*) AS buying_days, avg(gap) AS mean_gap_days, max(gap)::INT AS max_gap_days,
             ({_LAST_ORDER_DATE} - max(order_date))::INT AS idle_days
      FROM (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
            FROM (SELECT DISTINCT customer_id, order_date FROM {_DATED_SALES}))
      GROUP BY customer_id)"""


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's orders chronologically and compute cumulative spend as of each order."""
    return customers.compute_cumulative_spend(read_booked_sales(spark, data_dir))


CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT order_id, customer_id, order_date, row_number() OVER history AS order_number, net_revenue,
       sum(net_revenue) OVER history AS running_net_revenue
FROM {BOOKED_SALES} WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per day and over the trailing 7 and 30 days."""
    return customers.rolling_active_customers(load(spark, data_dir, "booked_orders"))


ROLLING_ACTIVE_CUSTOMERS_SQL = """
SELECT d.order_date, count(DISTINCT customer_id) FILTER (o.order_date = d.order_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (o.order_date > d.order_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT order_date FROM booked_orders) d
JOIN booked_orders o ON o.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY d.order_date"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches per category and use them to estimate monthly, yearly and all-time distinct customers."""
    monthly_sketches = sketches.build_monthly_customer_sketches(
        read_booked_sales(spark, data_dir)
    )
    return sketches.estimate_distinct_customers_by_period(
        write_table(monthly_sketches, new_scratch_path(spark, "buyer-sketches")).read()
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts that share an order ID, so that they can be merged."""
    return accounts.find_linked_accounts(load(spark, data_dir, "order_feed"))


LINKED_CUSTOMER_ACCOUNTS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT order_id, customer_id FROM order_feed WHERE order_id IS NOT NULL AND customer_id <> 'AC-WALKIN'),
links AS (SELECT DISTINCT a.customer_id AS here, b.customer_id AS there FROM seen a JOIN seen b USING (order_id)),
reach(customer_id, origin) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT there, origin FROM reach JOIN links ON customer_id = here WHERE origin < there)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reach GROUP BY customer_id)"""


def linked_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the feed's latest order versions per customer, merging linked accounts under their lowest ID."""
    feed = load(spark, data_dir, "order_feed")
    return accounts.summarise_linked_accounts(
        get_latest_sales(feed), accounts.find_linked_accounts(feed)
    )


LINKED_CUSTOMER_SUMMARY_SQL = f"""
SELECT coalesce(group_id, account) AS customer_id, count(DISTINCT account) AS ordering_accounts, {CUSTOMER_AGGREGATES}
FROM (SELECT * RENAME (customer_id AS account) FROM {LATEST_VERSIONS})
LEFT JOIN ({LINKED_CUSTOMER_ACCOUNTS_SQL}) linked ON linked.customer_id = account
GROUP BY 1"""
