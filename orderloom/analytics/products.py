"""Product master data, price history, rankings and demand, all derived from orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    rint,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
)

from orderloom.functions.dates import month_index
from orderloom.functions.money import REVENUE_DECIMALS, round_revenue, safe_ratio
from orderloom.functions.text import empty_to_null
from orderloom.operators.cleaning import filter_dated_orders
from orderloom.operators.joins import null_safe_join
from orderloom.operators.ranking import rank_by_revenue
from orderloom.operators.running import exact_percentiles, with_sliced_running_totals
from orderloom.operators.skew import lookup_join
from orderloom.operators.totals import CATEGORY_KEY
from orderloom.operators.windows import group_window

# A product qualifies for a class if higher-ranked products account for less than this percentage of total revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}
# A price that differs from the product's median by more than this factor is treated as a data entry error.
PRICE_OUTLIER_FACTOR = 4.0


def build_product_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per product with its latest non-missing name, category and price.

    Ties on order date are broken by ``order_id``, and undated orders are treated as oldest.
    """

    def get_latest_non_null(value: Column) -> Column:
        return F.max(
            when(
                value.isNotNull(),
                struct("order_date", "order_id", value.alias("value")),
            )
        )["value"]

    # Pre-aggregate: a product has few name/category variants, and only the latest order of each matters.
    variant_keys = ["product_id", "product_name", "category"]
    variants = orders.groupBy(xxhash64(*variant_keys), *variant_keys).agg(
        F.max(struct("order_date", "order_id", "unit_price")).alias("newest"),
        F.min("order_date").alias("first_sold"),
    )
    product_name = empty_to_null("product_name")
    return (
        variants.select(*variant_keys, "newest.*", "first_sold")
        .groupBy("product_id")
        .agg(
            get_latest_non_null(product_name).alias("product_name"),
            get_latest_non_null(empty_to_null("category")).alias("category"),
            get_latest_non_null(col("unit_price")).alias("unit_price"),
            count_distinct(product_name).alias("name_count"),
            F.min("first_sold").alias("first_sold"),
            F.max("order_date").alias("last_sold"),
        )
    )


def flag_price_outliers(
    orders: DataFrame, factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Add ``usual_price`` (the product's lower median) and a ``direction`` for prices off by over ``factor`` times."""
    medians = exact_percentiles(orders, ["product_id"], "unit_price", [50])
    with_medians = lookup_join(
        orders,
        medians.select("product_id", col("p50").alias("usual_price")),
        ["product_id"],
    )
    price = col("unit_price")
    median_price = col("usual_price")
    return with_medians.withColumn(
        "direction",
        when(price > median_price * factor, "high").when(
            price < median_price / factor, "low"
        ),
    )


def _compute_daily_prices(orders: DataFrame) -> DataFrame:
    """Return the ``units`` sold and the most frequent price (lowest on ties) per product and order date."""
    price_counts = (
        filter_dated_orders(orders)
        .groupBy("product_id", "order_date", "unit_price")
        .agg(count(lit(1)).alias("orders"), F.sum("quantity").alias("units"))
    )
    modal_price = F.min(struct(isnull("unit_price"), -col("orders"), "unit_price"))[
        "unit_price"
    ]
    group_keys = ["product_id", "order_date"]
    daily_prices = price_counts.groupBy(xxhash64(*group_keys), *group_keys).agg(
        modal_price.alias("unit_price"), F.sum("units").alias("units")
    )
    return daily_prices.select(*group_keys, "unit_price", "units")


def build_price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Each day uses its most frequent price (lowest on ties), so isolated typos do not start a new period.
    Aggregating by day first limits each product's window partition to one row per calendar day.
    """
    product_window = Window.partitionBy("product_id").orderBy("order_date")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = (
        _compute_daily_prices(orders)
        .withColumns(
            {
                "days_left": count(lit(1)).over(unbounded_window)
                - row_number().over(product_window)
                + 1,
                "unchanged": lag("unit_price")
                .over(product_window)
                .eqNullSafe(col("unit_price")),
            }
        )
        .filter(~col("unchanged"))
    )
    return changes.select(
        "product_id",
        col("order_date").alias("valid_from"),
        lead("order_date").over(product_window).alias("valid_to"),
        "unit_price",
        (col("days_left") - lead("days_left", default=0).over(product_window)).alias(
            "selling_days"
        ),
    )


def compute_price_change_effects(orders: DataFrame, span_days: int = 28) -> DataFrame:
    """Return each daily price change with the units sold in the ``span_days`` before it and starting from it.

    Outlier prices are ignored, but their units still count. A change is excluded until the data covers
    its full post-change window, since a partial window would understate sales.
    """
    product_window = group_window(["product_id"]).orderBy("day_number")
    flagged_orders = flag_price_outliers(
        orders.select("product_id", "order_date", "quantity", "unit_price")
    )
    cleaned_orders = flagged_orders.withColumn(
        "unit_price", when(isnull("direction"), col("unit_price"))
    )
    daily_prices = _compute_daily_prices(cleaned_orders).withColumn(
        "day_number", unix_date("order_date")
    )
    comparisons = daily_prices.select(
        "product_id",
        col("order_date").alias("changed_on"),
        last("unit_price", True)
        .over(product_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("old_price"),
        col("unit_price").alias("new_price"),
        coalesce(
            F.sum("units").over(product_window.rangeBetween(-span_days, -1)), lit(0)
        ).alias("units_before"),
        F.sum("units")
        .over(product_window.rangeBetween(0, span_days - 1))
        .alias("units_after"),
    )
    is_window_complete = (
        date_add("changed_on", span_days - 1)
        <= orders.agg(F.max("order_date")).scalar()
    )
    return comparisons.filter(
        (col("old_price") != col("new_price")) & is_window_complete
    )


def rank_top_products_by_category(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the products ranked up to ``top_n`` in each month and category, with their revenue share."""
    products = sales.groupBy(*CATEGORY_KEY, "product_id").agg(
        F.sum("net_revenue").alias("total_net_revenue")
    )
    category_totals = products.groupBy(*CATEGORY_KEY).agg(
        F.sum("total_net_revenue").alias("list_revenue")
    )
    top_products = null_safe_join(
        rank_by_revenue(products, *CATEGORY_KEY, top_n=top_n),
        category_totals,
        CATEGORY_KEY,
    )
    return top_products.withColumn(
        "share", safe_ratio(col("total_net_revenue"), col("list_revenue"))
    ).drop("list_revenue")


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and classify them as A, B or C using :data:`ABC_THRESHOLDS`."""
    revenue = col("total_net_revenue")
    products = sales.groupBy("product_id").agg(
        round_revenue(F.sum("net_revenue")).alias("total_net_revenue")
    )
    # Scale revenue to whole numbers so that sums are exact and products on a threshold are classified correctly.
    products_with_revenue = products.filter(revenue > 0).withColumns(
        {"units": rint(revenue * 10**REVENUE_DECIMALS), "one": lit(1)}
    )
    ranked = with_sliced_running_totals(
        products_with_revenue, [], [revenue.desc(), "product_id"], ["units", "one"]
    )
    running_total = col("running_units")
    grand_total = col("whole_units")
    preceding_total = when(col("running_one") == 1, 0.0).otherwise(
        running_total - col("units")
    )
    classes = (
        when(preceding_total * 100 < grand_total * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        revenue,
        col("running_one").alias("position"),
        (running_total / grand_total).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def forecast_demand(orders: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Forecast each product's units for the month after the data ends, using exponential smoothing.

    The recurrence unrolls to a weighted sum: the month at lag k has weight alpha * (1 - alpha)^k,
    or (1 - alpha)^k if it is the product's first. Months without orders contribute zero, so there is
    no need to build a dense time series.
    """
    month = month_index(col("order_date"))
    last_month = orders.agg(month_index(F.max("order_date"))).scalar()
    monthly_units = (
        filter_dated_orders(orders)
        .groupBy("product_id", month.alias("month"))
        .agg(F.sum("quantity").alias("units"))
    )
    with_age = monthly_units.withColumn("age", last_month - col("month"))
    decayed_units = col("units") * F.pow(lit(1 - alpha), "age")
    return with_age.groupBy("product_id").agg(
        (F.max("age") + 1).alias("months"),
        (
            alpha * F.sum(decayed_units) + (1 - alpha) * max_by(decayed_units, "age")
        ).alias("forecast_units"),
    )
