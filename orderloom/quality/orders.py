"""Detects gaps in order id sequences and duplicate purchases entered under different order ids."""

import decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    concat,
    inline,
    left,
    length,
    lit,
    lpad,
    ltrim,
    pandas_udf,
    right,
    rtrim,
    sort_array,
    substr,
)

from orderloom.operators.cleaning import (
    filter_known_customer_orders,
    filter_dated_orders,
)
from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.running import with_offset_values
from orderloom.operators.skew import HotKeys, with_group_aggregates
from orderloom.workspace import checkpoint

PURCHASE_KEY = ("customer_id", "order_date", "product_id", "quantity", "unit_price")

_DIGITS = "0123456789"
# Numbers that differ only in this many trailing digits form a block. The leading digits are kept as a string.
_BLOCK_DIGITS = 4


def find_duplicate_purchases(sales: DataFrame) -> DataFrame:
    """Return known customers' orders that duplicate a :data:`PURCHASE_KEY`, with the lowest order id for that key.

    Deduplication misses these because their ids differ. They may be intentional, so they are only reported.
    """
    purchases = filter_known_customer_orders(filter_dated_orders(sales)).select(
        "order_id", *PURCHASE_KEY, "net_revenue"
    )
    with_original = with_group_aggregates(
        purchases,
        HotKeys.find(purchases, PURCHASE_KEY),
        repeats_order=F.min("order_id"),
    )
    return with_original.filter(col("order_id") != col("repeats_order"))


def _number_blocks(orders: DataFrame) -> DataFrame:
    """Return the sorted, distinct order number suffixes (``endings``) for each ``series`` and ``block``."""
    order_id = col("order_id")
    digits = col("digits")
    series = rtrim(order_id, lit(_DIGITS))
    ids = orders.select(
        series.alias("series"), substr(order_id, length(series) + 1).alias("digits")
    )
    block = ltrim(left(digits, length(digits) - _BLOCK_DIGITS), lit("0")).alias("block")
    suffixes = sort_array(
        collect_set(right(digits, lit(_BLOCK_DIGITS)).cast("int"))
    ).alias("endings")
    return ids.filter(digits != "").groupBy("series", block).agg(suffixes)


def _number(suffix: Column) -> Column:
    return concat("block", lpad(suffix.cast("string"), _BLOCK_DIGITS, "0"))


def _count_missing_between(before: Column, after: Column) -> Column:
    """Return a gap's bounds and size using arbitrary-precision arithmetic, which Spark's numeric types lack."""

    @pandas_udf("first_missing string, last_missing string, missing_orders double")
    def compute_gaps(lows: pd.Series, highs: pd.Series) -> pd.DataFrame:
        with decimal.localcontext(
            decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX)
        ):
            bounds = [
                (decimal.Decimal(low) + 1, decimal.Decimal(high) - 1)
                for low, high in zip(lows, highs)
            ]
            gaps = [
                (str(first), str(last), float(last - first + 1))
                for first, last in bounds
            ]
        return pd.DataFrame(
            gaps, columns=["first_missing", "last_missing", "missing_orders"]
        )

    return compute_gaps(before, after)


def find_sequence_gaps(orders: DataFrame) -> DataFrame:
    """Return the ranges of order numbers missing between those present in ``orders``.

    Each id is parsed as a ``series`` prefix followed by a number; ids without trailing digits are skipped. Numbers
    can be arbitrarily long, so range bounds are returned as strings. One series may hold all orders, so to avoid
    skew, gaps are found within blocks of numbers and then between adjacent blocks.
    """
    observer = RowCountObserver(_number_blocks(orders))
    blocks = checkpoint(observer.rows)
    suffixes = col("endings")
    before = col("before")
    after = col("after")
    adjacent_pairs = arrays_zip(suffixes, F.slice(suffixes, 2, 10**_BLOCK_DIGITS))
    within_blocks = blocks.select(
        "series", "block", inline(adjacent_pairs).alias("before", "after")
    ).filter(after - before > 1)
    within_blocks = within_blocks.select(
        "series", _number(before).alias("before"), _number(after).alias("after")
    )

    bounds = blocks.withColumns(
        {"first": _number(array_min(suffixes)), "before": _number(array_max(suffixes))}
    )
    hot_keys = HotKeys.find(bounds, ["series"], observer.count())
    between_blocks = with_offset_values(
        bounds.drop("endings"),
        hot_keys,
        [length("block"), "block"],
        1,
        after=col("first"),
    )

    adjacent_pairs = within_blocks.union(
        between_blocks.select(*within_blocks.columns).filter(after.isNotNull())
    )
    gaps = adjacent_pairs.select(
        "series", inline(array(_count_missing_between(before, after)))
    )
    return gaps.filter(col("missing_orders") > 0)
