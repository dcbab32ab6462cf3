"""Revenue arithmetic. Amounts are doubles; NaN propagates through sums and sorts above every number."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

# Price and discount have two decimal places each, so revenue has four.
REVENUE_DECIMALS = 4


def gross_revenue() -> Column:
    """Return an order's value before discount."""
    return col("quantity") * col("unit_price")


def net_revenue() -> Column:
    """Return an order's value after discount; negative if the discount is above 1."""
    return gross_revenue() * (1.0 - col("discount"))


def round_revenue(total: Column) -> Column:
    """Round ``total`` to remove floating-point summation error, so that equivalent totals compare equal."""
    return F.round(total, REVENUE_DECIMALS)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is null or rounds to zero at revenue precision."""
    return when(round_revenue(denominator) != 0, try_divide(numerator, denominator))


def finite_or_null(amount: Column) -> Column:
    """Return ``amount``, or null where it is NaN or infinite."""
    return when(F.abs(amount) < float("inf"), amount)


def money_sum(amount: Column, scale: int | None = None) -> Column:
    """Return the aggregate sum of ``amount`` as a double.

    The last digits of a floating-point sum depend on row order. If ``scale`` is set, amounts are summed
    as decimals with that scale, making the result independent of partitioning. Amounts that cannot be
    cast to decimal, such as NaN, are still included.
    """
    if scale is None:
        return F.sum(amount)
    decimal_amount = amount.try_cast(f"decimal(28,{scale})")
    exact_sum = F.sum(decimal_amount).cast("double")
    fallback_sum = F.sum(when(decimal_amount.isNull(), amount))
    return coalesce(exact_sum + fallback_sum, exact_sum, fallback_sum)
