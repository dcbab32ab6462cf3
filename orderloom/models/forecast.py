"""Daily revenue forecast per region: the regional level scaled by seasonal and day-of-week factors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from orderloom.functions.money import finite_or_null
from orderloom.operators.joins import null_safe_join
from orderloom.workspace import checkpoint

# Exactly 52 weeks, so weekdays are weighted equally and align year over year.
YEAR_DAYS = 364


def _compute_weekday_factors(past_year_df: DataFrame, horizon_days: int) -> Column:
    """Return the expected order volume, relative to the daily mean, for the seven days starting at the origin.

    The factors use order counts across all regions. Revenue is too noisy: a single bulk order would be
    mistaken for seasonality.
    """

    def relative_volume(day_filter: Column, day_count: float) -> Column:
        mean_daily_orders = F.sum("orders") / YEAR_DAYS
        return F.sum(when(day_filter, col("orders"))) / day_count / mean_daily_orders

    days_ahead = col("days_ahead")
    seasonal_factor = coalesce(
        relative_volume(days_ahead < horizon_days - YEAR_DAYS, horizon_days), lit(1.0)
    )
    weekday_factors = (
        coalesce(relative_volume(pmod(days_ahead, 7) == day, YEAR_DAYS / 7), lit(0.0))
        for day in range(7)
    )
    return past_year_df.agg(
        array(*(seasonal_factor * factor for factor in weekday_factors))
    ).scalar()


def forecast_revenue(
    sales: DataFrame, origin: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each region's net revenue for ``horizon_days`` from ``origin``, using only earlier orders.

    The result also includes the actual revenue and the past year's daily mean as a baseline.
    """
    if not 0 < horizon_days <= YEAR_DAYS:
        raise ValueError(f"horizon_days must be from 1 to {YEAR_DAYS}")
    days_ahead, zero = col("days_ahead"), lit(0.0)
    daily_df = checkpoint(
        sales.filter(col("order_date") < origin + timedelta(days=horizon_days))
        .groupBy("region", datediff("order_date", lit(origin)).alias("days_ahead"))
        .agg(
            F.sum("net_revenue").alias("net"),
            F.sum(finite_or_null(col("net_revenue"))).alias("finite_net"),
            count(lit(1)).alias("orders"),
        )
    )
    in_past_year = days_ahead.between(-YEAR_DAYS, -1)

    def daily_mean(amount_col: str) -> Column:
        return coalesce(F.sum(when(in_past_year, col(amount_col))), zero) / YEAR_DAYS

    regions_df = (
        daily_df.filter(days_ahead < 0)
        .groupBy("region")
        .agg(
            daily_mean("net").alias("baseline_net"),
            greatest(daily_mean("finite_net"), zero).alias("level"),
        )
    )
    horizon_df = regions_df.withColumn(
        "days_ahead", explode(sequence(lit(0), lit(horizon_days - 1)))
    )
    factors = _compute_weekday_factors(daily_df.filter(in_past_year), horizon_days)
    return null_safe_join(
        horizon_df, daily_df.filter(days_ahead >= 0), ["region", "days_ahead"], "left"
    ).select(
        "region",
        date_add(lit(origin), days_ahead).alias("sales_day"),
        coalesce("net", zero).alias("actual_net"),
        "baseline_net",
        (col("level") * factors[pmod(days_ahead, 7)]).alias("forecast_net"),
    )
