"""Sales star schema for reporting tools: a fact table with surrogate keys and three dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayname, dayofmonth, month, quarter, year
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from orderloom.analytics.products import build_product_dimension
from orderloom.operators.cleaning import filter_dated_orders
from orderloom.operators.joins import null_safe_join
from orderloom.operators.running import with_row_numbers
from orderloom.operators.skew import lookup_join
from orderloom.operators.totals import customer_summary
from orderloom.plans.lake import Lake
from orderloom.schemas import MONTH_COLUMNS, build_schema
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint, run_concurrently

_FACT_SCHEMA = build_schema(
    order_id=StringType(),
    date_key=IntegerType(),
    customer_key=LongType(),
    product_key=LongType(),
    region=StringType(),
    quantity=IntegerType(),
    gross_revenue=DoubleType(),
    net_revenue=DoubleType(),
    year=IntegerType(),
    month=IntegerType(),
)


def assign_surrogate_keys(key_table: Table, ids: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to the distinct ``ids`` missing from the two-column ``key_table``.

    Returns the full key mapping. The table is append-only, so keys already used in reports remain stable.
    """
    id_column, key_column = key_table.schema.names
    max_key = 0
    if key_table.exists():
        ids = null_safe_join(ids, key_table.read(), [id_column], "left_anti")
        max_key = key_table.read().agg(F.max(key_column)).first()[0] or 0
    numbered = with_row_numbers(ids, [id_column], key_column)
    return key_table.append(
        numbered.withColumn(key_column, col(key_column) + max_key)
    ).read()


def _date_key() -> Column:
    return (
        year("order_date") * 10_000
        + month("order_date") * 100
        + dayofmonth("order_date")
    ).alias("date_key")


def _build_date_dimension(sales: DataFrame) -> DataFrame:
    dates = filter_dated_orders(sales).select("order_date").distinct()
    return dates.select(
        _date_key(),
        "order_date",
        year("order_date").alias("year"),
        quarter("order_date").alias("quarter"),
        month("order_date").alias("month"),
        dayname("order_date").alias("weekday"),
    )


class StarSchema:
    """The tables ``fact_sales``, ``dim_customer``, ``dim_product`` and ``dim_date`` in a lake's gold layer."""

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self.facts = lake.gold("fact_sales", _FACT_SCHEMA, MONTH_COLUMNS)
        self.customers = lake.gold("dim_customer")
        self.products = lake.gold("dim_product")
        self.days = lake.gold("dim_date")

    def load(self, sales: DataFrame) -> None:
        """Overwrite all four tables from stored ``sales``, preserving existing customer and product surrogate keys."""
        customer_keys, product_keys, _ = run_concurrently(
            self._lake.spark,
            lambda: self._store_dimension(
                self.customers, "customer", customer_summary(sales.drop("order_id"))
            ),
            lambda: self._store_dimension(
                self.products, "product", build_product_dimension(sales)
            ),
            lambda: self.days.overwrite(_build_date_dimension(sales)),
        )
        passthrough_columns = [
            name for name in _FACT_SCHEMA.names if name in sales.columns
        ]
        facts = sales.select(
            *passthrough_columns, _date_key(), "customer_id", "product_id"
        )
        facts = lookup_join(facts, product_keys, ["product_id"])
        self.facts.overwrite(lookup_join(facts, customer_keys, ["customer_id"]))

    def _store_dimension(
        self, table: Table, entity: str, dimension: DataFrame
    ) -> DataFrame:
        """Write ``dimension`` with its surrogate keys and return the id-to-key mapping."""
        id_column = f"{entity}_id"
        key_table = self._lake.gold(
            f"{entity}_keys",
            build_schema(**{id_column: StringType(), f"{entity}_key": LongType()}),
        )
        dimension = checkpoint(dimension)
        keys = assign_surrogate_keys(key_table, dimension.select(id_column))
        table.overwrite(null_safe_join(keys, dimension, [id_column]))
        return keys
