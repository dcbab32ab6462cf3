"""Table definitions for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StringType, StructType

from orderloom import schemas
from orderloom.settings import Settings
from orderloom.sources.merging import publish_pending
from orderloom.sources.tables import Table
from orderloom.workspace import new_scratch_path

_CORRECTIONS_SCHEMA = schemas.build_schema(
    schemas.BRONZE_SALES, order_date=DateType(), correction_no=LongType()
)
_ERASURES_SCHEMA = schemas.build_schema(order_id=StringType())


class Lake:
    """The tables and landing paths shared by the batch jobs, configured by ``settings``.

    Jobs that need extra columns per order can pass an extended bronze or silver schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        bronze_schema: StructType = schemas.BRONZE_SALES,
        silver_schema: StructType = schemas.SILVER_SALES,
    ) -> None:
        bronze = settings.bronze_path
        silver = settings.silver_path
        fmt = settings.table_format
        sales_partitions = (
            (*schemas.MONTH_COLUMNS, "day")
            if settings.partition_by_day
            else schemas.MONTH_COLUMNS
        )
        self.spark = spark
        self.settings = settings
        self.csv_landing = f"{bronze}/csv/sales"
        self.json_landing = f"{bronze}/json/sales"
        self.feed_landing = f"{bronze}/parquet/order_feed"
        self.booked_landing = f"{bronze}/parquet/booked_orders"
        self.partner_landing = f"{bronze}/parquet/partner_orders"
        self.returns_landing = f"{bronze}/parquet/order_returns"
        self.bronze = Table(spark, f"{bronze}/sales", bronze_schema, fmt=fmt)
        self.quarantine = Table(
            spark, f"{bronze}/quarantine", schemas.QUARANTINED_LINES, fmt=fmt
        )
        self.deliveries = Table(
            spark, f"{bronze}/deliveries", schemas.FILE_VALIDATION_RESULTS, fmt=fmt
        )
        self.rejected_files = Table(
            spark, f"{bronze}/rejected_files", schemas.CSV_ARCHIVE, fmt=fmt
        )
        self.returns = Table(spark, f"{bronze}/returns", schemas.ORDER_RETURNS, fmt=fmt)
        self.rejected_returns = Table(
            spark, f"{bronze}/rejected_returns", schemas.ORDER_RETURNS, fmt=fmt
        )
        self.corrections = Table(
            spark, f"{bronze}/corrections", _CORRECTIONS_SCHEMA, fmt=fmt
        )
        self.erasures = Table(
            spark, f"{bronze}/erased_orders", _ERASURES_SCHEMA, fmt=fmt
        )
        self.silver = Table(
            spark, f"{silver}/sales", silver_schema, sales_partitions, fmt
        )
        self.sales_by_category = Table(
            spark, f"{silver}/sales_by_category", schemas.CATEGORY_TOTALS, fmt=fmt
        )
        self.sales_by_region = Table(
            spark, f"{silver}/sales_by_region", schemas.REGION_TOTALS, fmt=fmt
        )
        self.customer_summary = self.gold("customer_summary", schemas.CUSTOMER_SUMMARY)

    @classmethod
    def scratch(cls, spark: SparkSession, **layer_schemas: StructType) -> "Lake":
        """Return a new, empty lake in the shared scratch folder."""
        return cls(
            spark, Settings.under(new_scratch_path(spark, "lake")), **layer_schemas
        )

    def sales(self) -> DataFrame:
        """Read the silver sales table after completing any interrupted merge."""
        publish_pending(self.silver)
        return self.silver.read()

    def live_folder(self, job_name: str) -> str:
        """Return the folder for a streaming job's tables and checkpoint."""
        return f"{self.settings.silver_path}/live/{job_name}"

    def gold(
        self,
        name: str,
        schema: StructType | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> Table:
        """Return the gold report table ``name``."""
        return Table(
            self.spark,
            f"{self.settings.gold_path}/{name}",
            schema,
            partition_by,
            self.settings.table_format,
        )
