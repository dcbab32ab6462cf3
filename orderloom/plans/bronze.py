"""Ingestion: loads raw orders into bronze, only checking required columns and adding an ingestion timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from orderloom.functions.columns import all_not_null, concat_matching_names
from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.enrich import add_ingestion_timestamp
from orderloom.operators.inspection import FrameInfo, RowCountObserver
from orderloom.operators.skew import lookup_join
from orderloom.plans.lake import Lake
from orderloom.quality.files import validate_csv_files
from orderloom.quality.repairs import realign_columns
from orderloom.schemas import REQUIRED_COLUMNS
from orderloom.sources.archive import parse_data_lines, read_csv_lines
from orderloom.sources.csv_files import read_csv
from orderloom.sources.json_files import parse_with_schema, read_json_files
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint


class BatchRejectedError(RuntimeError):
    """Raised when a batch is empty or has too many invalid rows to load."""


def load_bronze(
    raw: DataFrame,
    bronze: Table,
    mode: str = "overwrite",
    max_rejected_share: float | None = None,
) -> list[FrameInfo]:
    """Write the rows of ``raw`` whose required columns are non-null to bronze, with an ingestion timestamp.

    Returns the schema and row count before and after validation. ``raw`` is scanned once. If ``max_rejected_share``
    is set, a batch that is empty or exceeds it raises :class:`BatchRejectedError` before bronze is modified.
    """
    if bronze.is_stream_sink():
        raise ValueError(
            f"{bronze.path} is written by a streaming job; deliver the files to that job instead"
        )
    raw_observer = RowCountObserver(raw)
    valid_observer = RowCountObserver(validate_not_null(raw_observer.rows))
    valid_df = valid_observer.rows
    if max_rejected_share is not None:
        valid_df = checkpoint(valid_df)
        total_count = raw_observer.count()
        valid_count = valid_observer.count()
        if (
            not total_count
            or total_count - valid_count > total_count * max_rejected_share
        ):
            raise BatchRejectedError(
                f"{valid_count} of {total_count} delivered rows are complete; the lake is left as it was"
            )
    bronze.write(add_ingestion_timestamp(valid_df), mode)
    return [raw_observer.report("delivered"), valid_observer.report("validated")]


def ingest_csv(lake: Lake, mode: str = "overwrite") -> list[FrameInfo]:
    """Load the lake's CSV landing folder into bronze."""
    return load_bronze(
        read_csv(lake.spark, lake.csv_landing),
        lake.bronze,
        mode,
        lake.settings.max_rejected_share,
    )


def ingest_json(lake: Lake, mode: str = "overwrite") -> list[FrameInfo]:
    """Load the lake's JSON landing folder into bronze, skipping malformed files."""
    orders = parse_with_schema(read_json_files(lake.spark, lake.json_landing))
    return load_bronze(orders, lake.bronze, mode, lake.settings.max_rejected_share)


def ingest_with_quarantine(
    lake: Lake, lines: DataFrame, mode: str = "overwrite", by_header: bool = False
) -> list[FrameInfo]:
    """Load numbered CSV ``lines`` into bronze and write the rejected ones to the quarantine table.

    A rejected line is stored verbatim with its source file, line number and missing required columns,
    so that the sender can fix it. Lines are parsed once, and each ends up in exactly one of the two tables.
    Fields are mapped by position or, with ``by_header``, by the column names in their file's header.
    """
    is_rejected = ~all_not_null(REQUIRED_COLUMNS)
    lines = lines.select(
        "file_id",
        "file_name",
        "line_no",
        "line_text",
        col("line_text").alias("as_sent"),
    )
    parsed = parse_data_lines(realign_columns(lines) if by_header else lines)
    checked = checkpoint(
        parsed.withColumn("line_text", when(is_rejected, col("as_sent"))).drop(
            "as_sent"
        )
    )
    null_columns = concat_matching_names(
        {name: col(name).isNull() for name in REQUIRED_COLUMNS}
    )
    counts = load_bronze(checked, lake.bronze, mode, lake.settings.max_rejected_share)
    lake.quarantine.write(
        checked.filter(is_rejected).withColumn("null_columns", null_columns), mode
    )
    return counts


def ingest_checked_csv(lake: Lake, mode: str = "overwrite") -> list[FrameInfo]:
    """Load the lake's CSV landing folder, mapping fields by header name and quarantining invalid lines."""
    return ingest_with_quarantine(
        lake, read_csv_lines(lake.spark, lake.csv_landing), mode, by_header=True
    )


def ingest_valid_files(
    lake: Lake, lines: DataFrame, mode: str = "append"
) -> list[FrameInfo]:
    """Validate each file in the numbered CSV ``lines``, then load the valid lines of the accepted files.

    A rejected file is stored in full, including its header, so that it can be fixed and resent. Bronze is never
    overwritten with an empty batch: an overwrite with no accepted files raises :class:`BatchRejectedError`.
    """
    validation_results = checkpoint(
        validate_csv_files(lines, lake.settings.date_format)
    )
    rejected_files = validation_results.filter(~col("accepted")).select(
        "file_id", lit(True).alias("is_rejected")
    )
    flagged_lines = lookup_join(lines, rejected_files, ["file_id"], "left")
    lake.deliveries.write(validation_results, mode)
    lake.rejected_files.write(flagged_lines.filter("is_rejected"), mode)
    orders = parse_data_lines(flagged_lines.filter(isnull("is_rejected")))
    return load_bronze(
        orders,
        lake.bronze,
        mode,
        max_rejected_share=1.0 if mode == "overwrite" else None,
    )


def ingest_gated_csv(lake: Lake, mode: str = "overwrite") -> list[FrameInfo]:
    """Load the valid files in the lake's CSV landing folder and reject the rest."""
    return ingest_valid_files(lake, read_csv_lines(lake.spark, lake.csv_landing), mode)


def build_file_validation_report(lake: Lake) -> DataFrame:
    """Return each file's validation result and ``stored_rows`` count. Requires a ``file_id`` column in bronze."""
    row_counts = (
        lake.bronze.read().groupBy("file_id").agg(count(lit(1)).alias("stored_rows"))
    )
    return (
        lake.deliveries.read()
        .join(row_counts, "file_id", "left")
        .fillna(0, "stored_rows")
    )
