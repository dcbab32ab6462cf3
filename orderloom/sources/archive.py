"""Archive format for input files: one row per numbered line for CSV, one row per file for JSON.

Audits, repairs and the quarantine operate on this format. A landing directory can be read into it, and
archived files can be restored to a landing directory for reingestion.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    replace,
    when,
)

from orderloom.functions.columns import row_index_in_partition
from orderloom.operators.running import with_row_numbers
from orderloom.operators.skew import lookup_join
from orderloom.schemas import CSV_ARCHIVE, ORDER_COLUMNS
from orderloom.sources.csv_files import parse_csv_line
from orderloom.sources.json_files import DOCUMENT_SEPARATOR
from orderloom.workspace import checkpoint

_WHITESPACE_ONLY_PATTERN = r"\A[\x00-\x20]+\z"


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of CSV files as numbered lines. File IDs start at 1 and follow arrival order.

    Large files are split into blocks and read in parallel. Each task indexes its own lines, and only the
    per-block line counts are combined to compute each block's starting line number.
    """
    metadata_cols = (
        f"_metadata.file_{suffix}"
        for suffix in ("path", "name", "modification_time", "block_start")
    )
    raw_lines = spark.read.text(path).select(
        *metadata_cols, col("value").alias("line_text")
    )
    lines = checkpoint(raw_lines.withColumn("place", row_index_in_partition()))

    block_keys = ["file_path", "file_block_start"]
    arrival_order = ["file_modification_time", "file_path"]
    block_stats = checkpoint(
        lines.groupBy("file_modification_time", *block_keys).agg(
            count(lit(1)).alias("lines"), F.min("place").alias("first_place")
        )
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    first_line_no = F.sum("lines").over(file_window) - col("lines") + 1
    line_offset = (first_line_no - col("first_place")).alias("shift")
    file_ids = with_row_numbers(
        block_stats.select(*arrival_order).distinct(), arrival_order, "file_id"
    )
    offsets = block_stats.join(file_ids, arrival_order).select(
        *block_keys, "file_id", line_offset
    )
    numbered_lines = lookup_join(lines, offsets, block_keys).withColumn(
        "line_no", col("place") + col("shift")
    )
    return numbered_lines.withColumnRenamed("file_modification_time", "received_at").to(
        CSV_ARCHIVE
    )


def is_data_line() -> Column:
    """Return a predicate matching archived CSV lines that are neither headers nor empty."""
    return (col("line_no") != 1) & (col("line_text") != "")


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of archived CSV files with the parsed order columns appended."""
    # Expand the struct with a generator so downstream filters do not reparse the line for each column.
    return lines.filter(is_data_line()).select(
        "*", inline(array(parse_csv_line(col("line_text"))))
    )


def restore_csv_files(lines: DataFrame, output_dir: str) -> None:
    """Append the archived CSV data lines to ``output_dir``, compacted into evenly sized CSV files.

    Ingestion maps fields by position and ignores headers, so it does not matter which file a line
    is in. Each task therefore writes its lines under one standard header, which avoids a shuffle, small
    files and skew from very large input files.
    """
    text = col("line_text")
    # Spark's reader drops whitespace-only lines; quoting preserves them as the same single field.
    record = when(
        text.rlike(_WHITESPACE_ONLY_PATTERN), concat(lit('"'), text, lit('"'))
    ).otherwise(text)
    header = when(row_index_in_partition() == 0, ",".join(ORDER_COLUMNS))
    text_lines = lines.filter(is_data_line()).select(concat_ws("\n", header, record))
    # Force one file per task regardless of the session config, as a second file would have no header.
    text_lines.write.mode("append").option("maxRecordsPerFile", 0).text(output_dir)


def restore_json_files(files: DataFrame, output_dir: str) -> None:
    """Append the archived JSON documents to ``output_dir``, compacted into evenly sized JSON text sequences.

    A document holds only about a dozen orders, so writing one file each would be dominated by per-file overhead.
    """
    # A document containing the separator is already malformed and must not split into two valid-looking ones.
    body = replace("body", lit(DOCUMENT_SEPARATOR), lit("\x00"))
    files.select(body).write.mode("append").text(output_dir, lineSep=DOCUMENT_SEPARATOR)
