"""File-level checks on incoming CSV files, computed from their numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nullif,
    sort_array,
    when,
    xxhash64,
)

from orderloom.functions.columns import all_not_null
from orderloom.functions.dates import ISO_DATE_FORMAT, parse_date
from orderloom.operators.running import with_running_totals
from orderloom.operators.skew import HotKeys, lookup_join, with_group_aggregates
from orderloom.schemas import ORDER_COLUMNS, REQUIRED_COLUMNS
from orderloom.sources.archive import is_data_line
from orderloom.sources.csv_files import parse_header_names, parse_csv_line
from orderloom.workspace import checkpoint

MIN_VALID_PERCENT = 90

_FINGERPRINT_COLUMNS = ("lines", "digest_a", "digest_b")
_HEADER_STATUSES = ("bad", "reordered", "ok")


def _header_status_index() -> Column:
    """Return a line's index into ``_HEADER_STATUSES``; every line other than line 1 is ``bad``."""
    names = parse_header_names(col("line_text"))
    status_index = when(names == lit(list(ORDER_COLUMNS)), 2).when(
        sort_array(names) == lit(sorted(ORDER_COLUMNS)), 1
    )
    return coalesce(when(col("line_no") == 1, status_index), lit(0))


def _summarise_files(lines: DataFrame, position: Column) -> DataFrame:
    """Return one row per file, with a 128-bit fingerprint covering each line's text and ``position``.

    Line hashes are combined with XOR, which is order-independent, so even large files need no collect or sort.
    """
    position = position.cast("long")
    line_count = count(lit(1))
    return lines.groupBy("file_id").agg(
        F.max(_header_status_index()).alias("header_grade"),
        count_if(is_data_line()).alias("data_lines"),
        line_count.alias("lines"),
        bit_xor(xxhash64(position, "line_text")).alias("digest_a"),
        bit_xor(xxhash64(-position, "line_text")).alias("digest_b"),
        ((F.min(position) != 1) | (F.max(position) != line_count)).alias("has_gaps"),
    )


def audit_csv_files(lines: DataFrame) -> DataFrame:
    """Return each file's header status, its data line count and the first file that it duplicates.

    A reordered header matters because the loader maps fields by position. Files are duplicates if they have
    the same lines in the same order; only files with gaps in their line numbers need a sort for this check.
    """
    files = checkpoint(_summarise_files(lines, col("line_no")))
    files_with_gaps = files.filter("has_gaps").select("file_id")
    if not files_with_gaps.isEmpty():
        lines_to_renumber = checkpoint(
            lookup_join(lines, files_with_gaps, ["file_id"], "left_semi")
        )
        renumbered = with_running_totals(
            lines_to_renumber.withColumn("line", lit(1)),
            ["file_id"],
            ["line_no"],
            ["line"],
        )
        files = checkpoint(
            files.filter(~col("has_gaps")).union(
                _summarise_files(renumbered, col("running_line"))
            )
        )
    with_original = with_group_aggregates(
        files, HotKeys.find(files, _FINGERPRINT_COLUMNS), original=F.min("file_id")
    )
    return with_original.select(
        "file_id",
        lit(list(_HEADER_STATUSES))[col("header_grade")].alias("header_status"),
        "data_lines",
        nullif("original", "file_id").alias("duplicate_of"),
    )


def validate_csv_files(
    lines: DataFrame,
    date_format: str = ISO_DATE_FORMAT,
    min_valid_percent: int = MIN_VALID_PERCENT,
) -> DataFrame:
    """Return each file's ``data_lines``, valid line count (``sound_lines``) and whether it is ``accepted``.

    A valid line has all required values and a parseable date. The date check catches files with reordered columns,
    whose lines may all be complete. Acceptance requires ``min_valid_percent`` valid lines, and at least one.
    """
    is_data = col("is_data")
    valid_count = col("sound_lines")
    fields = inline(array(parse_csv_line(col("line_text"))))
    is_valid = (
        is_data
        & all_not_null(REQUIRED_COLUMNS)
        & parse_date(col("order_date"), date_format).isNotNull()
    )
    by_file = lines.select("file_id", is_data_line().alias("is_data"), fields).groupBy(
        "file_id"
    )
    counts = by_file.agg(
        count_if(is_data).alias("data_lines"), count_if(is_valid).alias("sound_lines")
    )
    return counts.withColumn(
        "accepted",
        (valid_count > 0)
        & (valid_count * 100 >= col("data_lines") * min_valid_percent),
    )
