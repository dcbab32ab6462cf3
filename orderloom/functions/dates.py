"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

ISO_DATE_FORMAT = "yyyy-MM-dd"
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ISO_DATE_REGEX = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: Column, date_format: str = ISO_DATE_FORMAT) -> Column:
    """Parse ``text`` as a date, returning null unless it matches ``date_format`` exactly. Never raises."""
    if date_format == ISO_DATE_FORMAT:
        # A regex check and a cast take a third of the time of the general date parser.
        return when(text.rlike(_ISO_DATE_REGEX), text.try_cast("date"))
    parsed_date = try_to_date(text, date_format)
    return when(F.year(parsed_date).between(1, 9999), parsed_date)


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC calendar month of ``timestamp``."""
    return trunc(utc_date(timestamp), "month")


def month_index(date_col: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(year: Column, month: Column) -> Column:
    """Return a ``yyyy-MM`` string, or null if ``year`` is null."""
    return when(year.isNotNull(), format_string("%04d-%02d", year, month))
