"""Group each customer's incoming orders into sessions separated by an inactivity gap.

A late row can extend a session or merge two, and the walk-in account may never be inactive, so a
session's order IDs cannot be held in a single state value. Instead, the job stores aggregated activity
and recomputes only the sessions affected by each batch, using a regular distributed query.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType

from orderloom.functions.dates import (
    MICROS_PER_SECOND,
    month_index,
    time_bucket,
    utc_date,
)
from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.skew import HotKeys, join_with_hot_keys
from orderloom.schemas import build_schema
from orderloom.sources.merging import replace_rows, recover_and_read
from orderloom.sources.tables import BatchTable, Table
from orderloom.workspace import checkpoint

SESSION_GAP_SECONDS = 30 * 60

_SESSION_KEY = ("customer_id", "session_start")
_SLOT_KEY = ("customer_id", "slot")
_SESSIONS_SCHEMA = build_schema(
    customer_id=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    row_count=LongType(),
    order_count=LongType(),
    end_month=IntegerType(),
)
_ACTIVITY_SCHEMA = build_schema(
    customer_id=StringType(),
    order_id=StringType(),
    slot=LongType(),
    first_at=TimestampType(),
    last_at=TimestampType(),
    row_count=LongType(),
)


def _build_time_span_aggregates() -> list[Column]:
    return [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")]


def _within_gap(earlier: Column | str, later: Column | str, gap_seconds: int) -> Column:
    return unix_micros(later) - unix_micros(earlier) <= gap_seconds * MICROS_PER_SECOND


def _month_partition(timestamp: Column) -> Column:
    return month_index(utc_date(timestamp))


def aggregate_order_activity(
    feed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate the feed to one row per customer, order and time slot.

    The slot length equals the session gap, so all of a customer's rows in a slot belong to the same session.
    """
    received_at = col("received_at")
    return (
        validate_not_null(feed, ["order_id", "customer_id"])
        .groupBy(
            "customer_id",
            "order_id",
            time_bucket(received_at, gap_seconds).alias("slot"),
        )
        .agg(
            F.min(received_at).alias("first_at"),
            F.max(received_at).alias("last_at"),
            count(lit(1)).alias("row_count"),
        )
    )


def _with_session_start(spans_df: DataFrame, gap_seconds: int) -> DataFrame:
    window_spec = Window.partitionBy("customer_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = when(
        _within_gap(previous_end, "first_at", gap_seconds), None
    ).otherwise(col("first_at"))
    return spans_df.withColumn("opens_at", new_session_start).withColumn(
        "session_start", F.max("opens_at").over(window_spec)
    )


def _sum_up(activity_df: DataFrame) -> DataFrame:
    return activity_df.groupBy(*_SESSION_KEY).agg(
        F.max("last_at").alias("session_end"),
        F.sum("row_count").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
    )


def sessionize(
    activity_df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build sessions from the output of :func:`aggregate_order_activity`. The input is read more than once.

    Non-skewed customers need one shuffle. For hot keys, session boundaries are computed over time slots,
    whose count is bounded by the date range, and then joined back to the distributed activity rows.
    """
    hot_keys = HotKeys.find(activity_df, ["customer_id"])
    if not hot_keys:
        return _sum_up(_with_session_start(activity_df, gap_seconds))
    sessions_df = _sum_up(
        _with_session_start(activity_df.filter(~hot_keys.matches()), gap_seconds)
    )
    skewed_df = activity_df.filter(hot_keys.matches())
    slots_df = _with_session_start(
        skewed_df.groupBy(*_SLOT_KEY).agg(*_build_time_span_aggregates()), gap_seconds
    )
    joined_df = join_with_hot_keys(
        skewed_df,
        slots_df.select(*_SLOT_KEY, "session_start"),
        HotKeys.find(skewed_df, _SLOT_KEY),
    )
    return sessions_df.union(_sum_up(joined_df))


class SessionTracker:
    """Maintains the sessions table and its underlying activity table under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        self._activity = BatchTable(spark, f"{folder}/activity", _ACTIVITY_SCHEMA)
        self._sessions = Table(
            spark, f"{folder}/sessions", _SESSIONS_SCHEMA, ("end_month",)
        )
        self._gap = gap_seconds

    def track(self, feed: DataFrame) -> DataStreamWriter:
        """Return a stream writer that updates the sessions from the order stream."""
        return feed.writeStream.foreachBatch(self.add_batch)

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self._sessions.read().drop("end_month")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A replay overwrites the batch's activity and produces the same sessions."""
        self._activity.store(aggregate_order_activity(batch_df, self._gap), batch_id)
        new_activity_df = self._activity.read(only=batch_id)
        existing_df = recover_and_read(self._sessions)
        if existing_df is None:
            self._sessions.overwrite(self._sessions_in(new_activity_df))
            return

        affected_df = checkpoint(self._reached(existing_df, new_activity_df))
        prior_activity_df = checkpoint(self._earlier_activity(affected_df, batch_id))
        recomputed_df = checkpoint(
            self._sessions_in(prior_activity_df.unionByName(new_activity_df))
        )
        replace_rows(self._sessions, affected_df, recomputed_df, _SESSION_KEY)

    def _reached(self, existing_df: DataFrame, new_activity_df: DataFrame) -> DataFrame:
        """Return existing sessions within one gap of their customer's new activity, pruning older month partitions."""
        first_month = _month_partition(
            timestamp_seconds(unix_seconds(F.min("first_at")) - self._gap)
        )
        recent_df = existing_df.filter(
            col("end_month") >= new_activity_df.agg(first_month).scalar()
        )
        ends_within_gap = _within_gap("session_end", "first_at", self._gap)
        starts_within_gap = _within_gap("last_at", "session_start", self._gap)
        spans_df = new_activity_df.groupBy("customer_id").agg(
            *_build_time_span_aggregates()
        )
        return (
            recent_df.join(spans_df, "customer_id")
            .filter(ends_within_gap & starts_within_gap)
            .select(*existing_df.columns)
        )

    def _earlier_activity(self, sessions_df: DataFrame, batch_id: int) -> DataFrame:
        """Return activity from earlier batches for ``sessions_df``. Each customer's sessions must be consecutive."""
        span_aggs = [
            F.min("session_start").alias("since"),
            F.max("session_end").alias("until"),
        ]
        slot_range_df = sessions_df.agg(*span_aggs).select(
            *(time_bucket(col(bound), self._gap) for bound in ("since", "until"))
        )
        history_df = self._activity.read(before=batch_id).filter(
            col("slot").between(*slot_range_df.first())
        )
        joined_df = join_with_hot_keys(
            history_df,
            sessions_df.groupBy("customer_id").agg(*span_aggs),
            HotKeys.find(history_df, ["customer_id"]),
        )
        return joined_df.filter(
            col("first_at").between(col("since"), col("until"))
        ).drop("since", "until")

    def _sessions_in(self, activity_df: DataFrame) -> DataFrame:
        return sessionize(activity_df, self._gap).withColumn(
            "end_month", _month_partition(col("session_end"))
        )
