"""Match partner order notices to deliveries from the internal feed, regardless of arrival order.

Either side can be arbitrarily late, so every order event must be retained. Events are stored with
their time slot, and each batch reads back only the events in the same or adjacent slots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    floor,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from orderloom.functions.dates import MICROS_PER_SECOND, time_bucket
from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.dedup import deduplicate, find_new_rows
from orderloom.operators.skew import HotKeys, join_with_hot_keys
from orderloom.schemas import build_schema
from orderloom.sources.tables import BatchTable

MATCH_WINDOW_SECONDS = 48 * 3600

_EVENTS_SCHEMA = build_schema(
    order_id=StringType(),
    is_notice=BooleanType(),
    seen_at=TimestampType(),
    slot=LongType(),
)
_MATCHES_SCHEMA = build_schema(
    order_id=StringType(),
    received_at=TimestampType(),
    sent_at=TimestampType(),
    delay_seconds=LongType(),
)


def _join_deliveries_to_notices(
    deliveries_df: DataFrame, notices_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    delivery_hot_keys = HotKeys.find(deliveries_df, join_keys)
    notice_hot_keys = HotKeys.find(notices_df, join_keys)
    if not notice_hot_keys:
        return join_with_hot_keys(deliveries_df, notices_df, delivery_hot_keys)
    is_hot = notice_hot_keys.matches()
    non_hot_df = join_with_hot_keys(
        deliveries_df.filter(~is_hot), notices_df.filter(~is_hot), delivery_hot_keys
    )
    return non_hot_df.unionByName(
        join_with_hot_keys(
            notices_df.filter(is_hot), deliveries_df.filter(is_hot), notice_hot_keys
        )
    )


class PartnerMatcher:
    """Maintains the matches table and its underlying order events under ``folder``.

    A notice matches every delivery of the same order received up to ``window_seconds`` before it was
    sent. ``window_seconds`` must not change for the lifetime of the tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = MATCH_WINDOW_SECONDS,
    ) -> None:
        self._sightings = BatchTable(spark, f"{folder}/sightings", _EVENTS_SCHEMA)
        self._matches = BatchTable(spark, f"{folder}/matches", _MATCHES_SCHEMA)
        self._window = window_seconds

    def track(self, feed: DataFrame, partner_feed: DataFrame) -> DataStreamWriter:
        """Return a stream writer that joins the two streams and appends each match once."""
        deliveries_df = feed.select(
            "order_id",
            lit(False).alias("is_notice"),
            col("received_at").alias("seen_at"),
        )
        notices_df = partner_feed.select("ord_no", lit(True), "sent_at")
        events_df = validate_not_null(deliveries_df.union(notices_df), ["order_id"])
        slot = time_bucket(col("seen_at"), self._window)
        return events_df.withColumn("slot", slot).writeStream.foreachBatch(
            self._add_batch
        )

    def matches(self) -> DataFrame:
        """Return all matches so far, with the notice's delay in whole seconds."""
        return self._matches.read()

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = None
        if self._sightings.exists():
            # Safe to collect: the date range bounds the slot count. The scan skips files with no matching slot.
            slots = {
                slot + offset
                for slot in batch_df.agg(collect_set("slot")).first()[0]
                for offset in (-1, 0, 1)
            }
            history_df = self._sightings.read(before=batch_id).filter(
                col("slot").isin(sorted(slots))
            )
        self._sightings.store(
            (
                deduplicate(batch_df)
                if history_df is None
                else find_new_rows(batch_df, history_df)
            ),
            batch_id,
        )

        events_df = self._sightings.read(only=batch_id).withColumn("is_new", lit(True))
        if history_df is not None:
            events_df = events_df.union(history_df.withColumn("is_new", lit(False)))
        self._matches.store(self._new_matches(events_df), batch_id)

    def _new_matches(self, events_df: DataFrame) -> DataFrame:
        """Return the matches where at least one side is new.

        The join keys are order ID and slot. Each notice joins to its own slot and the previous one, so an
        order that is re-sent all year is spread across tasks and compared only with notices close in time.
        Hot keys within a single slot are salted on whichever side is skewed.
        """
        slot = col("slot")
        deliveries_df = events_df.filter(~col("is_notice")).withColumnRenamed(
            "seen_at", "received_at"
        )
        notices_df = events_df.filter("is_notice").select(
            "order_id",
            explode(array(slot - 1, slot)).alias("slot"),
            col("seen_at").alias("sent_at"),
            col("is_new").alias("is_new_notice"),
        )
        delay_micros = unix_micros("sent_at") - unix_micros("received_at")
        return (
            _join_deliveries_to_notices(deliveries_df, notices_df, ["order_id", "slot"])
            .filter(
                delay_micros.between(0, self._window * MICROS_PER_SECOND)
                & (col("is_new") | col("is_new_notice"))
            )
            .withColumn("delay_seconds", floor(delay_micros / MICROS_PER_SECOND))
        )
