"""Event-time windows, per-window deduplication and lateness classes.

A reading belongs to the epoch-aligned window of ``size`` seconds that holds
its event time (start included, end excluded).  Within a (sensor, window) the
first copy of an event id in arrival order (record timestamp, partition,
offset) is kept; later copies are duplicates whatever their payload.  The
same id in another window or under another sensor is a separate reading.

Deduplication is a grouped ``min_by`` keyed by (sensor, window, event id), so
it combines map-side and spreads a hot sensor over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import plus_seconds, seconds_between, window_start
from ..settings import ALLOWED_LATENESS_SECONDS, WINDOW_SECONDS

DEDUP_KEY = ("sensor_id", "window_start", "event_id")
KEPT_COLUMNS = (
    "partition", "offset", "record_timestamp", "event_time", "emitted_at", "location",
    "temperature_c", "humidity_pct",
)


def arrival_order():
    return F.struct("record_timestamp", "partition", "offset")


def assign_windows(events: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Add window_start and window_end to typed events (by their event_time)."""
    start = window_start(F.col("event_time"), size)
    return events.withColumn("window_start", start).withColumn("window_end", plus_seconds(F.col("window_start"), size))


def tumbling_window_assign(events: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """(partition, offset, sensor_id, event_time, window_start, window_end) of each event."""
    return assign_windows(events, size).select(
        "partition", "offset", "sensor_id", "event_time", "window_start", "window_end"
    )


def dedup_in_window(events: DataFrame, size: int = WINDOW_SECONDS, columns=KEPT_COLUMNS) -> DataFrame:
    """Kept readings: the first copy in arrival order per (sensor_id, window_start, event_id).

    Output columns: sensor_id, window_start, window_end, event_id and the kept
    copy's ``columns``.  Name only those needed: they all travel to where
    copies meet.
    """
    windowed = assign_windows(events, size)
    first = F.min_by(F.struct(*columns), arrival_order()).alias("kept")
    kept = windowed.groupBy(*DEDUP_KEY).agg(first)
    return kept.select(
        *DEDUP_KEY, plus_seconds(F.col("window_start"), size).alias("window_end"),
        *[F.col(f"kept.{c}").alias(c) for c in columns],
    )


def duplicate_copies(events: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Every discarded copy, with the kept copy's partition, offset and timestamp.

    Copies of one event id in one window are few, so they meet in a window
    over the deduplication key.  Repeated deliveries of one record are not
    copies of it, but each is listed if the record itself is discarded.
    """
    windowed = assign_windows(events, size).select(*DEDUP_KEY, "partition", "offset", "record_timestamp")
    first = F.min(arrival_order()).over(Window.partitionBy(*DEDUP_KEY))
    found = windowed.withColumn("_kept", first).where(~((F.col("partition") == F.col("_kept.partition")) & (F.col("offset") == F.col("_kept.offset"))))
    return found.select(
        *DEDUP_KEY, "partition", "offset", "record_timestamp", F.col("_kept.partition").alias("kept_partition"),
        F.col("_kept.offset").alias("kept_offset"), F.col("_kept.record_timestamp").alias("kept_timestamp"),
    )


def classify_lateness(kept: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Add arrival, lateness_class (early, late, expired) and seconds_after_end to kept readings."""
    arrival = F.col("record_timestamp")
    end = F.col("window_end")
    deadline = plus_seconds(end, lateness)
    cls = F.when(arrival < end, F.lit("early")).when(arrival < deadline, F.lit("late")).otherwise(F.lit("expired"))
    return kept.withColumn("arrival", arrival).withColumn("lateness_class", cls).withColumn(
        "seconds_after_end", seconds_between(arrival, end)
    )


def not_expired(kept: DataFrame, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Kept readings that arrived before their window end plus the allowed lateness."""
    return kept.where(F.col("record_timestamp") < plus_seconds(F.col("window_end"), lateness))
