"""Rejected records whose fault can be undone without guessing.

Four faults are undone, all that a record has of them:

* a leading byte-order mark is removed;
* ``schema_version`` ``"1"``, as text, becomes the number 1;
* a ``key`` that differs from ``payload.sensor_id`` only in ASCII letter case or
  surrounding spaces becomes that sensor id;
* an ``emitted_at`` that is absent or no instant becomes the record's arrival time.

Mended members are added at the end of the JSON text, where they replace those
of the same name.  So every other byte of the value, down to the digits of its
numbers, stays as the producer sent it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import as_text, member
from ..functions.timestamps import parse_iso_instant
from ..settings import WINDOW_SECONDS
from .changelog import newest_place
from .ordering import number_rows
from .validation import annotate_records, fence, parse_values
from .windows import DEDUP_KEY, arrival_order, assign_windows

BYTE_ORDER_MARK = "EFBBBF"


def _plain(text: Column) -> Column:
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def _mended_members(v: Column, arrival: Column) -> Column:
    """JSON text of the members to replace, comma-joined; empty if there are none."""
    sensor = member(member(v, "payload"), "sensor_id")
    key, sensor_id = as_text(member(v, "key")), as_text(sensor)
    arrived = F.date_format(arrival, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return F.concat_ws(
        ",",
        F.when(as_text(member(v, "schema_version")) == "1", F.lit('"schema_version":1')),
        F.when((key != sensor_id) & (_plain(key) == _plain(sensor_id)), F.concat(F.lit('"key":'), F.to_json(sensor))),
        F.when(parse_iso_instant(as_text(member(v, "emitted_at"))).isNull(), F.concat(F.lit('"emitted_at":"'), arrived, F.lit('"'))),
    )


def mended_values(rejects: DataFrame) -> DataFrame:
    """Dead letters (partition, offset, timestamp, raw, reason_code) as records with a mended ``value``; their reason becomes ``fault``."""
    marked = F.hex(F.substring("raw", 1, 3)) == BYTE_ORDER_MARK
    unmarked = rejects.select("partition", "offset", "timestamp", F.col("reason_code").alias("fault"),
                              F.when(marked, F.substring("raw", 4, (1 << 31) - 1)).otherwise(F.col("raw")).alias("value"))
    parsed = parse_values(unmarked)
    members = F.when(F.col("status") == "ok", _mended_members(F.col("_v"), F.col("timestamp")))
    text = F.regexp_replace(F.col("value").cast("string"), r"\}[ \t\n\r]*\z", "")
    value = F.when(F.length("members") > 0, F.concat(text, F.lit(","), F.col("members"), F.lit("}")).cast("binary")).otherwise(F.col("value"))
    return fence(parsed.withColumn("members", members).withColumn("value", value).select(*unmarked.columns), ("partition", "offset", "timestamp"))


def mended_events(rejects: DataFrame) -> DataFrame:
    """The dead letters that are valid once mended: their first reason code, mended value and typed columns."""
    accepted = annotate_records(mended_values(rejects)).where(F.col("reason_code").isNull())
    return accepted.select("partition", "offset", F.col("timestamp").alias("record_timestamp"), F.col("fault").alias("reason_code"), "value",
                           "event_id", "sensor_id", "event_time", "emitted_at", "temperature_c", "humidity_pct")


def with_new_readings(mended: DataFrame, events: DataFrame, window: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``adds_reading``: no event counts under the same sensor, window and event id, and no mended one arrived earlier."""
    first = assign_windows(mended, window).groupBy(*DEDUP_KEY).agg(F.min(arrival_order()).alias("_first"))
    # Of the many events, only those under the keys of the few mended ones go on.
    known = assign_windows(events, window).select(*DEDUP_KEY).join(first.select(*DEDUP_KEY), list(DEDUP_KEY), "left_semi")
    new = first.join(known, list(DEDUP_KEY), "left_anti").select("_first.partition", "_first.offset", F.lit(True).alias("adds_reading"))
    return mended.join(new, ["partition", "offset"], "left").withColumn("adds_reading", F.coalesce("adds_reading", F.lit(False)))


def write_mended_records(mended: DataFrame, topic: DataFrame, path: str) -> None:
    """Write mended events as the newest records of ``topic``, keyed by sensor, each in the partition it came from."""
    offset, timestamp = newest_place(topic)
    placed = number_rows(mended.select("partition", "record_timestamp", F.col("offset").alias("_old"), "sensor_id", "value"),
                         ["partition"], ["record_timestamp", "_old"], out="_n")
    placed.select(F.col("sensor_id").cast("binary").alias("key"), "value", "partition", (F.col("_n") + offset).alias("offset"),
                  F.greatest(F.current_timestamp(), F.lit(timestamp).cast("timestamp")).alias("timestamp")).write.parquet(path)
