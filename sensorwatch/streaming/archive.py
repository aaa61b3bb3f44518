"""An archive of readings beyond the topic's retention, filled as the feed arrives.

Each event is kept once, as its first copy in order of arrival, under the hour
of its event time: ``hour=<hours since the epoch>/batch=<feed and micro-batch>``.
A late reading joins its own hour, however old; nothing expires.  A
micro-batch reads only those hours for which it has readings.

A retried micro-batch replaces what it wrote, and records taken in again, by
the same stream or another one, add nothing.  Copies of an event have one key
and so one topic partition, which delivers them in order of arrival.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_hour
from ..operators.validation import EVENT_COLUMNS, annotate_records, typed_events
from ..operators.windows import DEDUP_KEY, dedup_in_window
from ..settings import WINDOW_SECONDS, configure_session, delete_folder, list_folders, path_exists

ARCHIVE_SCHEMA = (
    "partition int, offset bigint, record_timestamp timestamp, event_id string, key string, sensor_id string, location string, "
    "event_time timestamp, emitted_at timestamp, schema_version int, temperature_c double, humidity_pct double, "
    "window_start timestamp, hour bigint, batch string"
)


def read_archive(spark: SparkSession, archive: str, folders: list[str] | None = None) -> DataFrame:
    """The archived readings, all or those of some ``hour=`` folders; a filter on ``hour`` reads only that hour's files."""
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", archive).parquet(*([archive] if folders is None else [os.path.join(archive, f) for f in folders]))


def add_readings(events: DataFrame, archive: str, staging: str, batch: str) -> None:
    """Archive the ``events`` that are not there yet, under the name ``batch``."""
    spark = events.sparkSession
    staged = os.path.join(staging, batch)
    columns = [c for c in EVENT_COLUMNS if c not in DEDUP_KEY]
    first = dedup_in_window(events, WINDOW_SECONDS, columns).drop("window_end").withColumn("hour", epoch_hour(F.col("event_time")))
    first.write.mode("overwrite").partitionBy("hour").parquet(staged)
    hours = [name for name in list_folders(spark, staged) if name.startswith("hour=")]
    if hours:
        new = spark.read.schema(ARCHIVE_SCHEMA).parquet(staged).withColumn("batch", F.lit(batch))
        known = [h for h in hours if path_exists(spark, os.path.join(archive, h))]
        if known:
            there = read_archive(spark, archive, known).where(F.col("batch") != batch)
            new = new.join(there.select("hour", *DEDUP_KEY), ["hour", *DEDUP_KEY], "left_anti")
        new.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(archive)
    delete_folder(spark, staged)


def start_archive_query(spark: SparkSession, records: DataFrame, archive: str, work: str, available_now: bool = True):
    """Archive the valid readings of a stream of topic records; ``work`` holds its checkpoint."""
    configure_session(spark)

    def add(events: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint, so a retried micro-batch has the same name.
        feed = events.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_readings(events, archive, os.path.join(work, "staged"), f"{feed}-{batch_id}")

    writer = typed_events(annotate_records(records)).writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(work, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def archived_hours(archive: DataFrame) -> DataFrame:
    """Per hour of event time: archived readings, distinct sensors, first and last arrival."""
    return archive.groupBy("hour").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("sensor_id").alias("sensors"),
        F.min("record_timestamp").alias("first_arrival"), F.max("record_timestamp").alias("last_arrival"),
    ).select(F.timestamp_seconds(F.col("hour") * 3600).alias("event_hour"), "readings", "sensors", "first_arrival", "last_arrival")
