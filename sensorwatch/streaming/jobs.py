"""Streaming jobs over a topic dump, each a function of (spark, tables_dir).

A dump of the topic is replayed as a stream: its records are laid out as files
of successive arrival times and read a few files per micro-batch.  On a
cluster, point ``stream_records_kafka`` at the topic instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.validation import distinct_records
from ..settings import RECORD_COLUMNS, RESULT_FIELDS, configure_session, date_files_by_name, new_run_dir, path_exists, table_path
from ..sources.topic import stream_records
from .alarms import current_alarms
from .archive import archived_hours, read_archive, start_archive_query
from .stream_job import (
    UPDATE_SCHEMA,
    StreamPaths,
    discarded_copies,
    kept_readings,
    latest_results,
    read_sink,
    run_for_seconds,
    run_until_drained,
    start_validation_queries,
    start_window_query,
)

# Micro-batches that a replayed dump is read in.
REPLAY_BATCHES = 4


def replay_dump(spark: SparkSession, records_path: str, folder: str) -> tuple[str, int]:
    """Lay a topic dump out as files that a stream reads in order of arrival; returns folder and number of files."""
    dump = spark.read.parquet(records_path).select(*RECORD_COLUMNS)
    files = max(REPLAY_BATCHES, int(spark.conf.get("spark.sql.shuffle.partitions")), dump.rdd.getNumPartitions())
    dump.repartitionByRange(files, "timestamp", "partition", "offset").write.parquet(folder)
    date_files_by_name(spark, folder)
    return folder, files


def _replayed(spark: SparkSession, tables_dir: str, job: str) -> tuple[StreamPaths, DataFrame, int]:
    """The job's folders, the dump as a stream, and how many partitions its topic has."""
    configure_session(spark)
    paths = StreamPaths(new_run_dir(spark, job))
    dump = table_path(tables_dir, "sensor_records")
    source, files = replay_dump(spark, dump, os.path.join(paths.root, "input"))
    partitions = spark.read.parquet(dump).select("partition").distinct().count()
    return paths, stream_records(spark, source, max_files_per_trigger=-(-files // REPLAY_BATCHES)), partitions


def run_sensor_stream(spark: SparkSession, tables_dir: str, job: str = "sensor_stats_stream", outputs: tuple[str, ...] = ("updates",)) -> StreamPaths:
    """Replay the topic through the whole streaming job until drained; returns its folders."""
    paths, source, partitions = _replayed(spark, tables_dir, job)
    dead_letters = start_validation_queries(spark, source, paths, outputs=("dead_letters",))
    run_until_drained([start_window_query(spark, source, paths, topic_partitions=partitions, outputs=outputs), *dead_letters])
    return paths


def sensor_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final results of the streaming job: the newest published update per key."""
    return latest_results(spark, run_sensor_stream(spark, tables_dir))


def sensor_stats_update_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result update the streaming job published, with its micro-batch id."""
    paths = run_sensor_stream(spark, tables_dir, "sensor_stats_update_log")
    published = read_sink(spark, paths, "updates", UPDATE_SCHEMA)
    text = lambda c: F.col(c).cast("string")
    return published.select(text("key").alias("record_key"), text("value").alias("value"), *RESULT_FIELDS, F.col("batch").alias("batch_id"))


def dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings the streaming deduplication kept, once drained."""
    paths = run_sensor_stream(spark, tables_dir, "dedup_stream", ("kept",))
    return kept_readings(spark, paths).select("sensor_id", "window_start", "event_id", "partition", "offset", "event_time",
                                              "temperature_c", "humidity_pct")


def duplicate_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicates the streaming job discarded, as reported while the stream ran."""
    paths = run_sensor_stream(spark, tables_dir, "duplicate_report_stream", ("duplicates",))
    return discarded_copies(spark, paths).select(
        "partition", "offset", "sensor_id", "window_start", "event_id", "kept_partition", "kept_offset")


def climate_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch of time in which a sensor was out of range, by the alarms that the streaming job raised, corrected and ended."""
    paths = run_sensor_stream(spark, tables_dir, "climate_incidents", ("updates", "alarms"))
    return current_alarms(read_sink(spark, paths, "alarms"))


def archive_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archive holds per hour of event time once the topic has been replayed into it; rejects go to the dead letters."""
    paths, source, _ = _replayed(spark, tables_dir, "archive_readings")
    archive = paths.sink("archive")
    dead_letters = start_validation_queries(spark, source, paths, outputs=("dead_letters",))
    run_until_drained([start_archive_query(spark, source, archive, os.path.join(paths.root, "archiving")), *dead_letters])
    return archived_hours(read_archive(spark, archive))


def validate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome per distinct record from the two validation sinks: null for valid, else the reason code."""
    paths, source, _ = _replayed(spark, tables_dir, "validate_stream")
    run_until_drained(start_validation_queries(spark, source, paths))
    valid = read_sink(spark, paths, "valid_events").select("partition", "offset", F.lit(None).cast("string").alias("reason_code"))
    rejects = read_sink(spark, paths, "dead_letters").select("partition", "offset", "reason_code")
    return distinct_records(valid.unionByName(rejects))


def sensor_stats_timed(spark: SparkSession, tables_dir: str, seconds: float = 30.0) -> DataFrame:
    """The streaming job stopped after ``seconds`` of wall-clock time: the newest update per key so far."""
    paths, source, partitions = _replayed(spark, tables_dir, "sensor_stats_timed")
    query = start_window_query(spark, source, paths, available_now=False, topic_partitions=partitions)
    run_for_seconds([query], seconds)
    if not path_exists(spark, paths.sink("updates")):
        return spark.createDataFrame([], "sensor_id string, window_start string, window_end string, count bigint, "
                                         "avg_temperature_c double, max_temperature_c double, "
                                         "avg_humidity_pct double, schema_version int")
    return latest_results(spark, paths)


def batch_stream_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows where the drained streaming result differs from the batch result (lateness removals)."""
    from ..plans.result_jobs import sensor_stats_batch

    batch = sensor_stats_batch(spark, tables_dir).alias("b")
    stream = sensor_stats_stream(spark, tables_dir).alias("s")
    keys = ["sensor_id", "window_start"]
    joined = batch.join(stream, keys, "full_outer")
    differs = (
        ~F.col("b.count").eqNullSafe(F.col("s.count"))
        | ~F.col("b.avg_temperature_c").eqNullSafe(F.col("s.avg_temperature_c"))
        | ~F.col("b.max_temperature_c").eqNullSafe(F.col("s.max_temperature_c"))
        | ~F.col("b.avg_humidity_pct").eqNullSafe(F.col("s.avg_humidity_pct"))
    )
    return joined.where(differs).select(
        *keys,
        F.coalesce(F.col("b.count"), F.lit(0)).cast("bigint").alias("batch_count"),
        F.coalesce(F.col("s.count"), F.lit(0)).cast("bigint").alias("stream_count"),
        F.col("b.avg_temperature_c").alias("batch_avg_temperature_c"),
        F.col("s.avg_temperature_c").alias("stream_avg_temperature_c"),
    )
