"""Jobs over published results, stored partials and typed readings, each a function of (spark, tables_dir).

Tables used: ``aggregate_updates`` (the output topic, a keyed changelog),
``window_partials`` (partial summaries from several workers) and
``sensor_readings`` (typed readings waiting to be published).
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changelog, mending
from ..operators.stats import merge_partials, window_stats
from ..operators.validation import distinct_by, distinct_records, rejected_records
from ..operators.windows import dedup_in_window
from ..functions.timestamps import plus_seconds
from ..settings import WINDOW_SECONDS, configure_session, new_run_dir, table_path
from ..sources.result_table import ResultTable
from ..sources.topic import read_first_records, read_records
from . import batch_job, incremental_job, topic_jobs


def updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_records(spark, table_path(tables_dir, "aggregate_updates"))


def consume_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published result record, decoded, with partition and offset; tombstones kept."""
    return changelog.consume_results(updates(spark, tables_dir))


def compact_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compacted topic: newest live record per key, written as a table keyed by record_key."""
    compacted = changelog.compact(updates(spark, tables_dir))
    path = os.path.join(new_run_dir(spark, "compact_aggregates"), "table")
    compacted.repartition("record_key").write.mode("error").parquet(path)
    return changelog.compacted_view(spark.read.parquet(path))


def current_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-value table decoded into typed columns, materialized keyed by record_key."""
    current = changelog.current_results(changelog.compact(updates(spark, tables_dir)))
    path = os.path.join(new_run_dir(spark, "current_window_stats"), "table")
    current.repartition("record_key").write.mode("error").parquet(path)
    return spark.read.parquet(path)


def upsert_aggregates_incremental(spark: SparkSession, tables_dir: str,
                                  cutoff: str = "2026-03-02T07:30:00Z") -> DataFrame:
    """Build the latest-value table from records before ``cutoff``, then merge the later ones.

    A merge rewrites only the hours of results that it touches; merging the
    same records again yields the same rows.
    """
    recs = updates(spark, tables_dir)
    cut = F.lit(cutoff).try_cast("timestamp")
    table = ResultTable(spark, new_run_dir(spark, "upsert_aggregates"))
    table.merge(recs.where(F.col("timestamp") < cut))
    table.merge(recs.where(F.col("timestamp") >= cut))
    return changelog.compacted_view(table.read())


def aggregate_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result key: versions, deletions, first and last publication."""
    return changelog.version_history(updates(spark, tables_dir))


def aggregate_decode_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published records a consumer cannot decode into the eight-field result."""
    return changelog.decode_errors(updates(spark, tables_dir))


def aggregate_count_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions whose count fell below the previous version of the same key."""
    consumed = changelog.consume_results(updates(spark, tables_dir))
    return changelog.count_regressions(consumed).select("record_key", "offset", "count", "previous_offset", "previous_count")


def partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(table_path(tables_dir, "window_partials"))


def merge_window_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored partial summaries merged into final per-minute statistics."""
    merged = merge_partials(partials(spark, tables_dir))
    return merged.select(
        "sensor_id", "window_start", plus_seconds(F.col("window_start"), WINDOW_SECONDS).alias("window_end"),
        "count", "avg_temperature_c", "max_temperature_c", "avg_humidity_pct",
    )


def hourly_from_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored minute partials rolled up to hourly statistics."""
    rows = distinct_by(partials(spark, tables_dir), ["sensor_id", "window_start", "worker_id"])
    hourly = rows.withColumn("minute", F.col("window_start")).withColumn(
        "window_start", F.date_trunc("hour", F.col("window_start"))
    )
    hourly = hourly.withColumn("_partial_id", F.struct("minute", "worker_id"))
    merged = merge_partials(hourly, keys=("sensor_id", "window_start"), worker="_partial_id")
    return merged.select(
        "sensor_id", "window_start", plus_seconds(F.col("window_start"), 3600).alias("window_end"),
        "count", "avg_temperature_c", "max_temperature_c", "avg_humidity_pct",
    )


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return spark.read.parquet(table_path(tables_dir, "sensor_readings"))


def readings_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics straight from typed readings: one row per reading id, incomplete rows left out."""
    rows = distinct_by(readings(spark, tables_dir), ["reading_id"]).where(
        F.col("event_time").isNotNull() & F.col("temperature_c").isNotNull() & F.col("humidity_pct").isNotNull()
    )
    as_events = rows.select(
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.col("emitted_at").alias("record_timestamp"), F.col("reading_id").alias("event_id"), "sensor_id",
        "location", "event_time", "emitted_at", "temperature_c", "humidity_pct",
    )
    return window_stats(dedup_in_window(as_events))


def publish_readings(spark: SparkSession, tables_dir: str, partitions: int = 3) -> DataFrame:
    """Readings wrapped in the version-1 envelope and written as topic records keyed by sensor."""
    path = os.path.join(new_run_dir(spark, "publish_readings"), "topic")
    published = batch_job.publish_readings_to_folder(readings(spark, tables_dir), path, partitions)
    return published.select("event_id", "key", "value")


# ---- the whole job ------------------------------------------------------------------------


def run_job(spark: SparkSession, tables_dir: str, job: str, n: int = 0, **options) -> batch_job.BatchOutputs:
    if n > 0:
        recs = read_first_records(configure_session(spark), table_path(tables_dir, "sensor_records"), n)
    else:
        recs = topic_jobs.records(spark, tables_dir)
    return batch_job.run_batch_job(spark, recs, new_run_dir(spark, job), **options)


def sensor_stats_batch(spark: SparkSession, tables_dir: str, window: int = WINDOW_SECONDS,
                       lateness: int = 60) -> DataFrame:
    """The whole job in batch: results as published (dead letters and changelog are written too)."""
    out = run_job(spark, tables_dir, "sensor_stats_batch", window=window, lateness=lateness)
    return out.read(spark, "results")


def sensor_stats_bounded(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The whole job over the first ``n`` records in arrival order (``n`` <= 0: all)."""
    out = run_job(spark, tables_dir, "sensor_stats_bounded", n=n)
    return out.read(spark, "results")


def aggregate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit tap written by the batch job alongside its results."""
    out = run_job(spark, tables_dir, "aggregate_audit")
    return out.read(spark, "audit")


def encode_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job's results as topic records: record_key and JSON value text."""
    out = run_job(spark, tables_dir, "encode_window_stats")
    changes = out.read(spark, "changelog")
    return changes.select(F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("value"))


def batch_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead-letter table the batch job writes."""
    out = run_job(spark, tables_dir, "dead_letters")
    return out.read(spark, "dead_letters")


def publish_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch job's results as published on the output topic, read back as its consumers see them."""
    out = run_job(spark, tables_dir, "publish_window_stats")
    return changelog.consume_results(out.read(spark, "changelog")).drop("is_tombstone")


def sensor_stats_incremental(spark: SparkSession, tables_dir: str, cuts: list[datetime] | None = None) -> DataFrame:
    """The whole job run slice by slice of arrival time, each run with what the earlier ones stored; cut at whole hours by default."""
    recs = topic_jobs.records(spark, tables_dir)
    bounds = [None, *(incremental_job.hourly_cuts(recs) if cuts is None else cuts), None]
    root = new_run_dir(spark, "sensor_stats_incremental")
    for start, end in zip(bounds, bounds[1:], strict=False):
        incremental_job.run_slice(spark, recs, root, start, end)
    return incremental_job.stored_results(spark, root)


def write_corrections(corrections: DataFrame, topic: DataFrame, path: str) -> None:
    """Write the ``key`` and ``value`` of each row as the newest record of its key in ``topic``."""
    offset, timestamp = changelog.newest_place(topic)
    changelog.numbered(corrections.select("key", "value"), first_offset=offset, not_before=timestamp).write.parquet(path)


def repair_published_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results missing, outdated or unfounded on the output topic, by a run over the whole input; their corrections are written as topic records."""
    published, run = updates(spark, tables_dir), new_run_dir(spark, "repair_published_results")
    wanted = run_job(spark, tables_dir, "repair_published_results").read(spark, "results")
    changelog.result_corrections(wanted, changelog.compact(published)).write.parquet(os.path.join(run, "corrections"))
    corrections = spark.read.parquet(os.path.join(run, "corrections"))
    write_corrections(corrections, published, os.path.join(run, "topic"))
    return corrections.select("record_key", "action", "count", "avg_temperature_c", "max_temperature_c", "avg_humidity_pct")


def retire_from_topic(published: DataFrame, history_path: str, topic_path: str, retention: int) -> DataFrame:
    """Add old results to the history table, then write their deletions; returns what was retired.

    The history keeps every retirement with its offset; ``retired_results`` has the last one of each key.
    """
    spark = published.sparkSession
    batch = os.path.join(history_path, f"run={uuid.uuid4().hex}")
    changelog.results_to_retire(published, retention).write.parquet(batch)
    retired = spark.read.parquet(batch)
    write_corrections(retired.select(F.col("record_key").cast("binary").alias("key"), F.lit(None).cast("binary").alias("value")), published, topic_path)
    return retired.drop("offset")


def retired_results(spark: SparkSession, history_path: str) -> DataFrame:
    """The history table: the last retired result of each key."""
    history = spark.read.parquet(history_path)
    columns = [c for c in history.columns if c not in ("record_key", "offset", "run")]
    return history.groupBy("record_key").agg(F.max_by(F.struct(*columns), "offset").alias("r")).select("record_key", "r.*")


def retire_results(spark: SparkSession, tables_dir: str, retention: int = 3600) -> DataFrame:
    """Results older than ``retention`` seconds, moved from the output topic to a history table."""
    run = new_run_dir(spark, "retire_results")
    return retire_from_topic(updates(spark, tables_dir), os.path.join(run, "history"), os.path.join(run, "topic"), retention)


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records that are valid once mended; those that add a reading are written as records of the input topic."""
    topic, out = topic_jobs.records(spark, tables_dir), batch_job.BatchOutputs(new_run_dir(spark, "recover_rejects"))
    batch_job.validate_to_table(topic, out.path("validated"))
    validated = out.read(spark, "validated")
    rejects = distinct_records(rejected_records(validated.withColumn("value", F.col("raw"))))
    mending.mended_events(rejects).write.parquet(out.path("mended"))
    mending.with_new_readings(out.read(spark, "mended"), batch_job.events_from_validated(validated)).write.parquet(out.path("recovered"))
    recovered = out.read(spark, "recovered")
    mending.write_mended_records(recovered.where("adds_reading"), topic, out.path("topic"))
    return recovered.select("partition", "offset", "reason_code", "event_id", "sensor_id", "event_time", "emitted_at", "temperature_c", "humidity_pct", "adds_reading")
