"""The sensor job as Structured Streaming queries.

Queries over one source of topic records, each with its own checkpoint:

* ``valid_events`` / ``dead_letters``: stateless validation, each outcome to
  its own sink.  Re-deliveries of a record are written again and collapse when
  the sink is read.
* ``windows``: valid readings get their event-time window; readings arriving
  at or after window end plus the allowed lateness are left out (they are not
  rejects).  Each micro-batch stores its readings, recomputes the hours
  that it touched from all their stored readings, with the
  batch job's own operators, and publishes the results of the windows for which it has some.

What a window has seen is kept as rows of a stored table, by hour of event
time, not in the engine's keyed state.  So a topic partition that lags hours
behind the others loses nothing, the result does not depend on how the input
was cut into micro-batches, and no window has to fit in one task.

Stored hours expire by the low mark: the smallest of all topic partitions'
newest arrival times, by the readings that count.  Within a partition arrival times only grow, so once the
mark passes the deadline of an hour's last window no reading can count there
any more.  The hour is then read no longer, and its files are deleted if
this run wrote them.

Every micro-batch writes under its batch id, and a retried batch replaces what
it wrote before.  Results are topic records, keyed and numbered, so that the
output topic's consumers read them as they are.
"""

from __future__ import annotations

import json
import os
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_hour, plus_seconds, window_start
from ..operators.changelog import OFFSETS_PER_WRITE, numbered_records
from ..operators.stats import format_results, window_stats
from ..operators.validation import annotate_records, rejected_records, typed_events
from ..operators.windows import DEDUP_KEY, dedup_in_window, duplicate_copies
from ..settings import ALLOWED_LATENESS_SECONDS, RECORD_SCHEMA, RESULT_FIELDS, WINDOW_SECONDS, configure_session, delete_folder, list_folders, write_text
from .alarms import AlarmWriter


@dataclass
class StreamPaths:
    root: str

    def sink(self, name: str) -> str:
        return os.path.join(self.root, "out", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


READING_COLUMNS = ("partition", "offset", "record_timestamp", "event_time", "temperature_c", "humidity_pct")
READING_SCHEMA = (
    "sensor_id string, window_start timestamp, event_id string, partition int, offset bigint, "
    "record_timestamp timestamp, event_time timestamp, temperature_c double, humidity_pct double, batch bigint, hour bigint"
)
UPDATE_SCHEMA = RECORD_SCHEMA + (
    ", sensor_id string, window_start string, window_end string, count bigint, "
    "avg_temperature_c double, max_temperature_c double, avg_humidity_pct double, schema_version int, batch bigint"
)


def counted_readings(records: DataFrame, window: int = WINDOW_SECONDS, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Valid readings with their window, less those that arrive after window end plus lateness."""
    windowed = typed_events(annotate_records(records)).withColumn("window_start", window_start(F.col("event_time"), window))
    deadline = plus_seconds(F.col("window_start"), window + lateness)
    return windowed.where(F.col("record_timestamp") < deadline).select("sensor_id", "window_start", "event_id", *READING_COLUMNS, epoch_hour(F.col("window_start")).alias("hour"))


def touched_results(readings: DataFrame, kept: DataFrame, batch_id: int, window: int = WINDOW_SECONDS) -> DataFrame:
    """Statistics of the windows for which this micro-batch has readings.

    Windows are picked once they are single rows: one of them may hold most of
    the readings, which would otherwise all meet in one task.
    """
    touched = readings.where(F.col("batch") == batch_id).select("sensor_id", "window_start").distinct()
    return window_stats(kept, window).join(touched, ["sensor_id", "window_start"], "left_semi")


def touched_events(readings: DataFrame, batch_id: int) -> DataFrame:
    """All stored copies of the events for which this micro-batch has one."""
    touched = readings.where(F.col("batch") == batch_id).select(*DEDUP_KEY).distinct()
    return readings.join(touched, list(DEDUP_KEY), "left_semi")


class WindowWriter:
    """What the ``windows`` query does with each micro-batch.

    After each one, ``progress`` holds the newest arrival per topic partition
    and the stored hours that are still open, by batch.  A restarted job goes on from there.
    """

    def __init__(self, paths: StreamPaths, window: int, lateness: int, topic_partitions: int | None, outputs: tuple[str, ...],
                 publish: Callable[[DataFrame, int], None] | None):
        self.paths, self.window, self.lateness = paths, window, lateness
        self.topic_partitions, self.outputs, self.publish = topic_partitions, outputs, publish
        self.alarms = AlarmWriter(paths.sink("alarms"), paths.sink("alarm_windows"))
        self.made: set[str] = set()
        self.last: int | None = None

    def _folder(self, sink: str, batch_id: int) -> str:
        return os.path.join(self.paths.sink(sink), f"batch={batch_id}")

    def _write(self, df: DataFrame, sink: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._folder(sink, batch_id))

    def _progress(self, spark: SparkSession, batch_id: int) -> tuple[dict[int, float], set[tuple[int, int]]]:
        """The newest arrival per partition and the open (batch, hour) folders when ``batch_id`` had been written."""
        if self.last != batch_id:
            text = spark.read.text(self._folder("progress", batch_id), wholetext=True).first()[0] if batch_id >= 0 else '{"newest": [], "stored": []}'
            found = json.loads(text)
            self.newest, self.stored = dict(found["newest"]), set(map(tuple, found["stored"]))
        return dict(self.newest), set(self.stored)

    def _closed(self, newest: dict[int, float]) -> int:
        """Hours before this one take no more readings; unknown until every topic partition has been seen."""
        if not self.topic_partitions or len(newest) < self.topic_partitions:
            return -(1 << 62)
        return int((min(newest.values()) - self.window - self.lateness) // 3600)

    def __call__(self, readings: DataFrame, batch_id: int) -> None:
        spark = readings.sparkSession
        newest, stored = self._progress(spark, batch_id - 1)
        folder = self._folder("readings", batch_id)
        # A reading of a closed hour can only be one delivered again.
        readings.where(F.col("hour") >= self._closed(newest)).write.mode("overwrite").partitionBy("hour").parquet(folder)
        self.made.add(folder)
        hours = {int(name.partition("=")[2]) for name in list_folders(spark, folder)}
        stored |= {(batch_id, hour) for hour in hours}
        if hours:
            self._write_results(self._stored(spark, sorted(s for s in stored if s[1] in hours)), batch_id)
            if "alarms" in self.outputs:
                self.alarms(spark.read.schema(UPDATE_SCHEMA).parquet(self._folder("updates", batch_id)), batch_id, self._closed(newest))
            arrived = self._stored(spark, [(batch_id, hour) for hour in hours]).groupBy("partition").agg(F.max(F.unix_micros("record_timestamp") / 1e6))
            newest |= {p: max(t, newest.get(p, t)) for p, t in arrived.collect()}
        open_ = {s for s in stored if s[1] >= self._closed(newest)}
        write_text(spark, os.path.join(self._folder("progress", batch_id), "progress.json"), json.dumps({"newest": sorted(newest.items()), "stored": sorted(open_)}))
        self.last, self.newest, self.stored = batch_id, newest, open_
        for old, hour in stored - open_:
            if self._folder("readings", old) in self.made:
                delete_folder(spark, os.path.join(self._folder("readings", old), f"hour={hour}"))

    def _stored(self, spark: SparkSession, folders: list[tuple[int, int]]) -> DataFrame:
        files = [os.path.join(self._folder("readings", b), f"hour={h}") for b, h in folders]
        return spark.read.schema(READING_SCHEMA).option("basePath", self.paths.sink("readings")).parquet(*files)

    def _write_results(self, readings: DataFrame, batch_id: int) -> None:
        kept = dedup_in_window(readings, self.window, (*READING_COLUMNS, "batch"))
        if "updates" in self.outputs:
            records = numbered_records(format_results(touched_results(readings, kept, batch_id, self.window)), first_offset=batch_id * OFFSETS_PER_WRITE)
            self._write(records, "updates", batch_id)
            if self.publish:
                self.publish(readings.sparkSession.read.schema(UPDATE_SCHEMA).parquet(self._folder("updates", batch_id)), batch_id)
        if "kept" in self.outputs:  # only copies that this micro-batch brought are new
            self._write(kept.where(F.col("batch") == batch_id).drop("batch"), "kept", batch_id)
        if "duplicates" in self.outputs:
            self._write(duplicate_copies(touched_events(readings, batch_id), self.window), "duplicates", batch_id)


def _started(writer, available_now: bool):
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_window_query(spark: SparkSession, records: DataFrame, paths: StreamPaths, window: int = WINDOW_SECONDS,
                       lateness: int = ALLOWED_LATENESS_SECONDS, available_now: bool = True, topic_partitions: int | None = None,
                       outputs: tuple[str, ...] = ("updates",), publish: Callable[[DataFrame, int], None] | None = None):
    """Keep the window results up to date and publish every update.

    ``outputs``: ``updates``, the results as topic records; ``kept``, the
    readings that count; ``duplicates``, their discarded copies; ``alarms``, for sensors
    out of range (see ``alarms``), which needs ``updates`` too.
    ``topic_partitions``, how many the topic has, lets stored hours expire; each
    partition's records must then come in order, as Kafka delivers them.
    ``publish`` gets each micro-batch's records and id, to send them to a live topic as well
    (see ``sources.topic.write_records_kafka``).
    """
    configure_session(spark)
    writer = WindowWriter(paths, window, lateness, topic_partitions, outputs, publish)
    query = counted_readings(records, window, lateness).writeStream.foreachBatch(lambda batch, batch_id: writer(batch, batch_id)).option("checkpointLocation", paths.checkpoint("windows"))
    return _started(query, available_now)


def start_validation_queries(spark: SparkSession, records: DataFrame, paths: StreamPaths, available_now: bool = True,
                             outputs=("valid_events", "dead_letters")):
    """Valid events and dead letters, each to its own parquet sink with its own checkpoint."""
    configure_session(spark)
    annotated = annotate_records(records)
    outcomes = {"valid_events": typed_events(annotated), "dead_letters": rejected_records(annotated)}
    return [_started(outcomes[name].writeStream.format("parquet").outputMode("append").option("path", paths.sink(name))
                     .option("checkpointLocation", paths.checkpoint(name)), available_now) for name in outputs]


def _newest(reports: DataFrame, keys: list[str]) -> DataFrame:
    """The last micro-batch's row for each value of ``keys``."""
    others = [c for c in reports.columns if c not in (*keys, "batch")]
    newest = reports.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch").alias("r"))
    return newest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def kept_readings(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The first copy, in arrival order, of each reading the stream has counted."""
    return _newest(read_sink(spark, paths, "kept"), ["sensor_id", "window_start", "event_id"])


def discarded_copies(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every later copy of a counted reading, with the partition and offset of the copy that counts."""
    return _newest(read_sink(spark, paths, "duplicates"), ["partition", "offset"])


def read_sink(spark: SparkSession, paths: StreamPaths, name: str, schema: str | None = None) -> DataFrame:
    path = paths.sink(name)
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The latest-value table of the published updates: the newest update per key."""
    return _newest(read_sink(spark, paths, "updates", UPDATE_SCHEMA), ["key"]).select(*RESULT_FIELDS)


def run_until_drained(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_for_seconds(queries, seconds: float) -> None:
    """Let the queries run for ``seconds`` of wall-clock time, then stop them."""
    deadline = time.monotonic() + seconds
    for q in queries:
        q.awaitTermination(max(0.0, deadline - time.monotonic()))
    for q in queries:
        q.stop()
