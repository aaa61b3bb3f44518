"""Contract constants and session helpers shared by every job.

The event contract is version 1 of the sensor envelope: six envelope members
holding a four-member payload.  Results are published per sensor and 60 s
event-time window, with 60 s of allowed lateness.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Default window size and allowed lateness, in seconds.
WINDOW_SECONDS = 60
ALLOWED_LATENESS_SECONDS = 60

# Envelope members every event must carry (presence only; null counts as present).
REQUIRED_FIELDS = ("event_id", "key", "event_time", "emitted_at", "schema_version", "payload")

# Payload members every event must carry.
REQUIRED_PAYLOAD_FIELDS = ("sensor_id", "location", "temperature_c", "humidity_pct")

# The eight members of a published window result, in publication order.
RESULT_FIELDS = (
    "sensor_id",
    "window_start",
    "window_end",
    "count",
    "avg_temperature_c",
    "max_temperature_c",
    "avg_humidity_pct",
    "schema_version",
)

SCHEMA_VERSION = 1

# Validation outcomes, in the order the checks run.
REASON_CODES = (
    "null_value",
    "invalid_json",
    "not_object",
    "missing_fields",
    "payload_not_object",
    "missing_payload_fields",
    "bad_event_time",
    "bad_emitted_at",
    "bad_event_id",
    "bad_key",
    "key_mismatch",
    "bad_schema_version",
    "bad_temperature",
    "bad_humidity",
)

# Column order of a topic record, as a Kafka source delivers it.
RECORD_COLUMNS = ("key", "value", "partition", "offset", "timestamp")
RECORD_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"

# Arrival order of topic records.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on.

    * UTC session time zone, so window bounds and formatted times are UTC.
    * Repeated JSON member names are accepted and the last one wins, as in
      common JSON decoders.
    * Adaptive execution on, so shuffle partitions coalesce and skewed joins split.
    * Rows go to Python tasks in small batches: texts can be long, and every core has such a task.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local session that
    names none gets a fresh local folder; on a cluster every executor would
    write to its own disk, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local(\[|$)", master):
            raise RuntimeError(f"set spark.checkpoint.dir to a shared folder: {master} has executors on other machines")
        root = tempfile.mkdtemp(prefix="sensorwatch-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder unique to one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "sensorwatch", job, uuid.uuid4().hex)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    """The store that ``path`` names, and the path as that store takes it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names."""
    store, found = _file_system(spark, path)
    return store.exists(found)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``."""
    store, found = _file_system(spark, path)
    return [f.getPath().getName() for f in store.listStatus(found) if f.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``, none if there is no such folder."""
    store, found = _file_system(spark, path)
    return [f.getPath().getName() for f in store.listStatus(found) if f.isFile()] if store.exists(found) else []


def date_files_by_name(spark: SparkSession, path: str) -> None:
    """Give the files in ``path`` times of change in the order of their names, by which a stream reads them."""
    store, found = _file_system(spark, path)
    now = int(time.time())
    names = sorted(list_files(spark, path))
    for age, name in enumerate(reversed(names)):
        store.setTimes(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(found, name), (now - age) * 1000, -1)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job has written itself."""
    store, found = _file_system(spark, path)
    store.delete(found, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, in place of any earlier one."""
    store, found = _file_system(spark, path)
    out = store.create(found, True)
    out.write(bytearray(text.encode()))
    out.close()
