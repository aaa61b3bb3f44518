"""Alarms for sensors out of range, kept right while the streaming job publishes results.

Each micro-batch compares the incidents before and after its results and
writes an alarm record for every one that began, changed or ended, keyed
``sensor_id|measure|incident_start``; a null value deletes an alarm that later
readings undid.  Between micro-batches it stores the windows that can still
change and, for each sensor, the run out of range that leads up to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.changelog import OFFSETS_PER_WRITE, numbered
from ..operators.incidents import INCIDENT_KEY, incident_changes, incidents, measured_windows, without_closed
from ..settings import delete_folder, list_folders, path_exists


class AlarmWriter:
    def __init__(self, alarms: str, state: str):
        self.alarms, self.state = alarms, state
        self.made: set[str] = set()

    def _states(self, spark, before: int) -> list[int]:
        """Micro-batches before ``before`` whose windows are stored, in order."""
        names = list_folders(spark, self.state) if path_exists(spark, self.state) else []
        return sorted(b for b in (int(n.partition("=")[2]) for n in names if n.startswith("batch=")) if b < before)

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.state, f"batch={batch_id}")

    def __call__(self, results: DataFrame, batch_id: int, closed_hour: int) -> None:
        """Take in the results of one micro-batch; windows before ``closed_hour`` had their last result earlier."""
        spark, new = results.sparkSession, measured_windows(results)
        stored = self._states(spark, batch_id)
        before = without_closed(spark.read.parquet(self._folder(stored[-1])), closed_hour) if stored else new.limit(0)
        replaced = results.select("sensor_id", F.col("window_start").cast("timestamp").alias("window_start"))
        before.join(replaced, ["sensor_id", "window_start"], "left_anti").unionByName(new).write.mode("overwrite").parquet(self._folder(batch_id))
        self.made.add(self._folder(batch_id))

        # Stored first: numbering takes as many tasks as the size asks for, and that of a join is only guessed.
        found = os.path.join(self.state, f"changes={batch_id}")
        incident_changes(incidents(before), incidents(spark.read.parquet(self._folder(batch_id)))).write.mode("overwrite").parquet(found)
        changes = spark.read.parquet(found)
        start = F.date_format("incident_start", "yyyy-MM-dd'T'HH:mm:ssxxx")
        value = F.to_json(F.struct(*[c for c in changes.columns if c != "gone"]))
        records = changes.select(F.concat_ws("|", "sensor_id", "measure", start).cast("binary").alias("key"),
                                 F.when(~F.col("gone"), value).cast("binary").alias("value"), *[c for c in changes.columns if c != "gone"])
        numbered(records, first_offset=batch_id * OFFSETS_PER_WRITE).write.mode("overwrite").parquet(os.path.join(self.alarms, f"batch={batch_id}"))
        delete_folder(spark, found)
        for old in stored[:-1]:  # the last one is needed if this micro-batch is retried
            if self._folder(old) in self.made:
                delete_folder(spark, self._folder(old))


def current_alarms(alarms: DataFrame) -> DataFrame:
    """The newest alarm of each key, less those deleted."""
    columns = [*INCIDENT_KEY, "incident_end", "windows", "lowest", "highest", "ongoing"]
    newest = alarms.groupBy("key").agg(F.max_by(F.struct("value", *columns), "offset").alias("r")).where("r.value is not null")
    return newest.select(*[f"r.{c}" for c in columns]).select("sensor_id", "measure", "incident_start", "incident_end", "windows", "lowest", "highest", "ongoing")
