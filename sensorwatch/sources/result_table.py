"""The latest-value table of a changelog, kept by hour so that a merge rewrites only the hours it touches.

Results are keyed by sensor and window start, and later changes concern recent
windows, so rows are laid out by the hour in their key; keys without one share
a folder of their own.  Under ``root``, ``merges`` has a folder per merge with
the hours it wrote, and ``versions`` a small file per version of the table that
names, for each hour, the merge that wrote it last.  That file is written at
the end: readers see a merge whole or not at all, and what an interrupted one
left is never read.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changelog import apply_changes, latest_versions
from ..settings import delete_folder, list_files, list_folders, write_text

TABLE_SCHEMA = "record_key string, partition int, offset bigint, timestamp timestamp, value binary, key binary"


def _hour_of_key(record_key: Column) -> Column:
    hour = F.regexp_extract(record_key, r"\|([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}):[^|]*$", 1)
    return F.when(hour == "", F.lit("none")).otherwise(hour)


class ResultTable:
    """One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _versions(self) -> list[str]:
        return sorted(list_files(self.spark, os.path.join(self.root, "versions")))

    def _places(self) -> dict[str, str]:
        """The folder of each hour in the newest version."""
        versions = self._versions()
        if not versions:
            return {}
        return json.loads(self.spark.read.text(os.path.join(self.root, "versions", versions[-1]), wholetext=True).first()[0])

    def _read(self, places: dict[str, str]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*[os.path.join(self.root, "merges", m, f"hour={h}") for h, m in places.items()])

    def read(self) -> DataFrame:
        """The newest record of every key, deletions (null values) included."""
        return self._read(self._places())

    def merge(self, changes: DataFrame) -> list[str]:
        """Upsert and delete by topic records; returns the hours that were rewritten.  Merging records again changes no row."""
        name, places = uuid.uuid4().hex, self._places()
        staged, merged = os.path.join(self.root, "staged", name), os.path.join(self.root, "merges", name)
        newest = latest_versions(changes)
        newest.withColumn("hour", _hour_of_key(F.col("record_key"))).write.partitionBy("hour").parquet(staged)
        hours = [f.partition("=")[2] for f in list_folders(self.spark, staged) if f.startswith("hour=")]
        if hours:
            new = self.spark.read.schema(TABLE_SCHEMA + ", hour string").parquet(staged)
            table = apply_changes(self._read({h: places[h] for h in hours if h in places}), new)
            table.withColumn("hour", _hour_of_key(F.col("record_key"))).hint("rebalance", "hour").write.partitionBy("hour").parquet(merged)
            write_text(self.spark, os.path.join(self.root, "versions", f"{len(self._versions()):09d}.json"), json.dumps(places | dict.fromkeys(hours, name)))
        delete_folder(self.spark, staged)
        return sorted(hours)
