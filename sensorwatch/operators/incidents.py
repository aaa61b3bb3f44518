"""Stretches of time in which a sensor's temperature or humidity was out of range.

A window is out of range if its mean is.  Successive windows of a sensor that
are out of range form one incident, too low and too high alike; minutes
without a window don't end it, and windows without a usable mean (NaN) are
passed over.

Incidents are found in rows of one measure: (sensor_id, measure, window_start,
window_end, windows, lowest, highest, outside).  Such a row stands for one
window, or for a whole run out of range, so a run that can no longer change is
kept as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import epoch_hour

# Per measure: the column of its mean, and the lowest and highest mean allowed.
RANGES = {"temperature": ("avg_temperature_c", 20.0, 32.0), "humidity": ("avg_humidity_pct", 40.0, 80.0)}
INCIDENT_KEY = ("sensor_id", "measure", "incident_start")


def measured_windows(results: DataFrame, ranges: dict[str, tuple[str, float, float]] = RANGES) -> DataFrame:
    """One row per published result and measure, less those whose mean is NaN."""
    measures = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(mean).alias("mean"), (~F.col(mean).between(low, high)).alias("outside"))
        for name, (mean, low, high) in ranges.items()])
    rows = results.select("sensor_id", F.col("window_start").cast("timestamp").alias("window_start"),
                          F.col("window_end").cast("timestamp").alias("window_end"), F.explode(measures).alias("m")).where(~F.isnan("m.mean"))
    return rows.select("sensor_id", "m.measure", "window_start", "window_end", F.lit(1).cast("bigint").alias("windows"),
                       F.col("m.mean").alias("lowest"), F.col("m.mean").alias("highest"), "m.outside")


def incidents(rows: DataFrame) -> DataFrame:
    """Every maximal run of rows out of range; ``ongoing`` if no later row is back in range."""
    per_measure = Window.partitionBy("sensor_id", "measure")
    in_range = F.when(F.col("outside"), 0).otherwise(1)
    so_far = F.sum(in_range).over(per_measure.orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = rows.withColumn("_run", so_far).withColumn("_last", F.sum(in_range).over(per_measure)).where("outside")
    runs = numbered.groupBy("sensor_id", "measure", "_run", "_last").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"), F.sum("windows").alias("windows"),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    return runs.withColumn("ongoing", F.col("_run") == F.col("_last")).drop("_run", "_last")


def without_closed(rows: DataFrame, closed_hour: int) -> DataFrame:
    """The rows that later incidents depend on, if windows before ``closed_hour`` (since the epoch) can't change.

    Of those windows only a run that may still go on is kept, as one row.
    """
    closed = epoch_hour(F.col("window_start")) < closed_hour
    running = incidents(rows.where(closed)).where("ongoing").drop("ongoing").withColumn("outside", F.lit(True))
    return rows.where(~closed).unionByName(
        running.withColumnsRenamed({"incident_start": "window_start", "incident_end": "window_end"}))


def incident_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Incidents that began, changed or ended, as they are now; of those that are gone only the key, with ``gone`` true."""
    values = [c for c in after.columns if c not in INCIDENT_KEY]
    old = before.select(*INCIDENT_KEY, F.struct(*values).alias("_old"))
    new = after.select(*INCIDENT_KEY, F.struct(*values).alias("_new"))
    changed = new.join(old, list(INCIDENT_KEY), "full_outer").where(~F.col("_new").eqNullSafe(F.col("_old")))
    return changed.select(*INCIDENT_KEY, "_new.*", F.col("_new").isNull().alias("gone"))
