"""Window statistics: count, mean and maximum temperature, mean humidity.

Means are exact (see ``functions.numbers``) and rounded to two decimals by the binary value
of the mean, ties to even; the maximum is not rounded.  A NaN reading makes
the window's mean and maximum NaN.  Summaries merge (partial and final
aggregation), so stored partial summaries from several workers roll up to the
same result as the raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import exact_sum, sum_columns, whole_parts, with_means
from ..functions.stats import STAT_COLUMNS, SUMMARY_SUMS, finish_summary, merge_summary_aggregates, summary_aggregates
from ..functions.timestamps import format_utc_seconds, plus_seconds
from ..settings import SCHEMA_VERSION, WINDOW_SECONDS, checkpoint_root
from .ordering import slice_count
from .validation import distinct_by


def window_summaries(kept: DataFrame, keys=("sensor_id", "window_start")) -> DataFrame:
    """Mergeable summary per group of kept readings."""
    return kept.groupBy(*keys).agg(*summary_aggregates())


def window_stats(kept: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """(sensor_id, window_start, window_end, count, avg_temperature_c, max_temperature_c, avg_humidity_pct)."""
    stats = finish_summary(window_summaries(kept))
    return stats.select("sensor_id", "window_start", plus_seconds(F.col("window_start"), size).alias("window_end"), *STAT_COLUMNS)


def format_results(stats: DataFrame) -> DataFrame:
    """The eight-field published result: window bounds as UTC text ending in +00:00."""
    return stats.select(
        "sensor_id",
        format_utc_seconds(F.col("window_start")).alias("window_start"),
        format_utc_seconds(F.col("window_end")).alias("window_end"),
        *STAT_COLUMNS,
        F.lit(SCHEMA_VERSION).alias("schema_version"),
    )


def partial_summaries(kept: DataFrame, by: str = "partition") -> DataFrame:
    """Stored-partial form: per (sensor_id, window_start, ``by``), count, sums and maximum, unrounded.

    The sums are the doubles nearest the exact ones.
    """
    sums = kept.groupBy("sensor_id", "window_start", by).agg(
        F.count(F.lit(1)).alias("count"), *exact_sum(F.col("temperature_c"), "t"), *exact_sum(F.col("humidity_pct"), "h"),
        F.max("temperature_c").alias("temperature_max"))
    whole = with_means(sums, {"temperature_sum": ("t", F.lit(1)), "humidity_sum": ("h", F.lit(1))}, digits=None)
    return whole.select("sensor_id", "window_start", by, "count", "temperature_sum", "temperature_max", "humidity_sum")


def merge_partials(partials: DataFrame, keys=("sensor_id", "window_start"), worker: str = "worker_id") -> DataFrame:
    """Merge stored partial summaries into final statistics, rounding only at the end.

    ``partials`` has columns count, temperature_sum, temperature_max and
    humidity_sum.  Rows equal in the keys and ``worker`` are one partial and
    count once.  Sums of partials are added exactly, counts
    added, and the largest non-null maximum kept; a group of empty partials
    gives count 0 and null statistics.  A partial's sum is itself a rounded
    double, so a mean right at a rounding tie can differ from the readings' own by 0.01.
    """
    merged = distinct_by(partials, [*keys, worker]).groupBy(*keys).agg(
        F.sum("count").alias("count"), *exact_sum(F.col("temperature_sum"), "t"), *exact_sum(F.col("humidity_sum"), "h"),
        F.max("temperature_max").alias("t_max"))
    stats = finish_summary(merged)
    return stats.withColumn("max_temperature_c", F.when(F.col("count") > 0, F.col("max_temperature_c"))).select(*keys, *STAT_COLUMNS)


def location_stats(kept: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Per (location, window_start): statistics over all sensors there, and the lowest and highest mean of one sensor.

    Readings are summarized per sensor first; those summaries then merge into
    the location's.  Readings without a location form one row per window.
    """
    per_sensor = window_summaries(kept, ("location", "window_start", "sensor_id"))
    merged = with_means(per_sensor, {"_mean": ("t", F.col("count"))}, keep_sums=True).groupBy("location", "window_start").agg(
        *merge_summary_aggregates(), F.count(F.lit(1)).alias("sensors"), F.min("_mean").alias("lowest_sensor_avg_c"),
        F.max("_mean").alias("highest_sensor_avg_c"))
    return finish_summary(merged).select("location", "window_start", plus_seconds(F.col("window_start"), size).alias("window_end"), "sensors",
                                         *STAT_COLUMNS, "lowest_sensor_avg_c", "highest_sensor_avg_c")


def running_window_stats(kept: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """After each kept reading, in arrival order, the whole result of its window so far.

    Adds seq and the running count, rounded means and maximum.  Rows are
    range-partitioned on (sensor, window, arrival), so one window may span
    several tasks; each task runs the frame over its own slice, and each
    slice adds the totals of the same window's earlier slices (a small table
    of per-slice totals, prefix-summed by task order).  No window has to fit
    in one task.
    """
    checkpoint_root(kept.sparkSession)
    keys = ["sensor_id", "window_start"]
    order = ["record_timestamp", "partition", "offset"]
    n = num_partitions or slice_count(kept)
    summands = {"count": F.lit(1).cast("bigint")}
    for prefix, measure in (("t", "temperature_c"), ("h", "humidity_pct")):
        parts, left = whole_parts(F.col(measure))
        summands |= dict(zip(sum_columns(prefix), [*parts, left], strict=True))
    ranged = kept.repartitionByRange(n, *keys, *order).withColumn("_task", F.spark_partition_id()).withColumns(summands).checkpoint(eager=True)

    totals = {c: F.sum(c) for c in SUMMARY_SUMS} | {"t_max": F.max("temperature_c")}
    local = Window.partitionBy("_task", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.select(*kept.columns, "_task", F.struct(*[c.over(local).alias(name) for name, c in totals.items()]).alias("_here"))
    slices = ranged.groupBy("_task", *keys).agg(*[c.alias(name) for name, c in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = {c: F.sum(c) for c in SUMMARY_SUMS} | {"t_max": F.max("t_max")}
    carried = slices.select("_task", *keys, F.struct(*[c.over(earlier).alias(name) for name, c in before.items()]).alias("_before"))
    so_far = running.join(carried, ["_task", *keys]).select(
        *kept.columns, *[(F.col(f"_here.{c}") + F.coalesce(f"_before.{c}", F.lit(0))).alias(c) for c in SUMMARY_SUMS],
        F.greatest("_before.t_max", "_here.t_max").alias("t_max"))
    return finish_summary(so_far).withColumn("seq", F.col("count")).select(*kept.columns, "seq", *STAT_COLUMNS)
