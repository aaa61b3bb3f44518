"""Aggregate expressions for the four window statistics.

A summary is mergeable: count, an exact sum of each measure and the
temperature maximum.  Partial summaries from several tasks, workers or
micro-batches merge by adding and taking the maximum; rounding happens once,
when the final row is formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbers import exact_sum, sum_columns, with_means

MEASURES = ("temperature_c", "humidity_pct")
STAT_COLUMNS = ("count", "avg_temperature_c", "max_temperature_c", "avg_humidity_pct")
SUMMARY_SUMS = ("count", *sum_columns("t"), *sum_columns("h"))


def summary_aggregates() -> list[Column]:
    """Aggregates of one group of readings into a summary: ``SUMMARY_SUMS`` and t_max."""
    return [F.count(F.lit(1)).alias("count"), *exact_sum(F.col("temperature_c"), "t"), *exact_sum(F.col("humidity_pct"), "h"),
            F.max("temperature_c").alias("t_max")]


def merge_summary_aggregates() -> list[Column]:
    """Aggregates that merge summary rows."""
    return [*[F.sum(c).alias(c) for c in SUMMARY_SUMS], F.max("t_max").alias("t_max")]


def finish_summary(summaries: DataFrame) -> DataFrame:
    """Summary rows with their statistics, ``STAT_COLUMNS``, in place of the summary's columns."""
    count = F.col("count")
    means = with_means(summaries, {"avg_temperature_c": ("t", count), "avg_humidity_pct": ("h", count)})
    others = [c for c in summaries.columns if c not in (*SUMMARY_SUMS, "t_max")]
    return means.withColumnRenamed("t_max", "max_temperature_c").select(*others, *STAT_COLUMNS)
