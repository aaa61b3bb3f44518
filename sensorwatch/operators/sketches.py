"""Approximate summaries for the full topic: quantiles, distinct counts and heavy hitters.

They use Spark's mergeable sketches (percentile digests and HyperLogLog++),
which combine map-side and keep constant-size state per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import seconds_between
from .quality import with_total

# Rank accuracy of the percentile digest: relative rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 1000


def lateness_quantiles(kept: DataFrame) -> DataFrame:
    """Per sensor: readings and approximate 50th, 95th, 99th percentiles of arrival delay (seconds)."""
    delay = seconds_between(F.col("record_timestamp"), F.col("event_time"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = kept.groupBy("sensor_id").agg(F.count(F.lit(1)).cast("bigint").alias("readings"), q.alias("q"))
    return agg.select(
        "sensor_id", "readings",
        F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p95_delay_s"), F.col("q")[2].alias("p99_delay_s"),
    )


def distinct_events_per_hour(valid: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per (sensor_id, hour): approximate number of distinct event ids (HyperLogLog++)."""
    return valid.groupBy("sensor_id", F.date_trunc("hour", F.col("event_time")).alias("hour")).agg(
        F.approx_count_distinct("event_id", relative_sd).cast("bigint").alias("approx_events")
    )


def heavy_hitters(records: DataFrame, threshold: float = 0.05, slack: float = 0.005) -> DataFrame:
    """Record keys holding at least ``threshold`` of the keyed records.

    Repeated deliveries of one record count once.  Keys whose share reaches
    ``threshold - slack`` are reported.
    """
    counts = records.where(F.col("key").isNotNull()).select("key", "partition", "offset").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    shares = with_total(counts, "n").select(
        F.col("key").cast("string").alias("record_key"), (F.col("n") / F.col("total")).alias("approx_share")
    )
    return shares.where(F.col("approx_share") >= threshold - slack)


def temperature_quantiles(kept: DataFrame) -> DataFrame:
    """Per (sensor_id, window_start): readings and approximate median and 90th percentile of temperature, NaN left out."""
    rows = kept.where(~F.isnan("temperature_c"))
    q = F.percentile_approx("temperature_c", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("sensor_id", "window_start").agg(F.count(F.lit(1)).cast("bigint").alias("readings"), q.alias("q"))
    return agg.select(
        "sensor_id", "window_start", "readings",
        F.col("q")[0].alias("p50_temperature_c"), F.col("q")[1].alias("p90_temperature_c"),
    )
