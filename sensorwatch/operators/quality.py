"""Data-quality reports over the input topic and the kept readings.

Every report is a grouped aggregation (combined map-side before its shuffle)
or a keyed window over already-aggregated rows; none gathers a whole topic
partition, sensor or reason into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import exact_sum, with_means
from ..functions.timestamps import plus_seconds, seconds_between, window_start
from ..settings import ALLOWED_LATENESS_SECONDS, REQUIRED_FIELDS, REQUIRED_PAYLOAD_FIELDS, WINDOW_SECONDS
from .validation import distinct_by


def with_total(df: DataFrame, column: str, total_name: str = "total") -> DataFrame:
    """Add the sum of ``column`` over all rows.

    The total is a one-row aggregate, broadcast to every task through an
    equi-join on a constant key, so no unpartitioned window is needed.
    """
    total = df.agg(F.sum(column).alias(total_name)).withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").drop("_one")


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """(reason_code, records): rejects per code plus ``valid`` for accepted records."""
    return validated.groupBy(F.coalesce(F.col("reason_code"), F.lit("valid")).alias("reason_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )


def reject_rate_by_minute(validated: DataFrame) -> DataFrame:
    """Per arrival minute: records, rejected and reject_share (``validated`` has timestamp and reason_code)."""
    agg = validated.groupBy(F.date_trunc("minute", F.col("timestamp")).alias("arrival_minute")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count("reason_code").cast("bigint").alias("rejected"),
    )
    return agg.withColumn("reject_share", F.col("rejected") / F.col("records"))


def record_key_mismatch(valid: DataFrame) -> DataFrame:
    """Valid records whose topic key is null or differs byte for byte from the envelope key."""
    mismatch = F.col("key").isNull() | (F.col("key") != F.col("event_key").cast("binary"))
    return valid.where(mismatch).select(
        "partition", "offset", F.col("key").cast("string").alias("record_key"), F.col("event_key")
    )


def extra_field_report(names: DataFrame) -> DataFrame:
    """(level, field, records, first_seen, last_seen) for member names beyond the contract.

    ``names`` holds one row per distinct record with its envelope and payload
    member names.
    """
    envelope = F.array(*[F.lit(n) for n in REQUIRED_FIELDS])
    payload = F.array(*[F.lit(n) for n in REQUIRED_PAYLOAD_FIELDS])
    extras = names.select(
        "timestamp",
        F.explode(F.array(
            F.struct(F.lit("envelope").alias("level"), F.array_except("envelope_names", envelope).alias("fields")),
            F.struct(F.lit("payload").alias("level"),
                     F.array_except(F.coalesce("payload_names", F.array().cast("array<string>")), payload).alias("fields")),
        )).alias("g"),
    ).select("timestamp", F.col("g.level").alias("level"), F.explode("g.fields").alias("field"))
    return extras.groupBy("level", "field").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def partition_offset_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, repeated deliveries, offset and arrival ranges, keys."""
    per_offset = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first("key", ignorenulls=True).alias("key"),
        F.min("timestamp").alias("timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return per_offset.groupBy("partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("repeated"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"),
        F.max("last_timestamp").alias("last_arrival"),
        F.count_distinct("key").cast("bigint").alias("keys"),
        F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).cast("bigint").alias("null_keys"),
    )


def sensor_locations(valid: DataFrame) -> DataFrame:
    """Per (sensor_id, location): distinct event ids and the event-time range."""
    per_event = valid.groupBy("sensor_id", "location", "event_id").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    return per_event.groupBy("sensor_id", "location").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def sensor_quality_summary(annotated: DataFrame, size: int = WINDOW_SECONDS, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Per sensor named in a payload: valid and rejected records, duplicates discarded, late and expired readings.

    Copies of a record collapse first, then the records of each event id in its
    window; rejects have neither.  Duplicates are the valid records a sensor
    has beyond its kept readings.
    """
    named = annotated.where(F.col("payload_sensor_id").isNotNull()).select(
        F.col("payload_sensor_id").alias("sensor_id"), "partition", "offset", "timestamp",
        F.when(F.col("reason_code").isNull(), F.struct(window_start(F.col("event_time"), size).alias("start"), "event_id")).alias("event"))
    events = distinct_by(named, ["sensor_id", "event", "partition", "offset"]).groupBy("sensor_id", "event").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    behind = seconds_between(F.col("first.timestamp"), F.col("event.start")) - size
    return events.groupBy("sensor_id").agg(
        F.sum(F.when(F.col("event").isNotNull(), F.col("records")).otherwise(0)).cast("bigint").alias("valid"),
        F.sum(F.when(F.col("event").isNull(), F.col("records")).otherwise(0)).cast("bigint").alias("rejected"),
        F.sum(F.when(F.col("event").isNotNull(), F.col("records") - 1).otherwise(0)).cast("bigint").alias("duplicates"),
        F.count(F.when((behind >= 0) & (behind < lateness), 1)).cast("bigint").alias("late"),
        F.count(F.when(behind >= lateness, 1)).cast("bigint").alias("expired"),
    )


def sensor_extremes(kept: DataFrame) -> DataFrame:
    """Per sensor: readings, min/max/mean temperature (NaN left out) and event-time range."""
    t = F.when(~F.isnan("temperature_c"), F.col("temperature_c"))
    sums = kept.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.min(t).alias("min_temperature_c"),
        F.max(t).alias("max_temperature_c"),
        F.count(t).alias("_n"), *exact_sum(t, "t"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    means = with_means(sums, {"mean_temperature_c": ("t", F.col("_n"))}, digits=None)
    return means.select("sensor_id", "readings", "min_temperature_c", "max_temperature_c", "mean_temperature_c", "first_event", "last_event")


def top_sensors(kept: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sensors with the most kept readings, ties by sensor_id; with share of all kept readings."""
    per_sensor = kept.groupBy("sensor_id").agg(F.count(F.lit(1)).cast("bigint").alias("readings"))
    ranked = with_total(per_sensor, "readings")
    top = ranked.orderBy(F.col("readings").desc(), F.col("sensor_id").asc()).limit(int(n))
    order = Window.orderBy(F.col("readings").desc(), F.col("sensor_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "sensor_id", "readings", (F.col("readings") / F.col("total")).alias("share"),
    )


def window_gaps(stats: DataFrame, size: int = 60) -> DataFrame:
    """Runs of silent windows between each sensor's first and last window.

    ``stats`` has one row per (sensor_id, window_start); each row meets its
    successor through a window keyed by sensor over those aggregated rows.
    """
    order = Window.partitionBy("sensor_id").orderBy("window_start")
    nxt = stats.select("sensor_id", "window_start", F.lead("window_start").over(order).alias("next_start"))
    gap = seconds_between(F.col("next_start"), F.col("window_start"))
    return nxt.where(gap > size).select(
        "sensor_id",
        plus_seconds(F.col("window_start"), size).alias("gap_start"),
        F.col("next_start").alias("gap_end"),
        (gap / size - 1).cast("bigint").alias("missing_windows"),
    )


def event_id_reuse(windowed: DataFrame) -> DataFrame:
    """Event ids that occur in two or more (sensor, window) groups."""
    groups = windowed.groupBy("event_id", "sensor_id", "window_start").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    )
    out = groups.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.count_distinct("sensor_id").cast("bigint").alias("sensors"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    return out.where(F.col("groups") >= 2)


def conflicting_duplicates(windowed: DataFrame) -> DataFrame:
    """(sensor, window, event id) groups whose copies disagree in temperature or humidity."""
    arrival = F.struct("record_timestamp", "partition", "offset")
    groups = windowed.groupBy("sensor_id", "window_start", "event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min_by("temperature_c", arrival).alias("kept_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.min("humidity_pct").alias("_min_h"),
        F.max("humidity_pct").alias("_max_h"),
    )
    differ = (F.col("min_temperature_c") != F.col("max_temperature_c")) | (F.col("_min_h") != F.col("_max_h"))
    return groups.where((F.col("copies") >= 2) & differ).drop("_min_h", "_max_h")


def clock_skew(valid: DataFrame, limit_seconds: int = 300) -> DataFrame:
    """Valid readings whose event time leads their arrival by more than ``limit_seconds``."""
    lead = seconds_between(F.col("event_time"), F.col("record_timestamp"))
    return valid.where(lead > limit_seconds).select(
        "partition", "offset", "sensor_id", "event_id", "event_time", "record_timestamp", lead.alias("lead_seconds")
    )


def arrival_delay_stats(classified: DataFrame) -> DataFrame:
    """Per sensor: readings, mean and max arrival delay, late and expired shares."""
    delay = seconds_between(F.col("record_timestamp"), F.col("event_time"))
    agg = classified.groupBy("sensor_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(F.col("lateness_class") == "late", 1)).alias("_late"),
        F.count(F.when(F.col("lateness_class") == "expired", 1)).alias("_expired"),
    )
    return agg.select(
        "sensor_id", "readings", "mean_delay_s", "max_delay_s",
        (F.col("_late") / F.col("readings")).alias("late_share"),
        (F.col("_expired") / F.col("readings")).alias("expired_share"),
    )


def late_window_corrections(classified: DataFrame) -> DataFrame:
    """Per window with late readings: counts and mean temperature before and after the late corrections."""
    cls = F.col("lateness_class")
    early_t = F.when(cls == "early", F.col("temperature_c"))
    counted_t = F.when(cls != "expired", F.col("temperature_c"))
    agg = classified.groupBy("sensor_id", "window_start").agg(
        F.count(F.when(cls == "early", 1)).cast("bigint").alias("on_time_count"),
        F.count(F.when(cls == "late", 1)).cast("bigint").alias("late_count"),
        *exact_sum(early_t, "early"), *exact_sum(counted_t, "counted"),
    ).where(F.col("late_count") > 0).withColumn("final_count", F.col("on_time_count") + F.col("late_count"))
    means = with_means(agg, {"on_time_avg_temperature_c": ("early", F.col("on_time_count")), "final_avg_temperature_c": ("counted", F.col("final_count"))})
    return means.select("sensor_id", "window_start", "on_time_count", "late_count", "final_count", "on_time_avg_temperature_c", "final_avg_temperature_c")


def expired_window_counts(classified: DataFrame) -> DataFrame:
    """Per window with expired readings: expired, counted, and the largest lateness past the end."""
    cls = F.col("lateness_class")
    agg = classified.groupBy("sensor_id", "window_start").agg(
        F.count(F.when(cls == "expired", 1)).cast("bigint").alias("expired"),
        F.count(F.when(cls != "expired", 1)).cast("bigint").alias("counted"),
        F.max(F.when(cls == "expired", F.col("seconds_after_end"))).alias("max_seconds_after_end"),
    )
    return agg.where(F.col("expired") > 0)


def reject_examples(rejected: DataFrame, per_reason: int = 3) -> DataFrame:
    """The first ``per_reason`` rejected records of each reason in arrival order.

    The rank filter is planned as a per-task group limit before the shuffle,
    so each task ships at most ``per_reason`` rows per reason.
    """
    order = Window.partitionBy("reason_code").orderBy("timestamp", "partition", "offset")
    ranked = rejected.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= per_reason).select(
        "reason_code", F.col("rank").cast("int").alias("rank"), "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("raw").cast("string")).alias("raw_text"),
    )


def silent_sensors(records: DataFrame, kept: DataFrame, threshold: float) -> DataFrame:
    """(sensor_id, last_arrival, silent_seconds): sensors whose newest kept reading lies over ``threshold`` seconds behind the topic.

    The topic's newest arrival counts every record, rejected ones too; exactly
    ``threshold`` seconds is not yet silent.
    """
    newest = records.agg(F.max("timestamp").alias("_newest")).withColumn("_one", F.lit(1))
    last = kept.groupBy("sensor_id").agg(F.max("record_timestamp").alias("last_arrival"))
    found = last.withColumn("_one", F.lit(1)).join(F.broadcast(newest), "_one").withColumn("silent_seconds", seconds_between(F.col("_newest"), F.col("last_arrival")))
    return found.where(F.col("silent_seconds") > threshold).drop("_newest", "_one")


def temperature_jumps(kept: DataFrame, limit: float) -> DataFrame:
    """Readings whose temperature differs by more than ``limit`` from the sensor's reading before.

    Neighbours are found within each hour of a sensor; an hour's first reading
    is compared with the last one of the sensor's hour before it.  So a sensor
    with very many readings is spread over many tasks.
    """
    finite = kept.where(F.abs("temperature_c") < float("inf")).withColumn("_hour", F.date_trunc("hour", "event_time"))
    place = F.struct("event_time", "record_timestamp", "partition", "offset")
    reading = F.struct("event_time", "temperature_c")
    hours = finite.groupBy("sensor_id", "_hour").agg(F.max_by(reading, place).alias("_last"))
    hours = hours.select("sensor_id", "_hour", F.lag("_last").over(Window.partitionBy("sensor_id").orderBy("_hour")).alias("_earlier"))
    within = Window.partitionBy("sensor_id", "_hour").orderBy(place)
    found = finite.withColumn("_before", F.lag(reading).over(within)).join(hours, ["sensor_id", "_hour"])
    found = found.withColumn("_before", F.coalesce("_before", "_earlier"))
    found = found.withColumn("change_c", F.col("temperature_c") - F.col("_before.temperature_c")).where(F.abs("change_c") > limit)
    return found.select("partition", "offset", "sensor_id", "event_time", "temperature_c", F.col("_before.event_time").alias("previous_event_time"),
                        F.col("_before.temperature_c").alias("previous_temperature_c"), "change_c")
