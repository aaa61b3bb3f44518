"""Jobs over the input topic (``sensor_records``), each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the topic dump as ``sensor_records.parquet``
(and the other tables named in each job).  Every job reads the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.stats import MEASURES
from ..operators import quality, sketches
from ..operators.ordering import first_n, number_rows
from ..operators.stats import format_results, location_stats, running_window_stats, window_stats, partial_summaries
from ..operators.validation import (
    annotate_records,
    coerce_measures,
    dead_letters as dead_letter_rows,
    decode_record_json as decode_status,
    distinct_records,
    envelope_and_payload_names,
    identifier_check as identifier_rows,
    key_match_check as key_match_rows,
    missing_envelope_fields as missing_rows,
    payload_check as payload_rows,
    schema_version_check as version_rows,
    timestamp_check as timestamp_rows,
    validate_records as outcome_rows,
    valid_events as valid_event_rows,
)
from ..operators.windows import (
    KEPT_COLUMNS,
    assign_windows,
    classify_lateness,
    dedup_in_window as dedup_rows,
    duplicate_copies,
    not_expired,
    tumbling_window_assign as window_rows,
)
from ..settings import ALLOWED_LATENESS_SECONDS, WINDOW_SECONDS, configure_session, table_path
from ..sources.topic import early_records, read_records


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return read_records(spark, table_path(tables_dir, "sensor_records"))


def events(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Typed valid events of the topic."""
    return valid_event_rows(records(spark, tables_dir), distinct=distinct)


def kept_readings(spark: SparkSession, tables_dir: str, size: int = WINDOW_SECONDS, columns=KEPT_COLUMNS) -> DataFrame:
    """Deduplicated readings: first copy per (sensor, window, event id)."""
    return dedup_rows(events(spark, tables_dir, distinct=False), size, columns)


def classified_readings(spark: SparkSession, tables_dir: str, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    return classify_lateness(kept_readings(spark, tables_dir), lateness)


# ---- decoding and validation -------------------------------------------------------------


def decode_record_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct record: ok, null_value, invalid_json or not_object."""
    return decode_status(records(spark, tables_dir))


def missing_envelope_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decodable object: the required envelope members it lacks, sorted."""
    return missing_rows(records(spark, tables_dir))


def payload_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object with a complete envelope: whether the payload is an object with its four members."""
    return payload_rows(records(spark, tables_dir))


def timestamp_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per structurally complete event: both times as UTC instants, or null when bad."""
    return timestamp_rows(records(spark, tables_dir))


def identifier_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per structurally complete event: event_id and key are non-empty strings."""
    return identifier_rows(records(spark, tables_dir))


def key_match_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per structurally complete event: key equals payload.sensor_id exactly."""
    return key_match_rows(records(spark, tables_dir))


def schema_version_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per structurally complete event: schema_version is the number 1 (or true)."""
    return version_rows(records(spark, tables_dir))


def coerce_measure_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per structurally complete event: temperature and humidity as doubles, null when not numeric."""
    return coerce_measures(records(spark, tables_dir))


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct record: null for valid, else the first failing check's code."""
    return outcome_rows(records(spark, tables_dir))


def valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed event table, one row per distinct valid record."""
    return events(spark, tables_dir)


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records per outcome (reason code, or ``valid``)."""
    return quality.reject_reason_counts(outcome_rows(records(spark, tables_dir)))


def reject_rate_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute: records, rejected and the reject share."""
    ann = annotate_records(records(spark, tables_dir)).select("partition", "offset", "timestamp", "reason_code")
    return quality.reject_rate_by_minute(distinct_records(ann))


def record_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose topic key is missing or differs from the envelope key."""
    ann = annotate_records(records(spark, tables_dir)).where(F.col("reason_code").isNull())
    return quality.record_key_mismatch(distinct_records(ann.select("partition", "offset", "key", "event_key")))


def extra_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member names beyond the contract, per level, with record counts and first/last arrival."""
    return quality.extra_field_report(distinct_records(envelope_and_payload_names(records(spark, tables_dir))))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: completeness and ordering figures of the dump."""
    return quality.partition_offset_summary(records(spark, tables_dir))


def reject_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three rejected records of each reason, in arrival order."""
    return quality.reject_examples(dead_letter_rows(records(spark, tables_dir)))


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records with raw bytes and reason code (see also the batch job's dead-letter table)."""
    return dead_letter_rows(records(spark, tables_dir))


def sensor_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: valid, rejected, duplicates, late and expired."""
    return quality.sensor_quality_summary(annotate_records(records(spark, tables_dir)))


# ---- windows, deduplication and lateness ---------------------------------------------------


def tumbling_window_assign(spark: SparkSession, tables_dir: str, size: int = WINDOW_SECONDS) -> DataFrame:
    """Window bounds of every distinct valid reading."""
    return window_rows(events(spark, tables_dir), size)


def dedup_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copy of each event id per sensor and window."""
    return kept_readings(spark, tables_dir).select(
        "sensor_id", "window_start", "event_id", "partition", "offset", "event_time", "temperature_c", "humidity_pct"
    )


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each discarded copy with the copy kept instead."""
    return duplicate_copies(events(spark, tables_dir)).select(
        "partition", "offset", "sensor_id", "window_start", "event_id", "kept_partition", "kept_offset"
    )


def lateness_classification(spark: SparkSession, tables_dir: str, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """Each kept reading classed early, late or expired by its arrival."""
    return classified_readings(spark, tables_dir, lateness).select(
        "sensor_id", "window_start", "event_id", "partition", "offset", "arrival", "lateness_class", "seconds_after_end"
    )


def expired_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window with expired readings: how many and how late."""
    return quality.expired_window_counts(classified_readings(spark, tables_dir))


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window with late readings: result at the window end and after late corrections."""
    return quality.late_window_corrections(classified_readings(spark, tables_dir))


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events sent more than once with different readings."""
    return quality.conflicting_duplicates(assign_windows(events(spark, tables_dir)))


def event_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids seen in more than one (sensor, window) group."""
    return quality.event_id_reuse(assign_windows(events(spark, tables_dir, distinct=False)))


def clock_skew_readings(spark: SparkSession, tables_dir: str, limit_seconds: int = 300) -> DataFrame:
    """Valid readings whose event time leads their arrival by more than the limit."""
    return quality.clock_skew(events(spark, tables_dir), limit_seconds)


def arrival_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: how far arrivals trail event time."""
    return quality.arrival_delay_stats(classified_readings(spark, tables_dir))


def sensor_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (sensor, location): distinct readings and event-time range."""
    return quality.sensor_locations(events(spark, tables_dir, distinct=False))


# ---- statistics ----------------------------------------------------------------------------


def window_stats_typed(spark: SparkSession, tables_dir: str, size: int = WINDOW_SECONDS) -> DataFrame:
    """Per sensor and window: count, rounded means and maximum, with bounds as instants."""
    return window_stats(kept_readings(spark, tables_dir, size, MEASURES), size)


def window_stats_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same statistics over whole UTC hours."""
    return window_stats_typed(spark, tables_dir, 3600)


def partial_stats_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable partial summaries per sensor, window and topic partition of the kept copy."""
    return partial_summaries(kept_readings(spark, tables_dir), "partition")


def sensor_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor over the whole feed: readings, min/max/mean temperature and event-time range."""
    return quality.sensor_extremes(kept_readings(spark, tables_dir))


def top_sensors_by_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten sensors with the most kept readings."""
    return quality.top_sensors(kept_readings(spark, tables_dir), 10)


def sensor_window_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of silent minutes between each sensor's first and last window."""
    return quality.window_gaps(window_stats_typed(spark, tables_dir), WINDOW_SECONDS)


def accumulating_updates(spark: SparkSession, tables_dir: str, lateness: int = ALLOWED_LATENESS_SECONDS) -> DataFrame:
    """After each counted reading, its window's whole result so far, in arrival order."""
    classified = classified_readings(spark, tables_dir, lateness).where(F.col("lateness_class") != "expired")
    running = running_window_stats(classified)
    return running.select(
        "sensor_id", "window_start", "seq", "partition", "offset", "lateness_class", "count",
        "avg_temperature_c", "max_temperature_c", "avg_humidity_pct",
    )


def lateness_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: approximate 50th/95th/99th percentile of arrival delay."""
    return sketches.lateness_quantiles(kept_readings(spark, tables_dir))


def distinct_events_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct event ids per sensor and hour."""
    return sketches.distinct_events_per_hour(events(spark, tables_dir, distinct=False))


def heavy_hitter_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys carrying at least 5% of the keyed records, estimated in one pass."""
    return sketches.heavy_hitters(records(spark, tables_dir))


def hourly_temperature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and hour: approximate median and 90th percentile of temperature."""
    return sketches.temperature_quantiles(kept_readings(spark, tables_dir, 3600))


# ---- ordering ------------------------------------------------------------------------------


def first_records_by_arrival(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` records in arrival order, with their rank (``n`` <= 0: all)."""
    source = early_records(configure_session(spark), table_path(tables_dir, "sensor_records"), n) if n > 0 else records(spark, tables_dir)
    ranked = first_n(source, n, with_rank=True)
    return ranked.select("rank", "key", "value", "partition", "offset", "timestamp")


def partition_records_by_sensor(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Every record with an output bucket by key hash and its sequence in arrival order there."""
    recs = records(spark, tables_dir)
    bucket = F.when(F.col("key").isNull(), F.pmod(F.col("offset"), F.lit(n))).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(n))
    ).cast("int")
    bucketed = recs.withColumn("bucket", bucket)
    numbered = number_rows(bucketed, ["bucket"], ["timestamp", "partition", "offset"], out="seq")
    return numbered.select("partition", "offset", "key", "bucket", "seq")


# ---- comparing sensors ---------------------------------------------------------------------


def window_stats_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and minute: statistics over its sensors' kept readings, and how far the sensors' means lie apart."""
    return location_stats(kept_readings(spark, tables_dir))


def sensor_silence_alerts(spark: SparkSession, tables_dir: str, threshold: float = 300) -> DataFrame:
    """Sensors without a kept reading in the last ``threshold`` seconds of the topic."""
    return quality.silent_sensors(records(spark, tables_dir), kept_readings(spark, tables_dir), threshold)


def temperature_jumps(spark: SparkSession, tables_dir: str, limit: float = 10) -> DataFrame:
    """Changes of more than ``limit`` degrees between a sensor's consecutive readings."""
    return quality.temperature_jumps(kept_readings(spark, tables_dir), limit)
