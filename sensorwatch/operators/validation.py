"""Validation of topic records against the version-1 event contract.

Every record gets exactly one outcome.  The checks run in a fixed order and
the first failure names the record's ``reason_code``:

 1. ``null_value``               the record value is null
 2. ``invalid_json``             not UTF-8, or not exactly one JSON text
 3. ``not_object``               the JSON text is not an object
 4. ``missing_fields``           an envelope member is absent
 5. ``payload_not_object``       the payload is not an object
 6. ``missing_payload_fields``   a payload member is absent
 7. ``bad_event_time``           event_time is not ISO-8601 text with a zone
 8. ``bad_emitted_at``           emitted_at likewise
 9. ``bad_event_id``             event_id is not a non-empty string
10. ``bad_key``                  key is not a non-empty string
11. ``key_mismatch``             key differs from payload.sensor_id
12. ``bad_schema_version``       schema_version is not the number 1 (or true)
13. ``bad_temperature``          temperature_c is not numeric
14. ``bad_humidity``             humidity_pct is not numeric

A valid record has a null ``reason_code``.  The record's own topic key plays
no part.  All checks are native column expressions, over the members of an event
written in the usual way or over a parsed VARIANT, so the whole validation stays
inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import (
    decode_utf8,
    end_mark,
    is_one_value,
    json_type,
    text_is_object,
    member,
    member_names,
    unwrap_parsed,
    wrap_for_parse,
)
from ..functions.numbers import coerce_double
from ..functions.plain_events import envelope_members, payload_members, plain_event
from ..functions.timestamps import parse_iso_instant, plain_instant
from ..settings import REQUIRED_FIELDS, REQUIRED_PAYLOAD_FIELDS, SCHEMA_VERSION

RECORD_ID = ("partition", "offset")


def fence(df: DataFrame, passthrough) -> DataFrame:
    """The same rows, behind a point that later filters are not pushed through.

    The checks are staged in several projections, each referring to earlier
    columns more than once.  Pushing a filter on an outcome down through them
    would inline every stage into the condition again and again.  Columns
    produced by a generator (here: exploding a one-element array of the row)
    cannot be filtered below it, so such filters stay above this point.
    The ``passthrough`` input columns stay plain columns, so scans can still
    skip those a query does not use.
    """
    passthrough = [c for c in df.columns if c in set(passthrough)]
    computed = [c for c in df.columns if c not in set(passthrough)]
    fenced = df.select(*passthrough, F.explode(F.array(F.struct(*computed))).alias("_row"))
    return fenced.select(*passthrough, "_row.*").select(*df.columns)


def _parsed(decoded: DataFrame) -> DataFrame:
    """Add ``_wrapped`` (the value of ``_text`` in an array, a VARIANT) and ``_whole`` (whether it is one JSON value)."""
    step = decoded.withColumn("_mark", end_mark(F.col("_text")))
    step = step.withColumn("_wrapped", wrap_for_parse(F.col("_text"), F.col("_mark")))
    return step.withColumn("_whole", is_one_value(F.col("_wrapped"), F.col("_mark"))).drop("_mark")


def _status(is_object: Column) -> Column:
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_whole"), F.lit("invalid_json"))
        .when(~is_object, F.lit("not_object"))
        .otherwise(F.lit("ok"))
    )


def parse_values(records: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed value, a VARIANT) and ``status`` (ok, null_value, invalid_json, not_object)."""
    step = _parsed(records.withColumn("_text", decode_utf8(F.col("value")))).withColumn("_v", F.when(F.col("_whole"), unwrap_parsed(F.col("_wrapped"))))
    return step.withColumn("status", _status(text_is_object(F.col("_text")))).drop("_text", "_wrapped", "_whole")


# Members by what they can be read as.  Of all JSON values only strings can be read as binary.
_TEXTS = (
    "struct<event_id:binary,key:binary,event_time:binary,emitted_at:binary,schema_version:binary,"
    "payload:struct<sensor_id:binary,location:binary,temperature_c:binary,humidity_pct:binary>>"
)
_NUMBERS = "struct<schema_version:double,payload:struct<temperature_c:double,humidity_pct:double>>"


def _value_member(path: str) -> Column:
    """A member of the wrapped value as a variant; SQL NULL when absent."""
    return F.try_variant_get("_wrapped", f"$[0].{path}", "variant")


def _absent(fields: tuple[str, ...], parent: str = "") -> Column:
    """Sorted names of the absent members; only those that are no text are looked for."""
    names = [F.when(F.col(f"_texts.{parent}{name}").isNull() & _value_member(f"{parent}{name}").isNull(), F.lit(name)) for name in sorted(fields)]
    return F.filter(F.array(*names), lambda name: name.isNotNull())


def annotate_records(records: DataFrame) -> DataFrame:
    """Add every check's result, the typed event columns and ``reason_code``.

    Added columns: status, missing, payload_status, missing_payload, payload_sensor_id,
    event_time, emitted_at, event_id_ok, key_ok, key_matches, version_ok,
    temperature_c, humidity_pct, event_id, event_key, sensor_id, location,
    reason_code.  Check columns are null where an earlier check failed.

    Events written in the usual way are taken apart without parsing them (see
    ``functions.plain_events``).  Of the others, the members are read from the parsed value twice, all texts in one go and
    all numbers in another; one is looked at by itself only where it is neither.
    Few, narrow projections keep the generated methods small enough for the JVM to compile.
    """
    plain, parsed_text = F.col("_plain").isNotNull(), lambda name: F.col(f"_texts.{name}").cast("string")
    text = lambda name: F.coalesce(F.col(f"_plain.{name}"), parsed_text(name))
    measure = lambda name: F.coalesce(F.col(f"_plain.{name}"), coerce_double(parsed_text(name), F.col(f"_numbers.{name}"), _value_member(name)))
    instant = lambda name: F.coalesce(plain_instant(text(name)), parse_iso_instant(text(name)))
    none_absent = F.array().cast("array<string>")
    step = records.withColumn("_text", decode_utf8(F.col("value"))).withColumn("_envelope", envelope_members(F.col("_text")))
    step = step.withColumn("_payload", payload_members(F.col("_envelope"))).withColumn("_plain", plain_event(F.col("_envelope"), F.col("_payload")))
    step = step.withColumn("_text", F.when(~plain, F.col("_text"))).drop("_envelope", "_payload")
    step = _parsed(step).withColumns({name: F.when(F.col("_whole"), F.try_variant_get("_wrapped", "$[0]", kind))
                                         for name, kind in (("_texts", _TEXTS), ("_numbers", _NUMBERS))})
    step = step.select(
        *records.columns, F.when(plain, F.lit("ok")).otherwise(_status(F.col("_texts").isNotNull())).alias("status"), "_plain", "_texts",
        F.col("_numbers.schema_version").alias("_version"),
        F.when(plain, none_absent).when(F.col("_texts").isNotNull(), _absent(REQUIRED_FIELDS)).alias("missing"),
        F.when(plain, none_absent).when(F.col("_texts.payload").isNotNull(), _absent(REQUIRED_PAYLOAD_FIELDS, "payload.")).alias("_missing_payload"),
        instant("event_time").alias("_event_time"), instant("emitted_at").alias("_emitted_at"),
        measure("payload.temperature_c").alias("_temperature_c"), measure("payload.humidity_pct").alias("_humidity_pct"),
    )
    complete = F.size("missing") == 0
    step = step.withColumn("payload_status", F.when(complete, F.when(F.col("_missing_payload").isNull(), F.lit("payload_not_object"))
                           .when(F.size("_missing_payload") > 0, F.lit("missing_payload_fields"))
                           .otherwise(F.lit("ok"))))
    checked = F.col("payload_status") == "ok"
    version_ok = plain | F.col("_texts.schema_version").isNull() & (F.col("_version") == F.lit(1.0))
    step = step.select(
        *records.columns, "status", "missing", F.when(complete, F.col("_missing_payload")).alias("missing_payload"), "payload_status",
        text("payload.sensor_id").alias("payload_sensor_id"),
        *[F.when(checked, F.col(f"_{name}")).alias(name) for name in ("event_time", "emitted_at", "temperature_c", "humidity_pct")],
        F.when(checked, text("event_id")).alias("event_id"),
        F.when(checked, text("key")).alias("event_key"),
        F.when(checked, text("payload.sensor_id")).alias("sensor_id"),
        F.when(checked, text("payload.location")).alias("location"),
        F.when(checked, F.coalesce(version_ok, F.lit(False))).alias("version_ok"),
    )
    step = step.select(
        "*",
        F.when(checked, F.coalesce(F.length("event_id") > 0, F.lit(False))).alias("event_id_ok"),
        F.when(checked, F.coalesce(F.length("event_key") > 0, F.lit(False))).alias("key_ok"),
        F.when(checked, F.coalesce(F.col("event_key") == F.col("sensor_id"), F.lit(False))).alias("key_matches"),
    )
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.size("missing") > 0, F.lit("missing_fields"))
        .when(F.col("payload_status") != "ok", F.col("payload_status"))
        .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
        .when(F.col("emitted_at").isNull(), F.lit("bad_emitted_at"))
        .when(~F.col("event_id_ok"), F.lit("bad_event_id"))
        .when(~F.col("key_ok"), F.lit("bad_key"))
        .when(~F.col("key_matches"), F.lit("key_mismatch"))
        .when(~F.col("version_ok"), F.lit("bad_schema_version"))
        .when(F.col("temperature_c").isNull(), F.lit("bad_temperature"))
        .when(F.col("humidity_pct").isNull(), F.lit("bad_humidity"))
    )
    return fence(step.withColumn("reason_code", reason), records.columns)


def distinct_by(df: DataFrame, keys) -> DataFrame:
    """One row per value of ``keys``, for rows that are copies of each other.

    A combining aggregation (any value of each other column), so copies
    collapse map-side before the shuffle; column order is kept.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(*[F.any_value(c).alias(c) for c in others]) if others else df.select(*keys).distinct()
    return out.select(*df.columns)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset): repeated deliveries of one record collapse."""
    return distinct_by(df, RECORD_ID)


def decode_record_json(records: DataFrame) -> DataFrame:
    """(partition, offset, status): null_value, invalid_json, not_object or ok."""
    return distinct_records(parse_values(records).select("partition", "offset", "status"))


def missing_envelope_fields(records: DataFrame) -> DataFrame:
    """(partition, offset, missing) for records whose value is a JSON object."""
    ann = annotate_records(records).where(F.col("status") == "ok")
    return distinct_records(ann.select("partition", "offset", "missing"))


def _passing_structure(records: DataFrame) -> DataFrame:
    """Annotated records that pass checks 1 to 6."""
    return annotate_records(records).where(F.col("payload_status") == "ok")


def payload_check(records: DataFrame) -> DataFrame:
    """(partition, offset, payload_status, missing_payload) for objects holding all envelope members."""
    ann = annotate_records(records).where(F.col("payload_status").isNotNull())
    out = ann.select(
        "partition", "offset", "payload_status",
        F.coalesce(F.col("missing_payload"), F.array().cast("array<string>")).alias("missing_payload"),
    )
    return distinct_records(out)


def timestamp_check(records: DataFrame) -> DataFrame:
    return distinct_records(_passing_structure(records).select("partition", "offset", "event_time", "emitted_at"))


def identifier_check(records: DataFrame) -> DataFrame:
    return distinct_records(_passing_structure(records).select("partition", "offset", "event_id_ok", "key_ok"))


def key_match_check(records: DataFrame) -> DataFrame:
    return distinct_records(_passing_structure(records).select("partition", "offset", "key_matches"))


def schema_version_check(records: DataFrame) -> DataFrame:
    return distinct_records(_passing_structure(records).select("partition", "offset", "version_ok"))


def coerce_measures(records: DataFrame) -> DataFrame:
    return distinct_records(_passing_structure(records).select("partition", "offset", "temperature_c", "humidity_pct"))


def validate_records(records: DataFrame) -> DataFrame:
    """(partition, offset, reason_code), one row per distinct record; null code means valid."""
    return distinct_records(annotate_records(records).select("partition", "offset", "reason_code"))


EVENT_COLUMNS = (
    "partition", "offset", "record_timestamp", "event_id", "key", "sensor_id", "location",
    "event_time", "emitted_at", "schema_version", "temperature_c", "humidity_pct",
)


def typed_events(annotated: DataFrame) -> DataFrame:
    """Valid annotated records flattened to the typed event columns (copies kept)."""
    return annotated.where(F.col("reason_code").isNull()).select(
        "partition", "offset",
        F.col("timestamp").alias("record_timestamp"),
        "event_id",
        F.col("event_key").alias("key"),
        "sensor_id", "location", "event_time", "emitted_at",
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        "temperature_c", "humidity_pct",
    )


def valid_events(records: DataFrame, distinct: bool = True) -> DataFrame:
    """The typed event table: every valid record as typed columns.

    With ``distinct`` (the default) repeated deliveries of one record collapse
    to one row.  Pipelines that deduplicate events afterwards pass
    ``distinct=False`` and save that shuffle, since a repeated delivery is also
    a repeated event id in the same window.
    """
    events = typed_events(annotate_records(records))
    return distinct_records(events) if distinct else events


def rejected_records(annotated: DataFrame) -> DataFrame:
    """Dead-letter rows of annotated records: raw bytes and reason code, copies kept."""
    return annotated.where(F.col("reason_code").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("value").alias("raw"), "reason_code"
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """(partition, offset, timestamp, raw, reason_code) for each distinct rejected record."""
    return distinct_records(rejected_records(annotate_records(records)))


def envelope_and_payload_names(records: DataFrame) -> DataFrame:
    """Member names of decodable object values: (partition, offset, timestamp, envelope_names, payload_names)."""
    parsed = parse_values(records).where(F.col("status") == "ok")
    payload = member(F.col("_v"), "payload")
    return parsed.select(
        "partition", "offset", "timestamp",
        member_names(F.col("_v")).alias("envelope_names"),
        F.when(json_type(payload) == "object", member_names(payload)).alias("payload_names"),
    )
