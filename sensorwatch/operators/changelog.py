"""The keyed changelog of window results.

Each result is published under the stable key ``sensor_id|window_start`` with
the JSON of its eight fields as value.  A key may be published many times
(each version holds the whole window so far); the newest record of a key,
by offset, is its current value, and a null value (tombstone) deletes it.
These operators encode results, decode what consumers read back, and reduce
the changelog to the latest-value table, in one pass or incrementally.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_values import is_integer_literal, json_type, member, nonfinite_marker
from ..functions.timestamps import parse_iso_instant
from ..settings import RECORD_COLUMNS, RECORD_SCHEMA, RESULT_FIELDS, path_exists
from .ordering import slice_count
from .validation import distinct_records, parse_values


def _result_json() -> Column:
    """The eight fields as JSON: nulls are written, NaN and infinities stand bare, as the decoder reads them."""
    value = F.to_json(F.struct(*[F.col(c) for c in RESULT_FIELDS]), {"ignoreNullFields": "false"})
    return F.regexp_replace(value, '("(?:avg|max)_[a-z_]+":)"(NaN|-?Infinity)"', "$1$2")


def encode_results(results: DataFrame) -> DataFrame:
    """(record_key, value) text of each eight-field result row."""
    value = _result_json()
    return results.select(
        F.concat_ws("|", F.col("sensor_id"), F.col("window_start")).alias("record_key"),
        value.alias("value"),
    )


# Published together, records take offsets by task and by place in it: up to 2**12 tasks of up to 2**28 records.
_TASKS, _ROW_BITS = 1 << 12, 28
OFFSETS_PER_WRITE = _TASKS << _ROW_BITS


def numbered(records: DataFrame, partitions: int = 3, first_offset: int = 0, not_before: datetime | None = None) -> DataFrame:
    """Records (binary key and value, any other columns) with the partition, offset and timestamp of a topic.

    A key always goes to one partition.  Offsets, with gaps, lie in the
    ``OFFSETS_PER_WRITE`` from ``first_offset`` on; the same records always get the
    same ones.  The timestamp is the time of publication, or ``not_before`` if that is later.
    """
    placed = records.repartition(min(_TASKS, slice_count(records)), "key").sortWithinPartitions("key")
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    offset = F.lit(first_offset) + F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS) + row
    return placed.select("key", "value", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"), offset.alias("offset"),
                         F.greatest(F.current_timestamp(), F.lit(not_before).cast("timestamp")).alias("timestamp"),
                         *[c for c in records.columns if c not in ("key", "value")])


def numbered_records(results: DataFrame, partitions: int = 3, first_offset: int = 0) -> DataFrame:
    """Results as records of the output topic, each with the columns of its result."""
    records = results.select(F.concat_ws("|", "sensor_id", "window_start").cast("binary").alias("key"), _result_json().cast("binary").alias("value"),
                             *results.columns)
    return numbered(records, partitions, first_offset)


def newest_place(topic: DataFrame) -> tuple[int, datetime | None]:
    """The offset after the largest in any partition of ``topic``, and its newest timestamp."""
    offset, timestamp = topic.agg(F.max("offset"), F.max("timestamp")).first()
    return (0 if offset is None else offset + 1), timestamp


def write_changelog(results: DataFrame, path: str, partitions: int = 3) -> None:
    """Append results to a topic kept as a folder, as records that ``consume_results`` and ``compact`` read back.

    Offsets follow on from those that the folder holds, so a result published
    later replaces the one before.  With a Kafka cluster, give ``encode_results`` by way of ``to_topic_records`` to
    ``write_records_kafka`` instead: the broker numbers the records.
    """
    spark = results.sparkSession
    first = newest_place(spark.read.schema(RECORD_SCHEMA).parquet(path))[0] if path_exists(spark, path) else 0
    numbered_records(results, partitions, first).select(*RECORD_COLUMNS).write.mode("append").parquet(path)


def to_topic_records(encoded: DataFrame) -> DataFrame:
    """Binary key and value columns, as a topic sink takes them."""
    return encoded.select(
        F.col("record_key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value")
    )


def _text_field(v: Column, name: str) -> Column:
    m = member(v, name)
    return F.when(json_type(m) == "string", F.try_variant_get(m, "$", "string"))


def _whole_field(v: Column, name: str, type_name: str) -> Column:
    m = member(v, name)
    return F.when(is_integer_literal(m), F.try_variant_get(m, "$", type_name))


def _double_field(v: Column, name: str) -> Column:
    m = member(v, name)
    token = nonfinite_marker(m)
    return (
        F.when(json_type(m) == "number", F.try_variant_get(m, "$", "double"))
        .when(token == "NaN", F.lit(float("nan")))
        .when(token == "Infinity", F.lit(float("inf")))
        .when(token == "-Infinity", F.lit(float("-inf")))
    )


def decode_result_fields(v: Column) -> list[Column]:
    """The eight decoded result columns of a parsed result value (null where absent or mistyped)."""
    return [
        _text_field(v, "sensor_id").alias("sensor_id"),
        _text_field(v, "window_start").alias("window_start"),
        _text_field(v, "window_end").alias("window_end"),
        _whole_field(v, "count", "bigint").alias("count"),
        _double_field(v, "avg_temperature_c").alias("avg_temperature_c"),
        _double_field(v, "max_temperature_c").alias("max_temperature_c"),
        _double_field(v, "avg_humidity_pct").alias("avg_humidity_pct"),
        _whole_field(v, "schema_version", "int").alias("schema_version"),
    ]


def consume_results(records: DataFrame) -> DataFrame:
    """Every published record, superseded ones included, decoded with partition and offset.

    Repeated deliveries of one (partition, offset) collapse.  Tombstones are kept
    as rows with ``is_tombstone`` true.
    """
    parsed = parse_values(distinct_records(records))
    ok = F.col("status") == "ok"
    v = F.when(ok, F.col("_v"))
    return parsed.select(
        "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("record_key"),
        F.col("value").isNull().alias("is_tombstone"),
        *decode_result_fields(v),
    )


def _newest_per_key(records: DataFrame) -> DataFrame:
    """Newest record per non-null key: the largest offset within a partition, then across
    partitions the latest timestamp and largest offset.  Two combining aggregations."""
    keyed = records.where(F.col("key").isNotNull())
    payload = F.struct("partition", "offset", "timestamp", "value")
    per_partition = keyed.groupBy("key", "partition").agg(F.max_by(payload, F.col("offset")).alias("r"))
    newest = per_partition.groupBy("key").agg(
        F.max_by(F.col("r"), F.struct(F.col("r.timestamp"), F.col("r.offset"))).alias("r")
    )
    return newest.select("key", "r.partition", "r.offset", "r.timestamp", "r.value")


def latest_versions(records: DataFrame) -> DataFrame:
    """The newest record per key, deletions (null values) included, as a table to merge later changes into.

    Output: record_key, partition, offset, timestamp, value (binary), key (binary).
    """
    return _newest_per_key(records).select(
        F.col("key").cast("string").alias("record_key"), "partition", "offset", "timestamp", "value", "key"
    )


def compact(records: DataFrame) -> DataFrame:
    """What log compaction leaves: ``latest_versions`` without the deleted keys."""
    return latest_versions(records).where(F.col("value").isNotNull())


def compacted_view(compacted: DataFrame) -> DataFrame:
    """(record_key, partition, offset, value as UTF-8 text) of the live keys of a compacted table."""
    return compacted.where(F.col("value").isNotNull()).select("record_key", "partition", "offset", F.col("value").cast("string").alias("value"))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert/delete ``changes`` (topic records) into a ``table`` of latest versions.

    Stored rows compete with the new records under the same rule as
    compaction.  Deletions stay in the table with their offset, so applying
    any earlier record again changes nothing.
    """
    columns = ["key", "value", "partition", "offset", "timestamp"]
    return latest_versions(table.select(columns).unionByName(changes.select(columns)))


def version_history(records: DataFrame) -> DataFrame:
    """Per key: versions, tombstones, first and last publication, and whether it ends deleted."""
    keyed = distinct_records(records).where(F.col("key").isNotNull())
    return keyed.groupBy(F.col("key").cast("string").alias("record_key")).agg(
        F.count("value").cast("bigint").alias("versions"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("tombstones"),
        F.min("timestamp").alias("first_published"),
        F.max("timestamp").alias("last_published"),
        F.max_by(F.col("value").isNull(), F.col("offset")).alias("deleted"),
    )


def decode_errors(records: DataFrame) -> DataFrame:
    """Records with a value that a consumer cannot decode into the eight-field result."""
    parsed = parse_values(distinct_records(records).where(F.col("value").isNotNull()))
    v = F.col("_v")
    flags = [F.when(member(v, name).isNull(), F.lit(name)) for name in sorted(RESULT_FIELDS)]
    step = parsed.select(
        "partition", "offset", "key", "status",
        F.when(F.col("status") == "ok", F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("_missing"),
        F.concat(
            F.coalesce(F.try_variant_get(v, "$.sensor_id", "string"), F.lit("")), F.lit("|"),
            F.coalesce(F.try_variant_get(v, "$.window_start", "string"), F.lit("")),
        ).alias("_expected_key"),
    )
    key_text = F.col("key").cast("string")
    problem = (
        F.when(F.col("status") != "ok", F.lit("invalid_json"))
        .when(F.size("_missing") > 0, F.lit("missing_fields"))
        .when(F.col("key").isNull() | (key_text != F.col("_expected_key")), F.lit("key_mismatch"))
    )
    out = step.select(
        "partition", "offset", problem.alias("problem"),
        F.when(problem == "missing_fields", F.col("_missing")).otherwise(F.array().cast("array<string>")).alias("missing"),
    )
    return out.where(F.col("problem").isNotNull())


def count_regressions(consumed: DataFrame) -> DataFrame:
    """Versions whose count is lower than the previous counted version of the same key."""
    from pyspark.sql import Window

    rows = consumed.where(F.col("record_key").isNotNull() & F.col("count").isNotNull())
    order = Window.partitionBy("record_key").orderBy("offset")
    prev = rows.select(
        "record_key", "offset", "count",
        F.lag("offset").over(order).alias("previous_offset"),
        F.lag("count").over(order).alias("previous_count"),
    )
    return prev.where(F.col("count") < F.col("previous_count"))


def current_results(compacted: DataFrame) -> DataFrame:
    """Decoded newest live result per key, for values that carry the key fields with the right types."""
    parsed = parse_values(compacted.select("record_key", "offset", "value"))
    v = F.when(F.col("status") == "ok", F.col("_v"))
    decoded = parsed.select("record_key", "offset", *decode_result_fields(v))
    return decoded.where(
        F.col("sensor_id").isNotNull() & F.col("window_start").isNotNull() & F.col("window_end").isNotNull()
        & F.col("count").isNotNull()
    )


def result_corrections(wanted: DataFrame, published: DataFrame) -> DataFrame:
    """What to publish so that the topic holds the ``wanted`` results and no others.

    ``published`` is a compacted topic.  One row per key on which they
    disagree: record_key, action (insert, update or delete), key, value (null
    to delete) and the wanted result's fields.  Numbers are compared by value,
    NaN equals NaN; fields beyond the result's eight don't matter.
    """
    parsed = parse_values(published.select("key", "value"))
    v = F.when(F.col("status") == "ok", F.col("_v"))
    texts = ("sensor_id", "window_start", "window_end")
    there = parsed.select("key", F.struct(*[(_text_field if c in texts else _double_field)(v, c).alias(c) for c in RESULT_FIELDS]).alias("there"))
    named = wanted.select(F.concat_ws("|", "sensor_id", "window_start").cast("binary").alias("key"), _result_json().cast("binary").alias("value"), *RESULT_FIELDS)
    both = named.join(there, "key", "full_outer")
    same = F.lit(True)
    for c in RESULT_FIELDS:
        same &= F.col(c).cast("string" if c in texts else "double").eqNullSafe(F.col("there")[c])
    action = F.when(F.col("there").isNull(), "insert").when(F.col("value").isNull(), "delete").when(~same, "update")
    return both.select(F.col("key").cast("string").alias("record_key"), action.alias("action"), "key", "value", *RESULT_FIELDS).where("action is not null")


def results_to_retire(records: DataFrame, retention_seconds: int) -> DataFrame:
    """Current results whose window ended ``retention_seconds`` or more before the topic's newest record."""
    newest = records.agg(F.max("timestamp")).first()[0]
    limit = F.lit(newest).cast("timestamp") - F.make_dt_interval(secs=F.lit(retention_seconds))
    return current_results(compact(records)).where(parse_iso_instant(F.col("window_end")) <= limit)
