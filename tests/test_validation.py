import json
import re

import pytest
from pyspark.sql import functions as F
from helpers import encode, event, records_df
from sensorwatch.operators.validation import annotate_records, validate_records, valid_events, payload_check
from sensorwatch.sources.topic import read_records


def outcome(spark, values):
    rows = annotate_records(records_df(spark, values)).orderBy("offset").collect()
    return [r["reason_code"] for r in rows]


def test_valid_event_is_typed(spark):
    row = valid_events(records_df(spark, [encode(event())])).collect()[0]
    assert (row["sensor_id"], row["temperature_c"], row["humidity_pct"]) == ("fern-7", 18.5, 71.25)
    assert row["event_time"].isoformat() == "2025-04-17T22:41:12"


def test_first_failed_check_names_the_outcome(spark):
    # Each fault in turn is mended, so the next check in order must answer.
    faults = [("schema_version", 9, "bad_schema_version"), ("key", "moss-2", "key_mismatch"), ("event_id", [], "bad_event_id"),
              ("emitted_at", "dusk", "bad_emitted_at"), ("event_time", "noon", "bad_event_time"), ("payload", 3, "payload_not_object")]
    values = [encode(event(**{name: bad for name, bad, _ in faults[: k + 1]})) for k in range(len(faults))]
    assert outcome(spark, values) == [code for *_, code in faults]


@pytest.mark.parametrize("trailing", [b"]", b',"\\u0000end"] junk', b',"x"]', b"\n{}", b", 1"])
def test_text_after_the_value_is_an_error(spark, trailing):
    assert outcome(spark, [encode(event()) + trailing]) == ["invalid_json"]


def test_times_end_with_their_zone(spark):
    assert outcome(spark, [encode(event(event_time="2025-04-17T22:41:12Z\n")), encode(event(emitted_at="2025-04-17T22:41:12+02:00\r"))]) == [
        "bad_event_time", "bad_emitted_at"]


def test_numbers_beyond_a_double_are_still_numbers(spark):
    values = [encode(event()).replace(b'"9f-0001"', b"1e999"), encode(event()).replace(b'"fern-7"', b"-1e999"),
              encode(event()).replace(b"18.5", b"1e999"), encode(event(event_id="Infinity"))]
    rows = annotate_records(records_df(spark, values)).orderBy("offset").collect()
    assert [r["reason_code"] for r in rows] == ["bad_event_id", "bad_key", None, None]
    assert rows[2]["temperature_c"] == float("inf") and rows[3]["event_id"] == "Infinity"


def test_missing_fields_are_sorted(spark):
    ann = annotate_records(records_df(spark, [encode({"event_id": "e", "key": "k"})])).collect()[0]
    assert list(ann["missing"]) == ["emitted_at", "event_time", "payload", "schema_version"]


@pytest.mark.parametrize(
    "value, expected",
    [
        (None, "null_value"),
        (b"", "invalid_json"),
        (b"\xff", "invalid_json"),
        (b"\xef\xbb\xbf" + encode(event()), "invalid_json"),
        (encode(event()).replace(b'"', b"'"), "invalid_json"),
        (encode(event()) + b" trailing", "invalid_json"),
        (encode(event())[:-5], "invalid_json"),
        (b"[1]", "not_object"),
        (b"null", "not_object"),
        (b"42", "not_object"),
        (encode(event(payload=None)), "payload_not_object"),
        (encode(event(payload="text")), "payload_not_object"),
        (encode({**event(), "payload": {"sensor_id": "fern-7", "temperature_c": 1, "humidity_pct": 2}}),
         "missing_payload_fields"),
        (encode(event(event_time=None)), "bad_event_time"),
        (encode(event(event_time=1757422805)), "bad_event_time"),
        (encode(event(event_time="2025-04-17T22:41:12")), "bad_event_time"),
        (encode(event(emitted_at="yesterday")), "bad_emitted_at"),
        (encode(event(event_id="")), "bad_event_id"),
        (encode(event(event_id=7)), "bad_event_id"),
        (encode(event(event_id=None)), "bad_event_id"),
        (encode(event(key="")), "bad_key"),
        (encode(event(key="7", payload_changes={"sensor_id": 7})), "key_mismatch"),
        (encode(event(schema_version="1")), "bad_schema_version"),
        (encode(event(schema_version=1.5)), "bad_schema_version"),
        (encode(event(schema_version=2)), "bad_schema_version"),
        (encode(event(schema_version=None)), "bad_schema_version"),
        (encode(event(payload_changes={"temperature_c": None})), "bad_temperature"),
        (encode(event(payload_changes={"temperature_c": ""})), "bad_temperature"),
        (encode(event(payload_changes={"temperature_c": "1d"})), "bad_temperature"),
        (encode(event(payload_changes={"humidity_pct": [1]})), "bad_humidity"),
        (encode(event(event_time="bad", schema_version=2)), "bad_event_time"),
    ],
)
def test_reason_codes(spark, value, expected):
    assert outcome(spark, [value]) == [expected]


@pytest.mark.parametrize(
    "value, temperature",
    [
        (encode(event(payload_changes={"location": None})), 18.5),
        (encode({**event(), "firmware": "1.2", "payload": {**event()["payload"], "unit": "C"}}), 18.5),
        (encode(event(event_time="2025-04-18T04:11:12+05:30")), 18.5),
        (encode(event(schema_version=1.0)), 18.5),
        (encode(event(schema_version=True)), 18.5),
        (encode(event(payload_changes={"temperature_c": "25.5"})), 25.5),
        (encode(event(payload_changes={"temperature_c": True})), 1.0),
        (encode(event(payload_changes={"temperature_c": -999})), -999.0),
        (encode(event(payload_changes={"temperature_c": " 1_0.5 "})), 10.5),
        (encode(event()).replace(b"18.5", b"NaN"), float("nan")),
        (encode(event()).replace(b'"payload"', b'"payload": "an earlier member of the same name", "payload"'), 18.5),
    ],
)
def test_valid_variants(spark, value, temperature):
    rows = annotate_records(records_df(spark, [value])).collect()
    assert rows[0]["reason_code"] is None
    got = rows[0]["temperature_c"]
    assert (got != got and temperature != temperature) or got == temperature


def test_offset_time_is_converted_to_utc(spark):
    rows = valid_events(records_df(spark, [encode(event(event_time="2025-04-17T15:11:12.250-07:30"))])).collect()
    assert rows[0]["event_time"].strftime("%H:%M:%S.%f") == "22:41:12.250000"


def test_nan_inside_strings_is_left_alone(spark):
    ev = event(payload_changes={"location": 'room "NaN": Infinity'})
    rows = valid_events(records_df(spark, [encode(ev)])).collect()
    assert rows[0]["location"] == 'room "NaN": Infinity'


def test_every_record_gets_exactly_one_outcome(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/sensor_records.parquet")
    outcomes = validate_records(recs)
    distinct = recs.select("partition", "offset").distinct().count()
    assert outcomes.count() == distinct
    assert outcomes.select("partition", "offset").distinct().count() == distinct


def test_payload_check_lists_missing_names(spark):
    value = encode({**event(), "payload": {"sensor_id": "s"}})
    row = payload_check(records_df(spark, [value])).collect()[0]
    assert row["payload_status"] == "missing_payload_fields"
    assert list(row["missing_payload"]) == ["humidity_pct", "location", "temperature_c"]


def test_batch_validation_runs_in_generated_code(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/sensor_records.parquet")
    plan = valid_events(recs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_types_show_without_writing_values_out_as_text(spark):
    values = [encode(event(payload_changes={"temperature_c": t})) for t in (3, True, " 4.5 ", None, [1], {"a": 1}, "warm", float("nan"))]
    checked = annotate_records(records_df(spark, values))
    assert "to_json" not in checked._jdf.queryExecution().analyzed().toString()
    assert [r["temperature_c"] for r in checked.orderBy("offset").limit(7).collect()] == [3.0, 1.0, 4.5, None, None, None, None]


@pytest.mark.parametrize("text", ["2025-04-17T22:41:12.5Z", "2025-04-18T00:41:12.500000+02:00", "20250417T224112,5Z", "2025-04-17 22:41:12.5000009+00"])
def test_all_ways_to_write_an_instant_agree(spark, text):
    row = valid_events(records_df(spark, [encode(event(event_time=text))])).collect()[0]
    assert row["event_time"].isoformat() == "2025-04-17T22:41:12.500000"


def test_checks_are_compiled_to_small_methods(spark, capsys):
    """The JVM only interprets methods of 8,000 bytes or more, which makes every record slow."""
    annotate_records(records_df(spark, [encode(event())])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_members_that_are_no_text_are_told_from_absent_ones(spark):
    values = [encode(event(payload_changes={"location": None, "temperature_c": None})), encode(event(event_id=None, payload_changes={"location": [1]}))]
    rows = annotate_records(records_df(spark, values)).orderBy("offset").collect()
    assert [(r["missing"], r["missing_payload"], r["location"], r["reason_code"]) for r in rows] == [
        ([], [], None, "bad_temperature"), ([], [], None, "bad_event_id")]
