import json

import pytest
from pyspark.sql import functions as F

from helpers import encode, event, records_df
from sensorwatch.functions.plain_events import envelope_members, payload_members, plain_event
from sensorwatch.operators import validation
from sensorwatch.sources.topic import read_records


def is_plain(spark, values):
    texts = records_df(spark, values).withColumn("_e", envelope_members(F.col("value").cast("string"))).withColumn("_p", payload_members(F.col("_e")))
    return [r[0] for r in texts.orderBy("offset").select(plain_event(F.col("_e"), F.col("_p")).isNotNull()).collect()]


def assert_same_when_parsed(monkeypatch, records):
    """Whichever way an event is read, every check and every typed column must agree."""
    rows = lambda: sorted(map(repr, validation.annotate_records(records).drop("key", "timestamp").collect()))
    found = rows()
    monkeypatch.setattr(validation, "envelope_members", lambda text: F.lit(None).cast("array<string>"))
    assert found == rows()


def test_usual_events_are_not_parsed(spark):
    turned = dict(reversed(event(payload_changes={"location": "Küche {2}, \"links\"", "temperature_c": -3}).items()))
    values = [encode(event()), json.dumps(turned, separators=(",", ":")).encode(), json.dumps(event(payload_changes={"location": None}, firmware="1.2", ok=True), indent=1).encode()]
    assert is_plain(spark, values) == [True] * 3
    assert is_plain(spark, [encode(event()) + b"]", encode(event(schema_version=2)), encode(event(key="")), encode({"event_id": "e"}), b"{\x01a\x01b"]) == [False] * 5


def test_an_event_is_matched_only_once(spark):
    texts = records_df(spark, [encode(event())]).withColumn("_e", envelope_members(F.col("value").cast("string"))).withColumn("_p", payload_members(F.col("_e")))
    assert texts._jdf.queryExecution().analyzed().toString().count("regexp_replace(") == 1


def test_a_second_payload_takes_nothing_from_the_first(spark):
    twice = encode(event())[:-1] + b', "payload": {"sensor_id": "fern-7"}}'  # made up for this test
    assert is_plain(spark, [twice]) == [False]
    assert validation.annotate_records(records_df(spark, [twice])).first()["reason_code"] == "missing_payload_fields"


def test_both_ways_to_read_an_event_agree(spark, monkeypatch):
    """All values are made up, many of them damaged on purpose."""
    usual = encode(event())
    again = lambda more: usual[:-1] + b", " + more + b"}"
    inside = lambda more: usual[:-2] + b", " + more + b"}}"
    locations = ["", "null", "冷库", "a\\b\"c\n", "{x}", "NaN", "\ud83d", "\u0001"]
    numbers = [b"0", b"-0", b"-0.0", b"-0.5", b"007", b"1.", b".5", b"+1", b"1e2", b"123456789.123456", b"1234567890", b"0.1234567", b"NaN", b"-12.50"]
    values = [
        usual, b" " + usual + b"\n", b"\xef\xbb\xbf" + usual, usual + b",", usual[:-1], usual[:-1] + b",}", usual.replace(b"fern-7", b"fern\t7"), usual.replace(b"north", b"n\xc3"),
        again(b'"key": "moss"'), again(b'"key": 7'), again(b'"k\\u0065y": "moss"'), again(b'"payload": {}'), again(b'"payload": {"sensor_id": "moss"}'),
        again(b'"payload": null'), again(b'"event_id": ""'), again(b'"schema_version": 2'), again(b'"more": {"a": [1]}'), again(b'"more": "\\q"'), again(b'"more": 01'),
        inside(b'"location": null'), inside(b'"temperature_c": "5"'), inside(b'"humidity_pct": 5'), inside(b'"more": tru'), inside(b'"location": "\\ud800"'),
        *[encode(event(payload_changes={"location": x})) for x in locations], *[usual.replace(b"18.5", n) for n in numbers],
    ]
    assert_same_when_parsed(monkeypatch, records_df(spark, values))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_both_ways_agree_on_whole_tables(spark, data_root, monkeypatch, tables):
    assert_same_when_parsed(monkeypatch, read_records(spark, f"{data_root}/{tables}/sensor_records.parquet"))
