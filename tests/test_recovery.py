"""Rejected records that count again once mended, against plain Python."""

import json
from datetime import timedelta, timezone

from pyspark.sql import functions as F
from helpers import BASE, encode, event, records_df
from sensorwatch.operators.mending import mended_events, with_new_readings, write_mended_records
from sensorwatch.operators.validation import dead_letters, valid_events
from sensorwatch.operators.windows import assign_windows, dedup_in_window
from sensorwatch.plans import topic_jobs
from sensorwatch.settings import RECORD_COLUMNS

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    return text.strip(" ").translate(LOWER)


def minute(t):
    return t.replace(second=0, microsecond=0)


def test_each_recovered_reading_counts_once(spark, odd_tables, tmp_path):
    recs = topic_jobs.records(spark, odd_tables)

    def recover(records):
        return with_new_readings(mended_events(dead_letters(records)), valid_events(records, distinct=False))

    recover(recs).write.parquet(str(tmp_path / "recovered"))
    new = spark.read.parquet(str(tmp_path / "recovered")).where("adds_reading")
    write_mended_records(new, recs, str(tmp_path / "topic"))
    published = spark.read.parquet(str(tmp_path / "topic"))
    assert {(bytes(r.key).decode(), json.loads(r.value)["payload"]["sensor_id"]) for r in published.collect()} == {(s, s) for (s,) in new.select("sensor_id").collect()}
    after = recs.union(published.select(*RECORD_COLUMNS))
    counted = [dedup_in_window(valid_events(r, distinct=False), columns=("partition",)).count() for r in (recs, after)]
    assert counted[1] - counted[0] == new.count() > 0
    assert after.groupBy("partition", "offset").agg(F.countDistinct("value").alias("n")).where("n > 1").count() == 0
    assert recover(after).where("adds_reading").count() == 0


def test_what_is_mended_and_what_is_not(spark):
    # The damaged values are made up for the test.
    mark = b"\xef\xbb\xbf"
    late = event(event_id="no time")
    del late["emitted_at"]
    values = {
        "marked": mark + encode(event(event_id="marked")),
        "marked twice": mark * 2 + encode(event(event_id="marked twice")),
        "all at once": mark + encode(event(event_id="all at once", key=" FERN-7 ", schema_version="1", emitted_at=None)) + b" \n",
        "no time": encode(late),
        "other key": encode(event(event_id="other key", key="fern-8")),
        "tab": encode(event(event_id="tab", key="fern-7\t")),
        "version 2": encode(event(event_id="version 2", schema_version="2")),
        "escaped": encode(event(event_id="escaped", key='A"\\É', payload_changes={"sensor_id": 'a"\\É'})),
        "bare": encode(event(event_id="bare", schema_version="1", payload_changes={"temperature_c": float("nan")})),
        "empty": b"{}", "null": None, "list": b"[]", "cut": b'{"key": ',
    }
    got = {r.event_id: r for r in mended_events(dead_letters(records_df(spark, list(values.values())))).collect()}
    assert set(got) == {"marked", "all at once", "no time", "escaped", "bare"}
    places = {name: k for k, name in enumerate(values)}
    arrived = (BASE + timedelta(seconds=places["no time"])).astimezone(timezone.utc).replace(tzinfo=None)
    assert got["no time"].emitted_at == arrived and got["escaped"].sensor_id == 'a"\\É'
    assert bytes(got["marked"].value) == values["marked"][3:] and str(got["bare"].temperature_c) == "nan"
    assert got["all at once"].reason_code == "invalid_json" and got["no time"].reason_code == "missing_fields"
    repeated = spark.createDataFrame([r for r in got.values()], mended_events(dead_letters(records_df(spark, []))).schema)
    twice = repeated.union(repeated.withColumn("offset", F.col("offset") + 100))
    flags = with_new_readings(twice, assign_windows(valid_events(records_df(spark, [encode(event(event_id="marked"))])))).collect()
    assert {(r.event_id, r.offset >= 100) for r in flags if r.adds_reading} == {(e, False) for e in got if e != "marked"}
