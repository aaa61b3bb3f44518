"""Reports that compare sensors, against plain-Python statements over the same kept readings."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from sensorwatch.operators.quality import silent_sensors, temperature_jumps
from sensorwatch.operators.stats import location_stats, window_stats
from sensorwatch.operators.validation import valid_events
from sensorwatch.operators.windows import dedup_in_window
from sensorwatch.plans import result_jobs
from sensorwatch.sources.topic import read_records


def test_reports_match_plain_python(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/sensor_records.parquet")
    kept = dedup_in_window(valid_events(recs, distinct=False)).cache()
    rows = kept.collect()

    groups = defaultdict(list)
    for r in rows:
        groups[r["location"], r["window_start"]].append(r)
    got = {(r["location"], r["window_start"]): r for r in location_stats(kept).collect()}
    assert got.keys() == groups.keys()
    sensor_means = {(r["sensor_id"], r["window_start"]): r["avg_temperature_c"] for r in window_stats(kept).collect()}
    for key, members in groups.items():
        sensors = {m["sensor_id"] for m in members}
        assert (got[key]["count"], got[key]["sensors"]) == (len(members), len(sensors))
        if len(sensors) == 1 and got[key]["count"] == 1 and not math.isnan(members[0]["temperature_c"]):
            assert got[key]["lowest_sensor_avg_c"] == got[key]["highest_sensor_avg_c"] == got[key]["avg_temperature_c"]
    assert sum(r["count"] for r in got.values()) == len(rows) and sensor_means

    newest, last = recs.agg(F.max("timestamp")).first()[0], {}
    for r in rows:
        last[r["sensor_id"]] = max(last.get(r["sensor_id"], r["record_timestamp"]), r["record_timestamp"])
    silent = {s: (newest - t).total_seconds() for s, t in last.items() if (newest - t).total_seconds() > 300}
    assert {r["sensor_id"]: r["silent_seconds"] for r in silent_sensors(recs, kept, 300).collect()} == silent

    ordered, want = defaultdict(list), {}
    for r in rows:
        if math.isfinite(r["temperature_c"]):
            ordered[r["sensor_id"]].append((r["event_time"], r["record_timestamp"], r["partition"], r["offset"], r["temperature_c"]))
    for readings in ordered.values():
        readings.sort()
        for a, b in zip(readings, readings[1:]):
            if abs(b[4] - a[4]) > 10:
                want[b[2], b[3]] = (a[0], b[4] - a[4])
    assert {(r["partition"], r["offset"]): (r["previous_event_time"], r["change_c"]) for r in temperature_jumps(kept, 10).collect()} == want
    assert want


def test_published_results_equal_the_batch_results(spark, small_tables):
    published = result_jobs.publish_window_stats(spark, small_tables).drop("partition", "offset", "timestamp", "record_key")
    results = result_jobs.sensor_stats_batch(spark, small_tables)
    assert published.exceptAll(results).count() == results.exceptAll(published).count() == 0
