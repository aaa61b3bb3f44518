"""Alarms raised, corrected and ended by the stream, against plain Python over its final results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from sensorwatch.operators.changelog import compact
from sensorwatch.settings import RESULT_FIELDS
from sensorwatch.sources.topic import read_records
from sensorwatch.streaming import jobs
from sensorwatch.streaming.alarms import AlarmWriter, current_alarms
from sensorwatch.streaming.stream_job import latest_results, read_sink

START = datetime(2025, 4, 17, 22)
SCHEMA = ("sensor_id string, window_start string, window_end string, count bigint, avg_temperature_c double, max_temperature_c double, "
          "avg_humidity_pct double, schema_version int")


def incidents(results):
    """The incidents in result rows, window by window."""
    by_sensor = defaultdict(list)
    for r in results:
        by_sensor[r["sensor_id"]].append(r)
    found = set()
    for sensor, rows in by_sensor.items():
        rows.sort(key=lambda r: r["window_start"])
        for measure, column, low, high in (("temperature", "avg_temperature_c", 20, 32), ("humidity", "avg_humidity_pct", 40, 80)):
            run = []
            for r in [*rows, None]:
                if r is not None and math.isnan(r[column]):
                    continue
                if r is not None and not low <= r[column] <= high:
                    run.append(r)
                elif run:
                    means = [x[column] for x in run]
                    start, end = (datetime.fromisoformat(t).replace(tzinfo=None) for t in (run[0]["window_start"], run[-1]["window_end"]))
                    found.add((sensor, measure, start, end, len(run), min(means), max(means), r is None))
                    run = []
    return found


def test_alarms_follow_corrected_results(spark, tmp_path):
    pick, final, deleted = random.Random(5), {}, 0
    alarms = str(tmp_path / "alarms")
    for batch in range(6):
        writer = AlarmWriter(alarms, str(tmp_path / "windows"))  # as after a restart
        changed, closed = {}, batch // 2  # hours before this one take no more results
        for _ in range(60):
            sensor, at = pick.choice("ab"), START + timedelta(minutes=60 * closed + pick.randrange(90))
            changed[sensor, at] = dict(zip(RESULT_FIELDS, (
                sensor, f"{at.isoformat()}+00:00", f"{(at + timedelta(minutes=1)).isoformat()}+00:00", 1,
                pick.choice([19.99, 20.0, 32.0, 35.5, 50.0, math.nan]), 1.0, pick.choice([40.0, 80.0, 80.01, -3.0]), 1), strict=True))
        final |= changed
        hour = int((START - datetime(1970, 1, 1)).total_seconds() // 3600) + closed
        for _ in range(1 + batch % 2):  # every other micro-batch is retried
            writer(spark.createDataFrame(list(changed.values()), SCHEMA), batch, hour)
        written = spark.read.parquet(alarms)
        assert {tuple(r) for r in current_alarms(written).collect()} == incidents(final.values())
    assert written.where("value is null").count() > 5
    live = {bytes(r.key).decode() for r in compact(read_records(spark, alarms)).collect()}
    assert live == {f"{s}|{m}|{t.isoformat()}+00:00" for s, m, t, *_ in incidents(final.values())}
    assert len(list((tmp_path / "windows").iterdir())) <= 6


def test_alarms_of_a_replayed_topic(spark, odd_tables):
    paths = jobs.run_sensor_stream(spark, odd_tables, "test_alarms", ("updates", "alarms"))
    want = incidents([r.asDict() for r in latest_results(spark, paths).collect()])
    assert {tuple(r) for r in current_alarms(read_sink(spark, paths, "alarms")).collect()} == want and len(want) > 50
