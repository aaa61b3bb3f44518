from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sensorwatch.functions.timestamps import seconds_between
from sensorwatch.operators.sketches import distinct_events_per_hour, heavy_hitters, lateness_quantiles
from sensorwatch.operators.validation import valid_events
from sensorwatch.operators.windows import dedup_in_window
from sensorwatch.sources.topic import read_records


def _rank_ok(values, reported, q):
    values = sorted(values)
    n = len(values)
    tolerance = max(0.01 * n, 1)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return bool(ranks) and any(abs(r - q * n) <= tolerance + 1 for r in ranks)


def test_delay_quantiles_are_observed_values_of_the_right_rank(spark, data_root):
    recs = read_records(spark, f"{data_root}/sf0.01/sensor_records.parquet")
    kept = dedup_in_window(valid_events(recs, distinct=False))
    delays = defaultdict(list)
    for r in kept.select("sensor_id", seconds_between(F.col("record_timestamp"), F.col("event_time")).alias("d")).collect():
        delays[r["sensor_id"]].append(r["d"])
    for row in lateness_quantiles(kept).collect():
        values = delays[row["sensor_id"]]
        assert row["readings"] == len(values)
        for q, name in ((0.5, "p50_delay_s"), (0.95, "p95_delay_s"), (0.99, "p99_delay_s")):
            assert _rank_ok(values, row[name], q), (row["sensor_id"], name)


def test_distinct_event_estimates_within_bounds(spark, data_root):
    recs = read_records(spark, f"{data_root}/sf0.01/sensor_records.parquet")
    valid = valid_events(recs, distinct=False)
    exact = defaultdict(set)
    for r in valid.select("sensor_id", F.date_trunc("hour", "event_time").alias("h"), "event_id").collect():
        exact[(r["sensor_id"], r["h"])].add(r["event_id"])
    rows = distinct_events_per_hour(valid).collect()
    assert len(rows) == len(exact)
    close = 0
    for r in rows:
        n = len(exact[(r["sensor_id"], r["hour"])])
        assert abs(r["approx_events"] - n) <= max(0.10 * n, 2)
        close += abs(r["approx_events"] - n) <= max(0.05 * n, 1)
    assert close >= 0.95 * len(rows)


def test_heavy_hitters_include_and_exclude_by_share(spark, data_root):
    recs = read_records(spark, f"{data_root}/sf0.01/sensor_records.parquet")
    distinct = {}
    for r in recs.collect():
        if r["key"] is not None:
            distinct[(r["partition"], r["offset"])] = bytes(r["key"]).decode("utf-8", "replace")
    counts = Counter(distinct.values())
    total = sum(counts.values())
    got = {r["record_key"]: r["approx_share"] for r in heavy_hitters(recs).collect()}
    for key, n in counts.items():
        share = n / total
        if share >= 0.05:
            assert key in got
        if share < 0.04:
            assert key not in got
        if key in got:
            assert abs(got[key] - share) <= 0.01
