"""Reports over the output topic and the batch job's outputs, against plain Python over the same records."""

import json
from collections import defaultdict

from sensorwatch.plans import result_jobs, topic_jobs
from sensorwatch.settings import RESULT_FIELDS


def decoded(value):
    try:
        found = json.loads(bytes(value).decode())
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def test_decode_errors_and_falling_counts(spark, small_tables):
    records = {(r["partition"], r["offset"]): r for r in result_jobs.updates(spark, small_tables).collect()}
    errors, counts = {}, defaultdict(list)
    for place, r in records.items():
        if r["value"] is None:
            continue
        found = decoded(r["value"])
        missing = sorted(set(RESULT_FIELDS) - set(found or ()))
        if found is None:
            errors[place] = ("invalid_json", [])
        elif missing:
            errors[place] = ("missing_fields", missing)
        elif r["key"] is None or bytes(r["key"]).decode() != f"{found['sensor_id']}|{found['window_start']}":
            errors[place] = ("key_mismatch", [])
        if r["key"] is not None and found and isinstance(found.get("count"), int):
            counts[bytes(r["key"]).decode()].append((r["offset"], found["count"]))
    got = result_jobs.aggregate_decode_errors(spark, small_tables).collect()
    assert errors and {(r["partition"], r["offset"]): (r["problem"], list(r["missing"])) for r in got} == errors
    falls = {(key, o, n, po, pn) for key, seen in counts.items() for (po, pn), (o, n) in zip(sorted(seen), sorted(seen)[1:], strict=False) if n < pn}
    assert {tuple(r) for r in result_jobs.aggregate_count_regressions(spark, small_tables).collect()} == falls


def test_audit_and_bounded_job(spark, small_tables):
    results = {(r["sensor_id"], r["window_start"]): (r["count"], r["max_temperature_c"]) for r in result_jobs.sensor_stats_batch(spark, small_tables).collect()}
    plain = lambda rows: {(r["sensor_id"], r["window_start"]): (r["count"], str(r["max_temperature_c"])) for r in rows}
    assert plain(result_jobs.aggregate_audit(spark, small_tables).collect()) == {k: (n, str(t)) for k, (n, t) in results.items()}

    first = sorted(topic_jobs.records(spark, small_tables).collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))[:100]
    alone = result_jobs.batch_job.run_batch_job(spark, spark.createDataFrame(first, result_jobs.updates(spark, small_tables).schema),
                                                result_jobs.new_run_dir(spark, "test")).read(spark, "results")
    assert plain(result_jobs.sensor_stats_bounded(spark, small_tables, 100).collect()) == plain(alone.collect())


def test_records_of_a_key_share_a_bucket_in_order(spark, small_tables):
    rows = topic_jobs.partition_records_by_sensor(spark, small_tables).collect()
    arrived = {(r["partition"], r["offset"]): r["timestamp"] for r in topic_jobs.records(spark, small_tables).collect()}
    buckets, keys = defaultdict(list), defaultdict(set)
    for r in rows:
        buckets[r["bucket"]].append((r["seq"], (arrived[r["partition"], r["offset"]], r["partition"], r["offset"])))
        if r["key"] is not None:
            keys[bytes(r["key"])].add(r["bucket"])
    assert all(len(b) == 1 for b in keys.values()) and set(buckets) <= {0, 1, 2}
    for seen in buckets.values():
        seen.sort()
        assert [s for s, _ in seen] == list(range(len(seen))) and [p for _, p in seen] == sorted(p for _, p in seen)
