import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from helpers import encode, event
from sensorwatch.operators.changelog import compact, consume_results, current_results
from sensorwatch.operators.stats import format_results, window_stats
from sensorwatch.operators.validation import valid_events, validate_records
from sensorwatch.operators.windows import dedup_in_window, duplicate_copies, not_expired
from sensorwatch.settings import RECORD_SCHEMA, checkpoint_root
from sensorwatch.sources.topic import kafka_sink_options, kafka_source_options, read_records, stream_records
from sensorwatch.streaming import jobs
from sensorwatch.streaming.stream_job import (READING_SCHEMA, StreamPaths, WindowWriter, counted_readings, discarded_copies, kept_readings, latest_results, read_sink,
                                              run_until_drained, start_validation_queries, start_window_query, touched_events, touched_results)

T0 = datetime(2025, 4, 17, 22, 0, 0, tzinfo=timezone.utc)


def write_files(spark, folder, batches):
    """One file per batch of (partition, offset, event id, event second, arrival second); no event id: a damaged value."""
    for rows in batches:
        data = []
        for partition, offset, eid, event_s, arrival_s in rows:
            t = (T0 + timedelta(seconds=event_s)).isoformat()
            value = encode(event(event_id=eid, event_time=t, emitted_at=t)) if eid else b"{"
            data.append((b"fern-7", value, partition, offset, T0 + timedelta(seconds=arrival_s)))
        spark.createDataFrame(data, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_partition_an_hour_behind_loses_nothing(spark, tmp_path):
    # Partition 0 is read an hour of arrivals ahead of partition 1, whose readings are older but in time.
    ahead = [[(0, 10 * h + k, f"a{k}", 1200 * h + 7 * k, 1200 * h + 7 * k + 1) for k in range(9)] for h in range(5)]
    behind = [[(1, 20 * h + k, f"{'ab'[k % 2]}{k}", 1200 * h + 7 * k, 1200 * h + 7 * k) for k in range(9)] + [(1, 20 * h + 9, None, 0, 1200 * h + 70)]
              for h in range(5)]
    behind[0] += [(1, 10, "in time", 5, 119), (1, 10, "in time", 5, 119), (1, 11, "late", 5, 121)]
    again = [behind[1][:3], behind[0][:4]]  # delivered a second time, the last ones after their hour has closed
    source, paths = str(tmp_path / "in"), StreamPaths(str(tmp_path / "job"))
    sent = []
    for part in ([sum(ahead, []), *behind[:2]], behind[2:] + again):  # the job is restarted in between
        write_files(spark, source, part)
        records = stream_records(spark, source, 1)
        windows = start_window_query(spark, records, paths, topic_partitions=2, outputs=("updates", "kept", "duplicates"),
                                     publish=lambda records, batch: sent.append((batch, records.count())))
        run_until_drained([windows, *start_validation_queries(spark, records, paths)])

    recs = read_records(spark, source)
    valid = valid_events(recs)
    in_time = valid.join(not_expired(valid.selectExpr("*", "date_trunc('minute', event_time) + interval 1 minute as window_end")).select("partition", "offset"), ["partition", "offset"])
    kept = dedup_in_window(in_time)

    def same(got, want):
        want = want.select(got.columns)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0

    results = format_results(window_stats(kept))
    same(latest_results(spark, paths), results)
    same(kept_readings(spark, paths).drop("window_end"), kept)
    same(discarded_copies(spark, paths), duplicate_copies(in_time))
    outcomes = validate_records(recs)
    for name, where in (("valid_events", "reason_code is null"), ("dead_letters", "reason_code is not null")):
        same(read_sink(spark, paths, name).select("partition", "offset").distinct(), outcomes.where(where).select("partition", "offset"))
    assert kept.where("event_id = 'late'").count() == 0 and kept.count() > 50 and discarded_copies(spark, paths).count() >= 16

    # The output topic's consumers read the updates as they are.
    published = read_records(spark, paths.sink("updates"))
    assert published.groupBy("partition", "offset").count().where("count > 1").count() == 0
    assert sum(n for _, n in sent) == published.count() == consume_results(published).where("sensor_id is not null").count()
    same(current_results(compact(published)).select(results.columns), results)

    # Only the hour that can still take readings is kept.
    progress = [json.loads((tmp_path / "job/out/progress" / f"batch={b}" / "progress.json").read_text())["stored"] for b in range(8)]
    hour = int(T0.timestamp() // 3600)
    assert {h for _, h in progress[-1]} == {hour + 1} and {h for stored in progress for _, h in stored} == {hour, hour + 1}
    left = read_sink(spark, paths, "readings", READING_SCHEMA)
    assert left.where(F.col("hour") == hour).where(F.col("batch") >= 3).count() == 0 and left.where(F.col("hour") == hour + 1).count() > 0


def test_replayed_topic_gives_all_that_has_not_expired(spark, odd_tables):
    kept = not_expired(dedup_in_window(valid_events(read_records(spark, f"{odd_tables}/sensor_records.parquet"), distinct=False)))
    got, want = jobs.sensor_stats_stream(spark, odd_tables), format_results(window_stats(kept))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and got.count() > 3000


def test_a_retried_batch_adds_nothing(spark, tmp_path):
    source, paths = str(tmp_path / "in"), StreamPaths(str(tmp_path / "job"))
    write_files(spark, source, [[(0, k, f"e{k}", 30 * k, 30 * k + 1) for k in range(8)]])
    writer, readings = WindowWriter(paths, 60, 60, 1, ("updates",), None), counted_readings(read_records(spark, source))
    for _ in range(2):
        writer(readings, 0)
        published = read_records(spark, paths.sink("updates")).select("key", "value", "partition", "offset").collect()
        assert len(published) == 4
    writer(readings, 1)
    later = read_records(spark, paths.sink("updates")).select("key", "value", "partition", "offset").collect()
    assert set(published) < set(later) and {(r.key, r.value) for r in later} == {(r.key, r.value) for r in published}


def test_kafka_options():
    assert kafka_source_options("h:1", "t")["failOnDataLoss"] == "true"
    assert kafka_sink_options("h:1", "t")["kafka.acks"] == "all"


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="shared folder"):
        checkpoint_root(Session())


def test_one_busy_window_is_summarized_before_it_meets_in_one_task(spark):
    # Made up for the test: a sensor whose clock stands still, and another that only an earlier micro-batch heard of.
    rows = [("stuck", T0, f"e{k}", 0, k, T0 + timedelta(seconds=k % 50), T0, 20.0, 50.0, k % 2, 0) for k in range(40)]
    rows += [("quiet", T0, "e0", 0, 40 + k, T0, T0, 20.0, 50.0, 0, 0) for k in range(2)]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    results = touched_results(readings, dedup_in_window(readings, columns=("partition", "offset", "temperature_c", "humidity_pct", "batch")), 1)
    assert [(r["sensor_id"], r["count"]) for r in results.collect()] == [("stuck", 40)]
    plan = results._jdf.queryExecution().optimizedPlan().toString().split("Join LeftSemi")[1]
    assert plan.index("Aggregate [sensor_id") < plan.index("LogicalRDD")
    assert {r["event_id"] for r in touched_events(readings, 1).where("sensor_id = 'stuck'").collect()} == {f"e{k}" for k in range(1, 40, 2)}
