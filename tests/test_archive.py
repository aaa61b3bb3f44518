"""The archive of readings: each event once, under its hour, however the feed arrives."""

from pyspark.sql import functions as F

from sensorwatch.operators.stats import window_stats
from sensorwatch.operators.windows import dedup_in_window
from sensorwatch.plans import topic_jobs
from sensorwatch.sources.topic import stream_records
from sensorwatch.streaming import jobs
from sensorwatch.streaming.archive import ARCHIVE_SCHEMA, archived_hours, read_archive, start_archive_query
from sensorwatch.streaming.stream_job import run_until_drained


def same(got, want):
    want = want.select(got.columns)
    return got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_archive_holds_each_event_once(spark, odd_tables, tmp_path):
    archive, source = str(tmp_path / "archive"), str(tmp_path / "in")
    recs = topic_jobs.records(spark, odd_tables)
    cut = F.lit("2026-03-02 07:10:00").cast("timestamp")
    for part in (recs.where(F.col("timestamp") < cut), recs.where(F.col("timestamp") >= cut)):  # stopped in between
        part.coalesce(1).write.mode("append").parquet(source)
        run_until_drained([start_archive_query(spark, stream_records(spark, source, 1), archive, str(tmp_path / "work"))])
    first = dedup_in_window(topic_jobs.events(spark, odd_tables)).drop("window_end")
    stored = read_archive(spark, archive)
    assert same(stored.select(first.columns), first) and stored.where("key != sensor_id or schema_version != 1").count() == 0
    assert same(window_stats(dedup_in_window(stored.drop("window_start"))), topic_jobs.window_stats_typed(spark, odd_tables))

    # A second stream takes the whole topic in again.
    before = sorted(p.name for p in (tmp_path / "archive").rglob("*.parquet"))
    run_until_drained([start_archive_query(spark, stream_records(spark, source), archive, str(tmp_path / "again"))])
    assert same(read_archive(spark, archive).select(first.columns), first)
    assert set(before) <= {p.name for p in (tmp_path / "archive").rglob("*.parquet")}

    # One hour's readings come from that hour's files.
    hour = stored.groupBy("hour").count().orderBy(F.desc("count")).first()["hour"]
    plan = read_archive(spark, archive).where(F.col("hour") == hour)._jdf.queryExecution().executedPlan().toString()
    assert "(hour#" in plan.partition("PartitionFilters: [")[2].partition("]")[0] and str(hour) in plan
    hours = {r.event_hour: r for r in jobs.archive_readings(spark, odd_tables).collect()}
    want = first.groupBy(F.date_trunc("hour", "event_time").alias("h")).agg(
        F.count("*"), F.countDistinct("sensor_id"), F.min("record_timestamp"), F.max("record_timestamp")).collect()
    assert {h: tuple(r)[1:] for h, r in hours.items()} == {r.h: tuple(r)[1:] for r in want} and len(want) > 3


def test_empty_archive(spark):
    assert archived_hours(spark.createDataFrame([], ARCHIVE_SCHEMA)).count() == 0
