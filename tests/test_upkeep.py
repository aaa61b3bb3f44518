"""Jobs that keep published results right over time: scheduled runs, repairs and retirement."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorwatch.operators.changelog import compact, compacted_view, current_results, result_corrections
from sensorwatch.operators.stats import format_results
from sensorwatch.plans import result_jobs, topic_jobs
from sensorwatch.settings import RECORD_COLUMNS, new_run_dir


def same(got, want):
    want = want.select(got.columns)
    return got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def batch_results(spark, recs):
    return result_jobs.batch_job.run_batch_job(spark, recs, new_run_dir(spark, "test")).read(spark, "results")


@pytest.fixture(scope="module")
def published(spark, odd_tables):
    return result_jobs.updates(spark, odd_tables).cache()


def test_repaired_topic_holds_the_wanted_results(spark, odd_tables, published, tmp_path):
    wanted = batch_results(spark, topic_jobs.records(spark, odd_tables))
    first = result_corrections(wanted, compact(published)).cache()
    assert {r["action"] for r in first.select("action").distinct().collect()} == {"insert", "update", "delete"}
    result_jobs.write_corrections(first, published, str(tmp_path / "topic"))
    repaired = published.select(*RECORD_COLUMNS).union(spark.read.parquet(str(tmp_path / "topic")).select(*RECORD_COLUMNS))
    assert same(current_results(compact(repaired)).select(wanted.columns), wanted) and compact(repaired).count() == wanted.count()
    assert result_corrections(wanted, compact(repaired)).count() == 0


def test_corrections_compare_by_value(spark):
    result = {"sensor_id": "a", "window_start": "s", "window_end": "e", "count": 2, "avg_temperature_c": float("nan"), "max_temperature_c": 3.0, "avg_humidity_pct": 1.5,
              "schema_version": 1}
    start = '{"sensor_id": "%s", "window_start": "s", "window_end": "e", "count": %s, "avg_temperature_c": NaN, "max_temperature_c": 3, "avg_humidity_pct": 1.50, "schema_version": 1'
    # The damaged values are made up for the test.
    values = {"a": start % ("a", "2.0") + ', "more": 1}', "b": start % ("b", '"2"') + "}", "c": start % ("c", 2), "d": "[]", "e": start % ("e", 3) + "}", "f": start % ("F", 2) + "}"}
    wanted = spark.createDataFrame([result | {"sensor_id": s} for s in "abcdefx"], "sensor_id string, window_start string, window_end string, count long, "
                                   "avg_temperature_c double, max_temperature_c double, avg_humidity_pct double, schema_version int")
    there = spark.createDataFrame([(f"{k}|s".encode(), v.encode()) for k, v in values.items()] + [(b"y|s", b"{}")], "key binary, value binary")
    got = {r["record_key"]: (r["action"], r["value"] is None) for r in result_corrections(wanted, there).collect()}
    assert got == {f"{k}|s": ("update", False) for k in "bcdef"} | {"x|s": ("insert", False), "y|s": ("delete", True)}


def test_retired_results_move_to_the_history(spark, published, tmp_path):
    history, before = str(tmp_path / "history"), compacted_view(compact(published))
    retired = result_jobs.retire_from_topic(published, history, str(tmp_path / "1"), 3600)
    newest = published.agg(F.max("timestamp")).first()[0]
    current = current_results(compact(published)).collect()
    old = {r["record_key"] for r in current if r["window_end"] and datetime.fromisoformat(r["window_end"]).replace(tzinfo=None) <= newest - timedelta(hours=1)}
    assert {r["record_key"] for r in retired.collect()} == old and 0 < len(old) < len(current)
    after = published.select(*RECORD_COLUMNS).union(spark.read.parquet(str(tmp_path / "1")).select(*RECORD_COLUMNS))
    assert same(compacted_view(compact(after)).select("record_key", "value"), before.join(retired, "record_key", "left_anti").select("record_key", "value"))
    kept = result_jobs.retired_results(spark, history)
    assert same(kept, retired)
