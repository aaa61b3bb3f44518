import math
import random
from datetime import datetime, timedelta, timezone
from helpers import encode, event, record_rows
from sensorwatch.operators.stats import merge_partials, partial_summaries, window_stats
from sensorwatch.operators.validation import valid_events
from sensorwatch.operators.windows import classify_lateness, dedup_in_window, duplicate_copies
from sensorwatch.sources.topic import read_records

T0 = datetime(2025, 4, 17, 22, 41, 0, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def test_window_boundaries_and_first_copy_wins(spark):
    values = [
        (event(event_id="a", event_time="2025-04-17T22:41:59.999Z"), 1),
        (event(event_id="b", event_time="2025-04-17T22:42:00.000Z"), 2),
        (event(event_id="c", payload_changes={"temperature_c": 30.0}), 3),
        (event(event_id="c", payload_changes={"temperature_c": 99.0}), 4),
    ]
    recs = record_rows(spark, [(b"k", encode(v), 0, i, at(t)) for i, (v, t) in enumerate(values)])
    stats = window_stats(dedup_in_window(valid_events(recs))).orderBy("window_start").collect()
    assert [(r["count"], r["max_temperature_c"]) for r in stats] == [(2, 30.0), (1, 18.5)]


def test_means_round_by_binary_value(spark):
    temps = [2.6, 2.75]  # exact mean 2.675, whose nearest double lies below the tie
    recs = record_rows(spark, [
        (b"k", encode(event(event_id=f"e{i}", payload_changes={"temperature_c": t})), 0, i, at(i)) for i, t in enumerate(temps)
    ])
    row = window_stats(dedup_in_window(valid_events(recs))).collect()[0]
    assert row["avg_temperature_c"] == round(sum(temps) / 2, 2) == 2.67


def test_duplicates_and_kept_cover_distinct_valid_records(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/sensor_records.parquet")
    valid = valid_events(recs)
    kept = dedup_in_window(valid)
    dups = duplicate_copies(valid)
    assert kept.count() + dups.count() == valid.count()
    assert dups.select("partition", "offset").distinct().count() == dups.count()


def test_lateness_classes(spark):
    rows = [
        (b"k", encode(event(event_id="a")), 0, 0, at(30)),
        (b"k", encode(event(event_id="b")), 0, 1, at(60)),
        (b"k", encode(event(event_id="c")), 0, 2, at(119.999)),
        (b"k", encode(event(event_id="d")), 0, 3, at(120)),
    ]
    out = classify_lateness(dedup_in_window(valid_events(record_rows(spark, rows)))).orderBy("offset").collect()
    assert [r["lateness_class"] for r in out] == ["early", "late", "late", "expired"]
    assert [r["seconds_after_end"] for r in out] == [-30.0, 0.0, 59.999, 60.0]


def test_partials_merge_back_to_window_stats(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/sensor_records.parquet")
    kept = dedup_in_window(valid_events(recs, distinct=False))
    merged = merge_partials(partial_summaries(kept, "partition"), worker="partition")
    direct = window_stats(kept).drop("window_end")
    diff = merged.exceptAll(direct).count() + direct.exceptAll(merged).count()
    nan_rows = kept.where("isnan(temperature_c) or isnan(humidity_pct)").select("sensor_id", "window_start").distinct().count()
    assert diff <= 2 * nan_rows
