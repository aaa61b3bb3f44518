import json
import math

from pyspark.sql import functions as F

from sensorwatch.operators.changelog import (apply_changes, compact, compacted_view, consume_results, current_results, encode_results,
                                             latest_versions, version_history, write_changelog)
from sensorwatch.sources.topic import read_records


def brute_force_compaction(rows):
    seen = {}
    for r in rows:
        seen[(r["partition"], r["offset"])] = r
    newest = {}
    for r in seen.values():
        if r["key"] is None:
            continue
        k = bytes(r["key"])
        rank = (r["timestamp"], r["offset"])
        per = newest.setdefault(k, {})
        if r["partition"] not in per or r["offset"] > per[r["partition"]]["offset"]:
            per[r["partition"]] = r
    out = {}
    for k, per in newest.items():
        best = max(per.values(), key=lambda r: (r["timestamp"], r["offset"]))
        if best["value"] is not None:
            out[k.decode("utf-8")] = (best["partition"], best["offset"])
    return out


def test_compaction_matches_brute_force(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/aggregate_updates.parquet")
    got = {r["record_key"]: (r["partition"], r["offset"]) for r in compact(recs).collect()}
    assert got == brute_force_compaction(recs.collect())


def test_incremental_upserts_equal_full_compaction(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/aggregate_updates.parquet")
    full = compacted_view(compact(recs))
    for cutoff in ("2026-03-02 06:30:00", "2026-03-02 07:30:00", "2026-03-02 08:45:00"):
        cut = F.lit(cutoff).cast("timestamp")
        table = latest_versions(recs.where(F.col("timestamp") < cut))
        later = recs.where(F.col("timestamp") >= cut)
        once = apply_changes(table, later)
        twice = apply_changes(once, later)
        for version in (once, twice):
            v = compacted_view(version)
            assert v.exceptAll(full).count() == 0 and full.exceptAll(v).count() == 0


def test_compaction_is_idempotent(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/aggregate_updates.parquet")
    once = compact(recs)
    again = compact(once.select("key", "value", "partition", "offset", "timestamp"))
    assert compacted_view(once).exceptAll(compacted_view(again)).count() == 0


def test_published_results_are_read_back_and_replaced_by_later_ones(spark, tmp_path):
    schema = ("sensor_id string, window_start string, window_end string, count bigint, avg_temperature_c double, "
              "max_temperature_c double, avg_humidity_pct double, schema_version int")
    first = [(f"beet-{k} ü|\"", f"2024-02-29T0{k}:59:00+00:00", f"2024-02-29T0{k + 1}:00:00+00:00", k, k / 8, -k / 4, 99.5, 1) for k in range(6)]
    second = [(*r[:3], r[3] + 1, float("nan"), 7.0, None, 1) for r in first[:2]]
    path = str(tmp_path / "topic")
    for rows in (first, second):
        write_changelog(spark.createDataFrame(rows, schema), path)
    recs = read_records(spark, path)
    consumed = consume_results(recs)
    assert consumed.count() == 8
    assert {(r["record_key"], r["count"]) for r in consumed.collect()} == {(f"{r[0]}|{r[1]}", r[3]) for r in first + second}
    rows = current_results(compact(recs)).collect()
    assert sum(math.isnan(r["avg_temperature_c"]) for r in rows) == 2 and {r["avg_humidity_pct"] for r in rows} == {99.5, None}
    current = {r["record_key"]: r["count"] for r in rows}
    assert current == {f"{r[0]}|{r[1]}": r[3] for r in first[2:] + second}


def test_redelivered_records_do_not_revive_deleted_keys(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/aggregate_updates.parquet")
    table = latest_versions(recs)
    again = apply_changes(table, recs.where("value is not null"))
    assert table.where("value is null").count() > 0
    assert again.exceptAll(table).count() == table.exceptAll(again).count() == 0
    assert compacted_view(again).count() == compact(recs).count()


def test_null_measures_are_written_as_json_null(spark):
    row = spark.createDataFrame([("s", "a", "b", 0, None, None, None, 1)],
                                "sensor_id string, window_start string, window_end string, count bigint, "
                                "avg_temperature_c double, max_temperature_c double, avg_humidity_pct double, "
                                "schema_version int")
    value = json.loads(encode_results(row).collect()[0]["value"])
    assert value["avg_temperature_c"] is None and "max_temperature_c" in value


def test_consumer_keeps_tombstones_and_collapses_repeats(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/aggregate_updates.parquet")
    consumed = consume_results(recs)
    assert consumed.count() == recs.select("partition", "offset").distinct().count()
    assert consumed.where("is_tombstone").count() == recs.where("value is null").select("partition", "offset").distinct().count()


def test_version_history_counts(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/aggregate_updates.parquet")
    hist = version_history(recs)
    total = hist.agg(F.sum("versions") + F.sum("tombstones")).collect()[0][0]
    assert total == recs.where("key is not null").select("partition", "offset").distinct().count()
