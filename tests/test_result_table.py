"""The stored table of latest results: merges touch only the hours they change."""

from pyspark.sql import functions as F

from helpers import record_rows, BASE
from sensorwatch.operators.changelog import compact, compacted_view
from sensorwatch.sources.result_table import ResultTable
from sensorwatch.sources.topic import read_records


def same(got, want):
    return got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_merges_in_any_pieces_equal_full_compaction(spark, odd_tables, tmp_path):
    recs = read_records(spark, f"{odd_tables}/aggregate_updates.parquet")
    table = ResultTable(spark, str(tmp_path))
    assert table.read().count() == 0
    for part in ("timestamp < '2026-03-02 07:00:00'", "timestamp >= '2026-03-02 07:00:00'", "timestamp > '2026-03-02 06:40:00'", "false"):
        table.merge(recs.where(part))
    assert same(compacted_view(table.read()), compacted_view(compact(recs)))
    assert table.read().where("value is null").count() > 0


def test_a_merge_leaves_other_hours_alone(spark, tmp_path):
    def records(first, *changes):
        return record_rows(spark, [(key, value, 0, first + k, BASE) for k, (key, value) in enumerate(changes)])

    nine, ten = b"fern-7|2025-04-17T09:05:00+00:00", b"fern-7|2025-04-17T10:05:00+00:00"
    table = ResultTable(spark, str(tmp_path))
    assert table.merge(records(0, (nine, b"1"), (ten, b"1"), (b"no hour", b"1"), (None, b"1"))) == ["2025-04-17T09", "2025-04-17T10", "none"]
    before = set(table.read().inputFiles())
    assert table.merge(records(9, (ten, None), (ten.replace(b"fern", b"moss"), b"2"))) == ["2025-04-17T10"]
    after = set(table.read().inputFiles())
    assert {f.split("hour=")[1].split("/")[0] for f in before & after} == {"2025-04-17T09", "none"}
    assert not any("hour=2025-04-17T10" in f for f in before & after)
    live = {r.record_key: r.value for r in compacted_view(table.read()).collect()}
    assert live == {nine.decode(): "1", "no hour": "1", "moss-7|2025-04-17T10:05:00+00:00": "2"}
    assert table.read().agg(F.max("offset")).first()[0] == 10
