from pyspark.sql import functions as F

from sensorwatch.operators.stats import window_stats
from sensorwatch.operators.validation import validate_records, valid_events
from sensorwatch.operators.windows import dedup_in_window
from sensorwatch.sources.topic import read_records


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeated_deliveries_and_repartitioning_change_nothing(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/sensor_records.parquet")
    noisy = recs.unionByName(recs.sample(fraction=0.3, seed=3)).repartition(5, "offset")
    base = window_stats(dedup_in_window(valid_events(recs, distinct=False))).where("not isnan(avg_temperature_c)")
    again = window_stats(dedup_in_window(valid_events(noisy, distinct=False))).where("not isnan(avg_temperature_c)")
    assert _same(base, again)
    assert _same(validate_records(recs), validate_records(noisy))


def test_valid_plus_rejected_is_every_record(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/sensor_records.parquet")
    outcomes = validate_records(recs)
    valid = outcomes.where(F.col("reason_code").isNull()).count()
    rejected = outcomes.where(F.col("reason_code").isNotNull()).count()
    assert valid + rejected == recs.select("partition", "offset").distinct().count()
    assert valid == valid_events(recs).count()
