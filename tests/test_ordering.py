from pyspark.sql import functions as F

from sensorwatch.operators.ordering import first_n, number_rows, slice_count
from sensorwatch.sources.topic import early_records, read_first_records, read_records


def test_number_rows_is_gapless_per_group_and_ordered(spark, odd_tables):
    recs = read_records(spark, f"{odd_tables}/sensor_records.parquet").withColumn("bucket", F.pmod(F.col("partition"), F.lit(3)))
    numbered = number_rows(recs, ["bucket"], ["timestamp", "partition", "offset"], num_partitions=5).collect()
    by_bucket = {}
    for r in numbered:
        by_bucket.setdefault(r["bucket"], []).append(r)
    for rows in by_bucket.values():
        rows.sort(key=lambda r: r["seq"])
        assert [r["seq"] for r in rows] == list(range(len(rows)))
        keys = [(r["timestamp"], r["partition"], r["offset"]) for r in rows]
        assert keys == sorted(keys)


def test_first_n_small_and_large_paths_agree(spark, small_tables):
    recs = read_records(spark, f"{small_tables}/sensor_records.parquet")
    small = first_n(recs, 50, with_rank=True).select("rank", "partition", "offset").collect()
    ranked_all = first_n(recs, 0, with_rank=True).where("rank <= 50").select("rank", "partition", "offset").collect()
    key = lambda r: r["rank"]
    assert [tuple(r) for r in sorted(small, key=key)] == [tuple(r) for r in sorted(ranked_all, key=key)]


def test_slices_follow_the_size_of_the_data(spark, small_tables):
    table = spark.read.parquet(f"{small_tables}/sensor_records.parquet")
    cores = spark.sparkContext.defaultParallelism
    assert slice_count(table) == cores
    assert slice_count(table, 1000) > 4 * slice_count(table, 10_000) > 4 * cores
    assert slice_count(spark.createDataFrame(table.limit(5).rdd, table.schema)) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_bounded_read_skips_files_that_begin_too_late(spark, odd_tables, tmp_path):
    recs = read_records(spark, f"{odd_tables}/sensor_records.parquet")
    stored = str(tmp_path / "a topic")
    recs.repartitionByRange(8, "timestamp").write.parquet(stored)
    order = ["timestamp", "partition", "offset"]
    total = recs.count()
    for n in (1, 500, total - 1, total, total + 1):
        want = recs.orderBy(*order).limit(n).select(*order)
        got = read_first_records(spark, stored, n).select(*order)
        assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and got.count() == min(n, total)
    early = early_records(spark, stored, 500)
    read = early.select(F.input_file_name()).distinct().count()
    assert early.rdd.getNumPartitions() <= 2 and read <= 2 and len(early.inputFiles()) == 8
    scan = early._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in scan and "LessThanOrEqual(timestamp" in scan
