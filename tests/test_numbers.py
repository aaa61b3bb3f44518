import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from sensorwatch.functions.numbers import exact_sum, round_binary_half_even, with_means
from sensorwatch.functions.timestamps import parse_iso_instant


def test_rounding_matches_exact_binary_rounding(spark):
    rng = random.Random(7)
    values = [2.675, 22.925, 25.125, 0.375, -2.675, 1e16, float("nan"), float("inf"), 0.005, 1.005, -0.001]
    values += [round(rng.uniform(-50, 120), rng.choice([1, 2, 3, 4])) + rng.choice([0, 0.005, 0.0005]) for _ in range(3000)]
    values += [rng.uniform(-1000, 1000) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_binary_half_even(F.col("x")).alias("r")).collect()
    for row in got:
        expected = round(row["x"], 2)
        r = row["r"]
        assert (r != r and expected != expected) or r == expected, row["x"]


def test_reference_rounding_examples(spark):
    df = spark.createDataFrame([(2.675,), (22.925,), (25.125,), (0.375,)], "x double")
    got = [r[0] for r in df.select(round_binary_half_even(F.col("x"))).collect()]
    assert got == [2.67, 22.93, 25.12, 0.38]


def test_iso_forms(spark):
    cases = {
        "2026-03-02T06:00:00Z": "2026-03-02 06:00:00",
        "2026-03-02T03:00:05.000-03:00": "2026-03-02 06:00:05",
        "20260302T060000Z": "2026-03-02 06:00:00",
        "2026-03-02 06:00:00+0000": "2026-03-02 06:00:00",
        "2026-03-02T06:00Z": "2026-03-02 06:00:00",
        "2026-03-02T06:00:00,5Z": "2026-03-02 06:00:00.5",
        "2026-03-02T06:00:00.1234567Z": "2026-03-02 06:00:00.123456",
        "2026-03-02T06:00:00": None,
        "2026-W10-1T06:00:00Z": None,
        "2026-03-02T06:00:00+18:00": None,
        "2026-02-30T06:00:00Z": None,
        "2026-03-02T24:00:00Z": None,
        "yesterday": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    rows = df.select("t", F.date_format(parse_iso_instant(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("u")).collect()
    for r in rows:
        expected = cases[r["t"]]
        if expected is None:
            assert r["u"] is None, r["t"]
        else:
            whole, _, fraction = expected.partition(".")
            assert r["u"] == f"{whole}.{fraction.ljust(6, '0')}", r["t"]


def test_means_are_the_nearest_double(spark):
    pick = random.Random(4)
    size = lambda: pick.choice([1, 2, 3, 7, 40])
    groups = [[pick.choice([round(pick.uniform(-60, 60), 1), pick.uniform(-1, 1) * 10 ** pick.randint(-9, 9), -999.0, 0.1, 2.0**-90]) for _ in range(size())]
              for _ in range(600)] + [[0.1] * 10, [1e300], [5e-324], [-0.0], [3e9, 0.5], [float("nan"), 1.0], [float("inf"), 2.0], [float("inf"), float("-inf")]]
    rows = [(g, x) for g, xs in enumerate(groups) for x in xs]
    sums = spark.createDataFrame(rows, "g int, x double").repartition(5).groupBy("g").agg(F.count("x").alias("n"), *exact_sum(F.col("x"), "x"))
    got = {r["g"]: r["mean"] for r in with_means(sums, {"mean": ("x", F.col("n"))}, digits=None).collect()}
    for g, xs in enumerate(groups):
        want = float(sum(map(Fraction, xs)) / len(xs)) if all(map(math.isfinite, xs)) else sum(xs) / len(xs)
        assert got[g] == want or (math.isnan(want) and math.isnan(got[g])), (xs, got[g], want)
