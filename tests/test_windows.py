"""The bucketed row frame equals a plain window, and splits a hot series."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from fxrates.functions.windows import rolling_rows_mean
from tests.oracle import assert_same_rows


def _skewed_rows():
    """Made-up quotes: one hot target with many bases per day, a few cold ones, repeats and gaps."""
    rng = random.Random(11)
    rows = []
    start = dt.date(2024, 1, 1)
    for day in range(120):
        d = start + dt.timedelta(days=day)
        for base in range(rng.randint(1, 40)):
            rows.append((d, f"B{base:02d}", "HOT", round(rng.uniform(0.5, 2.0), 4)))
        if day % 3 == 0:
            rows.append((d, "B00", "COLD", 1.0 + day / 100))
    rows += rows[:25]
    rows.append((start, "B99", "ONE", 3.0))
    return rows


def test_bucketed_frame_matches_plain_window_on_hot_series(spark):
    df = spark.createDataFrame(_skewed_rows(), "date date, base_currency string, target_currency string, rate double")
    order = ["date", "base_currency", "rate"]
    got = rolling_rows_mean(df, ["target_currency"], order, "rate", 7, "avg7", bucket_rows=64)
    plain = Window.partitionBy("target_currency").orderBy(*order).rowsBetween(-6, 0)
    expected = df.withColumn("avg7", F.avg("rate").over(plain))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], context="skew")

    hot = rolling_rows_mean(
        df, ["target_currency"], order, "rate", 7, "avg7", bucket_rows=64, bucket_col="bucket"
    ).where(F.col("target_currency") == "HOT")
    sizes = [r["n"] for r in hot.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) == -(-hot.count() // 64) and max(sizes) == 64


def test_one_date_is_split_between_tasks(spark):
    day = dt.date(2024, 1, 1)
    rows = [(day, f"B{i:04d}", "HOT", float(i % 17)) for i in range(500)] + [(day, "B0000", None, 1.0)]
    df = spark.createDataFrame(rows, "date date, base_currency string, target_currency string, rate double")
    order = ["date", "base_currency", "rate"]
    got = rolling_rows_mean(df, ["target_currency"], order, "rate", 7, "avg7", bucket_rows=50, bucket_col="bucket")
    assert got.where("target_currency = 'HOT'").select("bucket").distinct().count() == 10
    plain = Window.partitionBy("target_currency").orderBy(*order).rowsBetween(-6, 0)
    expected = df.withColumn("avg7", F.avg("rate").over(plain))
    assert_same_rows([tuple(r) for r in got.drop("bucket").collect()], [tuple(r) for r in expected.collect()], context="day")
