"""Approximate aggregates for dashboards over the full history.

All three use mergeable per-partition summaries, so each task condenses its
rows before the shuffle: HyperLogLog++ sketches for distinct counts,
Greenwald-Khanna summaries for quantiles, and per-code counters for heavy
hitters (the number of codes is small, so exact counters are the cheapest
summary and carry no error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions.dates import month_start
from fxrates.operators.series import SERIES, daily_returns


def approx_distinct_series(rates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct (base, target) series with a row, per month."""
    return rates.groupBy(month_start("date").alias("period")).agg(
        F.approx_count_distinct(F.struct("base_currency", "target_currency"), rsd=rsd).alias("approx_series")
    )


def approx_return_quantiles(rates: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of each series' daily returns.

    With ``accuracy`` A the rank error is at most n / A; each reported value is
    one of the series' returns.
    """
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], accuracy)
    return (
        daily_returns(rates)
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*SERIES, "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


def approx_top_targets(rates: DataFrame, phi: float = 0.05) -> DataFrame:
    """Target codes holding at least ``phi`` of all rows, with their row counts."""
    counts = rates.groupBy("target_currency").agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("est_count") >= F.lit(phi) * F.col("_n"))
        .select("target_currency", "est_count")
    )
