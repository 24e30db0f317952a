"""Staging layer, the two reporting marts and the dashboard tiles.

Every function takes the fact table (``date, base_currency, target_currency,
rate``) and returns a DataFrame; nothing is collected.  By default a series is
one target currency whatever the base, as in the published daily mart; pass
``series=("base_currency", "target_currency")`` to keep bases apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxrates.functions.dates import period_start, week_monday
from fxrates.functions.windows import DEFAULT_BUCKET_ROWS, rolling_rows_mean
from fxrates.schemas import RATE_COLUMNS

TARGET_SERIES = ("target_currency",)
PAIR_SERIES = ("base_currency", "target_currency")

MOVING_AVG_COLUMNS = [*RATE_COLUMNS, "rate_7day_avg"]
SUMMARY_COLUMNS = ["target_currency", "avg_rate", "min_rate", "max_rate", "total_records"]


def stage_rates(rates: DataFrame) -> DataFrame:
    """Staging projection: the four fact columns, rate as a 64-bit float.

    Nothing is renamed, filtered or deduplicated.
    """
    return rates.select(
        F.col("date").cast("date").alias("date"),
        F.col("base_currency").cast("string").alias("base_currency"),
        F.col("target_currency").cast("string").alias("target_currency"),
        F.col("rate").cast("double").alias("rate"),
    )


def publish_staging_view(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Publish the staging projection of Parquet fact-table locations as a view.

    The view is defined in SQL over the paths, so every query against it lists
    the files again and sees rows appended after it was created.
    """
    parts = [
        "SELECT CAST(date AS DATE) AS date, CAST(base_currency AS STRING) AS base_currency, "
        f"CAST(target_currency AS STRING) AS target_currency, CAST(rate AS DOUBLE) AS rate FROM parquet.`{p}`"
        for p in paths
    ]
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS " + " UNION ALL ".join(parts))
    return spark.table(name)


def rates_moving_avg(
    rates: DataFrame,
    series: Sequence[str] = TARGET_SERIES,
    window_rows: int = 7,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Daily mart: each row plus ``rate_7day_avg``, the mean rate of the row and
    up to ``window_rows - 1`` earlier rows of its series.

    Rows are ordered by date, then the remaining fact columns (base, rate), so
    repeated dates take frame slots and gaps do not shrink the frame.
    """
    series = list(series)
    tie_breakers = [c for c in ("base_currency", "rate") if c not in series]
    staged = stage_rates(rates)
    if set(PAIR_SERIES) <= set(series):
        # A pair has about one row per day, so its whole history fits a plain window.
        frame = Window.partitionBy(*series).orderBy("date", *tie_breakers).rowsBetween(1 - window_rows, 0)
        return staged.withColumn("rate_7day_avg", F.avg("rate").over(frame)).select(*MOVING_AVG_COLUMNS)
    out = rolling_rows_mean(
        staged,
        series=series,
        order=["date", *tie_breakers],
        value="rate",
        rows=window_rows,
        out="rate_7day_avg",
        bucket_rows=bucket_rows,
    )
    return out.select(*MOVING_AVG_COLUMNS)


def sort_by_date_desc(daily_mart: DataFrame) -> DataFrame:
    """The daily mart newest first; ties by target, base and rate."""
    return daily_mart.orderBy(F.desc("date"), "target_currency", "base_currency", "rate")


def rates_by_currency(rates: DataFrame) -> DataFrame:
    """Summary mart: per target currency, mean/min/max rate and row count."""
    return stage_rates(rates).groupBy("target_currency").agg(
        F.avg("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count(F.lit(1)).alias("total_records"),
    )


def sort_by_avg_rate_desc(summary: DataFrame) -> DataFrame:
    """The summary mart highest average first; ties by currency."""
    return summary.orderBy(F.desc("avg_rate"), "target_currency")


def rates_by_series(rates: DataFrame) -> DataFrame:
    """Per (base, target): rate statistics and the covered date range."""
    return stage_rates(rates).groupBy(*PAIR_SERIES).agg(
        F.avg("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.count(F.lit(1)).alias("total_records"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _with_total(counts: DataFrame, count_col: str) -> DataFrame:
    """Attach the grand total of ``count_col`` to a small aggregated frame."""
    return counts.withColumn("_total", F.sum(count_col).over(Window.partitionBy()))


def currency_distribution(rates: DataFrame) -> DataFrame:
    """Dashboard tile: row count and share of all rows per target currency.

    The per-currency counts are pre-aggregated on each partition; only the
    small aggregated table is brought together to compute shares.
    """
    counts = rates.groupBy("target_currency").agg(F.count(F.lit(1)).alias("total_records"))
    return _with_total(counts, "total_records").select(
        "target_currency",
        "total_records",
        (F.col("total_records") / F.col("_total")).alias("share"),
    )


def _first_last(value: str, order: str = "date"):
    """(first, last) value of a group by ``order``: the lowest value on the
    earliest and on the latest ``order``.  Negation is exact for doubles."""
    first = F.min(F.struct(F.col(order), F.col(value)))[value]
    last = -F.max(F.struct(F.col(order), (-F.col(value)).alias("neg")))["neg"]
    return first, last


def rate_evolution(rates: DataFrame, grain: str = "month") -> DataFrame:
    """Dashboard tile: per period and series, mean rate, first and last rate, rows."""
    first, last = _first_last("rate")
    return (
        stage_rates(rates)
        .withColumn("period", period_start("date", grain))
        .groupBy("period", *PAIR_SERIES)
        .agg(
            F.avg("rate").alias("avg_rate"),
            first.alias("first_rate"),
            last.alias("last_rate"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def rate_candles(rates: DataFrame) -> DataFrame:
    """Weekly open/high/low/close per series; weeks start on Monday."""
    first, last = _first_last("rate")
    return (
        stage_rates(rates)
        .withColumn("week_start", week_monday("date"))
        .groupBy("week_start", *PAIR_SERIES)
        .agg(
            first.alias("open"),
            F.max("rate").alias("high"),
            F.min("rate").alias("low"),
            last.alias("close"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select("week_start", *PAIR_SERIES, "open", "high", "low", "close", "n_rows")
    )


# -- expected-result SQL (DuckDB dialect, over a view named exchange_rates) ---
# Each constant states what the function of the same name returns; tests run
# it on the same tables and compare.

RATES_MOVING_AVG_SQL = """
SELECT date, base_currency, target_currency, CAST(rate AS DOUBLE) AS rate,
       avg(CAST(rate AS DOUBLE)) OVER (PARTITION BY target_currency ORDER BY date, base_currency, rate
                                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rate_7day_avg
FROM exchange_rates
"""

SORT_BY_DATE_DESC_SQL = RATES_MOVING_AVG_SQL + "ORDER BY date DESC, target_currency, base_currency, rate\n"

RATES_MOVING_AVG_BY_SERIES_SQL = """
SELECT date, base_currency, target_currency, CAST(rate AS DOUBLE) AS rate,
       avg(CAST(rate AS DOUBLE)) OVER (PARTITION BY base_currency, target_currency ORDER BY date, rate
                                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rate_7day_avg
FROM exchange_rates
"""

RATES_BY_CURRENCY_SQL = """
SELECT target_currency, avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       count(*) AS total_records
FROM exchange_rates GROUP BY target_currency
ORDER BY avg_rate DESC, target_currency
"""

STAGE_RATES_SQL = """
SELECT date, base_currency, target_currency, CAST(rate AS DOUBLE) AS rate FROM exchange_rates
"""

RATES_BY_SERIES_SQL = """
SELECT base_currency, target_currency, avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       count(*) AS total_records, min(date) AS first_date, max(date) AS last_date
FROM exchange_rates GROUP BY base_currency, target_currency
"""

CURRENCY_DISTRIBUTION_SQL = """
SELECT target_currency, count(*) AS total_records,
       count(*) / sum(count(*)) OVER () AS share
FROM exchange_rates GROUP BY target_currency
"""

RATE_EVOLUTION_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS period, date, base_currency, target_currency, rate,
         min(date) OVER w AS d0, max(date) OVER w AS d1
  FROM exchange_rates
  WINDOW w AS (PARTITION BY date_trunc('month', date), base_currency, target_currency))
SELECT period, base_currency, target_currency, avg(rate) AS avg_rate,
       min(rate) FILTER (WHERE date = d0) AS first_rate, min(rate) FILTER (WHERE date = d1) AS last_rate,
       count(*) AS n_rows
FROM g GROUP BY period, base_currency, target_currency
"""

RATE_CANDLES_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, date, base_currency, target_currency, rate,
         min(date) OVER w AS d0, max(date) OVER w AS d1
  FROM exchange_rates
  WINDOW w AS (PARTITION BY date_trunc('week', date), base_currency, target_currency))
SELECT week_start, base_currency, target_currency,
       min(rate) FILTER (WHERE date = d0) AS open, max(rate) AS high, min(rate) AS low,
       min(rate) FILTER (WHERE date = d1) AS close, count(*) AS n_rows
FROM g GROUP BY week_start, base_currency, target_currency
"""
