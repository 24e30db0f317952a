"""Time-series analytics over (base, target) series.

Most analytics work on *daily rates*: non-positive quotes are dropped and each
series keeps its lowest rate per date.  That reduction is a partial
aggregation, and it bounds every series to one row per calendar day, so the
per-series windows below hold at most a few thousand rows each however large
the fact table grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions.dates import is_weekday, next_weekday
from fxrates.functions.partitions import spread

SERIES = ["base_currency", "target_currency"]

RETURN_COLUMNS = [*SERIES, "date", "rate", "prev_date", "prev_rate", "ret"]


def _series_window() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per series and date with a positive rate: the lowest positive rate."""
    return (
        rates.where(F.col("rate") > 0)
        .groupBy(*SERIES, "date")
        .agg(F.min("rate").alias("rate"))
    )


def daily_returns(rates: DataFrame) -> DataFrame:
    """Day-over-day return of each series from its previous quoted date."""
    w = _series_window()
    return (
        daily_rates(rates)
        .withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_rate", F.lag("rate").over(w))
        .where(F.col("prev_date").isNotNull())
        .withColumn("ret", F.col("rate") / F.col("prev_rate") - 1)
        .select(*RETURN_COLUMNS)
    )


def rate_spikes(rates: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Returns whose absolute value exceeds ``threshold``, for review."""
    return daily_returns(rates).where(F.abs("ret") > threshold)


def rolling_volatility(rates: DataFrame, n: int = 30) -> DataFrame:
    """Sample deviation of each series' latest ``n`` returns up to each date."""
    w = _series_window().rowsBetween(-(n - 1), 0)
    n_used = F.count("ret").over(w)
    return daily_returns(rates).select(
        *SERIES,
        "date",
        n_used.cast("int").alias("n_used"),
        F.when(n_used >= 2, F.stddev_samp("ret").over(w)).alias("volatility"),
    )


def year_over_year_change(rates: DataFrame) -> DataFrame:
    """Each daily rate against the series' rate one year earlier (as of the
    nearest earlier quote; 29 February looks back from 28 February).

    The as-of lookup is a window over the series: quotes and look-up probes are
    merged in date order and each probe takes the last quote before it.
    """
    daily = daily_rates(rates)
    quotes = daily.select(
        *SERIES,
        F.col("date").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("date").alias("_qdate"),
        F.col("rate").alias("_qrate"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("rate"),
    )
    probes = daily.select(
        *SERIES,
        F.add_months("date", -12).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("date").alias("_qdate"),
        F.lit(None).cast("double").alias("_qrate"),
        "date",
        "rate",
    )
    w = Window.partitionBy(*SERIES).orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        quotes.unionByName(probes)
        .withColumn("ref_date", F.last("_qdate", ignorenulls=True).over(w))
        .withColumn("ref_rate", F.last("_qrate", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select(
            *SERIES,
            "date",
            "rate",
            "ref_date",
            "ref_rate",
            (F.col("rate") / F.col("ref_rate") - 1).alias("change"),
        )
    )


def current_rates(rates: DataFrame) -> DataFrame:
    """Latest date of every series with a positive rate, and its lowest rate then."""
    latest = F.max(F.struct(F.col("date"), (-F.col("rate")).alias("neg")))
    return (
        rates.where(F.col("rate") > 0)
        .groupBy(*SERIES)
        .agg(latest.alias("_l"))
        .select(*SERIES, F.col("_l.date").alias("last_date"), (-F.col("_l.neg")).alias("rate"))
    )


def rate_history_percentile(rates: DataFrame) -> DataFrame:
    """Where each series' latest daily rate sits among all its daily rates."""
    daily = daily_rates(rates)
    w = Window.partitionBy(*SERIES)
    latest = F.max(F.struct("date", "rate")).over(w)
    return (
        daily.withColumn("_last", latest)
        .groupBy(*SERIES)
        .agg(
            F.first("_last.date").alias("last_date"),
            F.first("_last.rate").alias("rate"),
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("rate") <= F.col("_last.rate")).alias("_le"),
        )
        .select(*SERIES, "last_date", "rate", "n_days", (F.col("_le") / F.col("n_days")).alias("percentile"))
    )


def fill_forward_calendar(rates: DataFrame) -> DataFrame:
    """Gap-free daily calendar per series carrying the last daily rate forward."""
    daily = daily_rates(rates)
    grid = (
        daily.groupBy(*SERIES)
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .select(*SERIES, F.explode(F.sequence("_first", "_last")).alias("day"))
        .select(*SERIES, "day", F.lit(1).alias("_kind"), F.lit(None).cast("double").alias("rate"))
    )
    quotes = daily.select(*SERIES, F.col("date").alias("day"), F.lit(0).alias("_kind"), "rate")
    w = Window.partitionBy(*SERIES).orderBy("day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    source = F.when(F.col("_kind") == 0, F.col("day"))
    return (
        quotes.unionByName(grid)
        .withColumn("source_date", F.last(source, ignorenulls=True).over(w))
        .withColumn("_rate", F.last("rate", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
        .select(
            *SERIES,
            "day",
            F.col("_rate").alias("rate"),
            "source_date",
            (F.col("source_date") != F.col("day")).alias("filled"),
        )
    )


def stale_series(rates: DataFrame, as_of: dt.date = dt.date(2025, 12, 31), max_age: int = 5) -> DataFrame:
    """Series whose latest date is older than ``as_of - max_age`` days."""
    as_of_col = F.lit(as_of)
    return (
        rates.groupBy(*SERIES)
        .agg(F.max("date").alias("last_date"))
        .where(F.col("last_date") < F.date_sub(as_of_col, max_age))
        .select(*SERIES, "last_date", F.datediff(as_of_col, "last_date").cast("int").alias("age_days"))
    )


def currency_divergence(rates: DataFrame) -> DataFrame:
    """Volatility of each series' returns (sample deviation, 6 places), ranked.

    Rank 1 is the most volatile; equal values share a rank.  Only the distinct
    rounded values are ranked together; each series then looks its value up.
    """
    per_series = daily_returns(rates).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.stddev_samp("ret").alias("_sd"),
    )
    vol = F.when(F.col("n_returns") >= 2, F.round("_sd", 6))
    ranked = per_series.withColumn("volatility", vol)
    values = ranked.where("volatility is not null").groupBy("volatility").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc("volatility")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select("volatility", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).alias("_rank"))
    return ranked.join(ranks, "volatility", "left").select(
        *SERIES, "n_returns", "volatility", F.col("_rank").cast("int").alias("volatility_rank")
    )


def rate_forecast_ar1(rates: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Next-day forecast per series from an AR(1) fit of its daily returns.

    The least-squares fit of each return on the previous one uses the
    aggregate functions ``regr_intercept``/``regr_slope``; only series with at
    least ``min_pairs`` training pairs are reported.
    """
    w = _series_window()
    pairs = daily_returns(rates).withColumn("_prev_ret", F.lag("ret").over(w))
    latest = F.max(F.struct("date", "rate", "ret"))
    fit = pairs.groupBy(*SERIES).agg(
        F.regr_intercept("ret", "_prev_ret").alias("a"),
        F.regr_slope("ret", "_prev_ret").alias("b"),
        F.regr_count("ret", "_prev_ret").alias("n_train"),
        latest.alias("_l"),
    )
    forecast_ret = F.col("a") + F.col("b") * F.col("_l.ret")
    return fit.where(F.col("n_train") >= min_pairs).select(
        *SERIES,
        F.col("_l.date").alias("last_date"),
        next_weekday(F.col("_l.date")).alias("next_date"),
        "a",
        "b",
        (F.col("_l.rate") * (1 + forecast_ret)).alias("forecast_rate"),
        F.col("n_train").cast("long").alias("n_train"),
    )


def forecast_backtest(rates: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Error of :func:`rate_forecast_ar1` over each series' history, next to that of forecasting no change.

    Each return is forecast from a fit of the pairs before it alone, once there
    are ``min_pairs`` of them.  Growing windows update the fit row by row.
    """
    w = _series_window()
    past = w.rowsBetween(Window.unboundedPreceding, -1)
    pairs = daily_returns(rates).select(*SERIES, "date", "ret", F.lag("ret").over(w).alias("_prev"))
    known = F.when(F.col("_prev").isNotNull(), F.col("ret"))
    fits = pairs.select(
        *SERIES,
        "ret",
        "_prev",
        F.regr_count("ret", "_prev").over(past).alias("_n"),
        F.avg(known).over(past).alias("_mean"),
        F.regr_slope("ret", "_prev").over(past).alias("_b"),
        F.regr_intercept("ret", "_prev").over(past).alias("_a"),
        (F.min("_prev").over(past) == F.max("_prev").over(past)).alias("_flat"),
    ).where(F.col("_n") >= min_pairs)
    forecast = F.when(F.col("_flat"), F.col("_mean")).otherwise(F.col("_a") + F.col("_b") * F.col("_prev"))
    return fits.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.avg(F.abs(forecast - F.col("ret"))).alias("model_mae"),
        F.avg(F.abs("ret")).alias("naive_mae"),
    )


def currency_return_correlation(rates: DataFrame) -> DataFrame:
    """Pearson correlation of daily returns for each pair of targets of a base.

    Returns are paired on (base, date), so each join group holds one base's
    quotes of one day; the pair statistics are then summed per pair with
    partial aggregation.
    """
    ret = daily_returns(rates).select("base_currency", "date", "target_currency", "ret")
    x = ret.select("base_currency", "date", F.col("target_currency").alias("currency_x"), F.col("ret").alias("x"))
    y = ret.select("base_currency", "date", F.col("target_currency").alias("currency_y"), F.col("ret").alias("y"))
    pairs = x.join(y, ["base_currency", "date"]).where(F.col("currency_x") < F.col("currency_y"))
    agg = pairs.groupBy("base_currency", "currency_x", "currency_y").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.corr("x", "y").alias("_r"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    defined = (F.col("n_common") >= 3) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select(
        "base_currency",
        "currency_x",
        "currency_y",
        "n_common",
        F.when(defined, F.col("_r")).alias("correlation"),
    )


def missing_weekdays(rates: DataFrame) -> DataFrame:
    """Weekdays strictly inside each series' history with no row of the series.

    ``base_has_rows`` tells whether the base quoted another target that day,
    which separates a whole missed load from a single absent currency.
    """
    days = spread(rates.select(*SERIES, "date"), *SERIES).distinct()
    gaps = days.withColumn("_next", F.lead("date").over(_series_window())).where(F.datediff("_next", "date") > 1)
    inside = F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1)))
    holes = gaps.select(*SERIES, inside.alias("date")).where(is_weekday("date"))
    base_days = rates.select("base_currency", "date").distinct().withColumn("base_has_rows", F.lit(True))
    return holes.join(base_days, ["base_currency", "date"], "left").select(
        *SERIES, "date", F.coalesce("base_has_rows", F.lit(False)).alias("base_has_rows")
    )


# -- expected-result SQL (DuckDB dialect, over a view named exchange_rates) ---

DAILY_RETURNS_SQL = """
WITH d AS (
  SELECT base_currency, target_currency, date, min(rate) AS rate
  FROM exchange_rates WHERE rate > 0 GROUP BY base_currency, target_currency, date),
r AS (
  SELECT *, lag(date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate
  FROM d WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY date))
SELECT base_currency, target_currency, date, rate, prev_date, prev_rate, rate / prev_rate - 1 AS ret
FROM r WHERE prev_date IS NOT NULL
"""

_DAILY_SQL = """
SELECT base_currency, target_currency, date, min(rate) AS rate
FROM exchange_rates WHERE rate > 0 GROUP BY base_currency, target_currency, date
"""

RATE_SPIKES_SQL = f"SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE abs(ret) > 0.25"

ROLLING_VOLATILITY_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL})
SELECT base_currency, target_currency, date,
       CAST(count(ret) OVER w AS INTEGER) AS n_used,
       CASE WHEN count(ret) OVER w >= 2 THEN stddev_samp(ret) OVER w END AS volatility
FROM r WINDOW w AS (PARTITION BY base_currency, target_currency ORDER BY date
                    ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH d AS ({_DAILY_SQL}),
q AS (SELECT *, CAST(date - INTERVAL 1 YEAR AS DATE) AS ref_day FROM d)
SELECT q.base_currency, q.target_currency, q.date, q.rate, p.date AS ref_date, p.rate AS ref_rate,
       q.rate / p.rate - 1 AS change
FROM q ASOF LEFT JOIN d p
  ON q.base_currency = p.base_currency AND q.target_currency = p.target_currency AND q.ref_day >= p.date
"""

CURRENT_RATES_SQL = """
WITH p AS (SELECT * FROM exchange_rates WHERE rate > 0),
l AS (SELECT base_currency, target_currency, max(date) AS last_date FROM p GROUP BY ALL)
SELECT l.base_currency, l.target_currency, l.last_date, min(p.rate) AS rate
FROM l JOIN p ON p.base_currency = l.base_currency AND p.target_currency = l.target_currency
             AND p.date = l.last_date
GROUP BY l.base_currency, l.target_currency, l.last_date
"""

RATE_HISTORY_PERCENTILE_SQL = f"""
WITH d AS ({_DAILY_SQL}),
l AS (SELECT base_currency, target_currency, max(date) AS last_date FROM d GROUP BY ALL),
lr AS (SELECT l.base_currency, l.target_currency, l.last_date, d.rate
       FROM l JOIN d ON d.base_currency = l.base_currency AND d.target_currency = l.target_currency
                    AND d.date = l.last_date)
SELECT lr.base_currency, lr.target_currency, lr.last_date, lr.rate, count(*) AS n_days,
       count(*) FILTER (WHERE d.rate <= lr.rate) / count(*) AS percentile
FROM lr JOIN d ON d.base_currency = lr.base_currency AND d.target_currency = lr.target_currency
GROUP BY lr.base_currency, lr.target_currency, lr.last_date, lr.rate
"""

FILL_FORWARD_CALENDAR_SQL = f"""
WITH d AS ({_DAILY_SQL}),
s AS (SELECT base_currency, target_currency, min(date) AS f, max(date) AS l FROM d GROUP BY ALL),
g AS (SELECT base_currency, target_currency,
             CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM s)
SELECT g.base_currency, g.target_currency, g.day, d.rate, d.date AS source_date, d.date <> g.day AS filled
FROM g ASOF JOIN d ON g.base_currency = d.base_currency AND g.target_currency = d.target_currency
                  AND g.day >= d.date
"""

STALE_SERIES_SQL = """
SELECT base_currency, target_currency, max(date) AS last_date,
       CAST(DATE '2025-12-31' - max(date) AS INTEGER) AS age_days
FROM exchange_rates GROUP BY base_currency, target_currency
HAVING max(date) < DATE '2025-12-31' - 5
"""

CURRENCY_DIVERGENCE_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
s AS (SELECT base_currency, target_currency, count(*) AS n_returns,
             CASE WHEN count(*) >= 2 THEN round(stddev_samp(ret), 6) END AS volatility
      FROM r GROUP BY base_currency, target_currency)
SELECT *, CAST(CASE WHEN volatility IS NOT NULL THEN rank() OVER (ORDER BY volatility DESC NULLS LAST) END
               AS INTEGER) AS volatility_rank
FROM s
"""

RATE_FORECAST_AR1_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
p AS (SELECT *, lag(ret) OVER (PARTITION BY base_currency, target_currency ORDER BY date) AS prev_ret FROM r),
f AS (SELECT base_currency, target_currency, regr_intercept(ret, prev_ret) AS a, regr_slope(ret, prev_ret) AS b,
             regr_count(ret, prev_ret) AS n_train, max(date) AS last_date,
             arg_max(ret, date) AS last_ret, arg_max(rate, date) AS last_rate
      FROM p GROUP BY base_currency, target_currency)
SELECT base_currency, target_currency, last_date,
       CASE isodow(last_date) WHEN 5 THEN last_date + 3 WHEN 6 THEN last_date + 2 ELSE last_date + 1 END AS next_date,
       a, b, last_rate * (1 + a + b * last_ret) AS forecast_rate, CAST(n_train AS BIGINT) AS n_train
FROM f WHERE n_train >= 30
"""

CURRENCY_RETURN_CORRELATION_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL})
SELECT x.base_currency, x.target_currency AS currency_x, y.target_currency AS currency_y, count(*) AS n_common,
       CASE WHEN count(*) >= 3 AND var_pop(x.ret) > 0 AND var_pop(y.ret) > 0 THEN corr(x.ret, y.ret) END
         AS correlation
FROM r x JOIN r y ON x.base_currency = y.base_currency AND x.date = y.date
                 AND x.target_currency < y.target_currency
GROUP BY x.base_currency, x.target_currency, y.target_currency
"""

MISSING_WEEKDAYS_SQL = """
WITH sd AS (SELECT DISTINCT base_currency, target_currency, date FROM exchange_rates),
s AS (SELECT base_currency, target_currency, min(date) AS f, max(date) AS l FROM sd GROUP BY ALL),
g AS (SELECT base_currency, target_currency,
             CAST(unnest(generate_series(CAST(f + 1 AS TIMESTAMP), CAST(l - 1 AS TIMESTAMP), INTERVAL 1 DAY))
                  AS DATE) AS date
      FROM s WHERE l - f > 1),
h AS (SELECT g.* FROM g WHERE isodow(g.date) <= 5 AND NOT EXISTS (
        SELECT 1 FROM sd WHERE sd.base_currency = g.base_currency AND sd.target_currency = g.target_currency
                           AND sd.date = g.date))
SELECT h.base_currency, h.target_currency, h.date,
       EXISTS (SELECT 1 FROM exchange_rates e WHERE e.base_currency = h.base_currency AND e.date = h.date)
         AS base_has_rows
FROM h
"""
