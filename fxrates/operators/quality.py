"""Data-quality reports over the stored fact table.

These are the checks a daily load runs after it writes, plus the reports an
operator uses to find duplicates, corrections, weekend relabels, blended bases
and holes to backfill.  All are aggregations, with map-side pre-aggregation
unless nearly every row is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions.dates import is_weekday, month_start, weekdays_through
from fxrates.functions.partitions import spread

KEY = ["date", "base_currency", "target_currency"]
SERIES = ["base_currency", "target_currency"]


def _check(name: str, value) -> F.Column:
    return F.struct(F.lit(name).alias("check_name"), value.cast("long").alias("violations"))


def data_quality_checks(rates: DataFrame) -> DataFrame:
    """One row per rule of the fact table with its violation count.

    - ``null_required``: rows with a null in any of the four columns;
    - ``duplicate_key``: (date, base, target) keys stored on more than one row;
    - ``non_positive_rate``: rows with rate <= 0;
    - ``mixed_base``: targets quoted under more than one base.
    """
    any_null = F.col("date").isNull() | F.col("base_currency").isNull()
    any_null = any_null | F.col("target_currency").isNull() | F.col("rate").isNull()
    row_checks = rates.agg(
        F.count_if(any_null).alias("null_required"),
        F.count_if(F.col("rate") <= 0).alias("non_positive_rate"),
    ).select(
        F.explode(
            F.array(
                _check("null_required", F.col("null_required")),
                _check("non_positive_rate", F.col("non_positive_rate")),
            )
        ).alias("c")
    )
    dup = (
        rates.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("v"))
        .select(_check("duplicate_key", F.col("v")).alias("c"))
    )
    mixed = (
        rates.select("target_currency", "base_currency")
        .distinct()
        .groupBy("target_currency")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("v"))
        .select(_check("mixed_base", F.col("v")).alias("c"))
    )
    return row_checks.unionByName(dup).unionByName(mixed).select("c.check_name", "c.violations")


def failing_records(rates: DataFrame) -> DataFrame:
    """The records behind the counts of :func:`data_quality_checks`, one row per check and record.

    A record is a (date, base, target) key, nulls counting as equal, and for
    ``mixed_base`` a target.  ``n_rows`` counts its rows that break the check;
    for ``duplicate_key`` and ``mixed_base`` those are all its rows.
    """
    any_null = F.lit(False)
    for c in [*KEY, "rate"]:
        any_null = any_null | F.col(c).isNull()
    by_key = spread(rates, *KEY).groupBy(*KEY).agg(
        F.count_if(any_null).alias("null_required"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("rate") <= 0).alias("non_positive_rate"),
    ).withColumn("duplicate_key", F.when(F.col("_rows") > 1, F.col("_rows")).otherwise(0))
    checks = ["null_required", "duplicate_key", "non_positive_rate"]
    found = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("n_rows")) for c in checks])
    keyed = by_key.select(*KEY, F.explode(found).alias("_f")).select("_f.check_name", *KEY, "_f.n_rows")
    per_base = rates.groupBy("target_currency", "base_currency").agg(F.count(F.lit(1)).alias("_n"))
    mixed = per_base.groupBy("target_currency").agg(F.count(F.lit(1)).alias("_bases"), F.sum("_n").alias("n_rows"))
    mixed = mixed.where("_bases > 1").select(
        F.lit("mixed_base").alias("check_name"),
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("string").alias("base_currency"),
        "target_currency",
        "n_rows",
    )
    return keyed.where("n_rows > 0").unionByName(mixed)


def duplicate_rows_report(rates: DataFrame) -> DataFrame:
    """Rows stored more than once, with their number of copies."""
    return (
        spread(rates, *KEY)
        .groupBy(*KEY, "rate")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_quotes(rates: DataFrame) -> DataFrame:
    """Series-days stored with two or more distinct rates (corrections)."""
    per_rate = rates.groupBy(*KEY, "rate").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_rate.groupBy(*KEY)
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("n_rates"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
        .where(F.col("n_rates") >= 2)
    )


def weekend_relabels(rates: DataFrame) -> DataFrame:
    """Weekend-dated series-days and whether they repeat the Friday before."""
    per_day = rates.groupBy(*KEY).agg(F.min("rate").alias("rate"), F.count(F.lit(1)).alias("n_rows"))
    dow = F.dayofweek("date")
    weekend = per_day.where(dow.isin(1, 7)).withColumn(
        "_friday", F.date_sub("date", F.when(dow == 7, 1).otherwise(2))
    )
    friday = per_day.where(dow == 6).select(
        F.col("date").alias("_friday"), *SERIES, F.col("rate").alias("friday_rate")
    )
    return weekend.join(friday, ["_friday", *SERIES], "left").select(
        *KEY,
        "rate",
        "friday_rate",
        F.coalesce(F.col("rate") == F.col("friday_rate"), F.lit(False)).alias("matches_friday"),
        "n_rows",
    )


def base_mix_report(rates: DataFrame) -> DataFrame:
    """Targets quoted under several bases, which a target-only series blends."""
    per_base = rates.groupBy("target_currency", "base_currency").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_base.groupBy("target_currency")
        .agg(F.count(F.lit(1)).alias("n_bases"), F.sum("_n").alias("n_rows"))
        .where(F.col("n_bases") > 1)
    )


def backfill_gap_ranges(rates: DataFrame) -> DataFrame:
    """Runs of weekdays inside each base's span with no row for any target.

    Runs separated only by weekends merge; each run becomes one date range
    ready to file as a backfill request.  Weekdays are numbered consecutively
    across weekends, so a run is a gaps-and-islands group.
    """
    base_days = rates.select("base_currency", "date").distinct()
    grid = (
        base_days.groupBy("base_currency")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .where(F.datediff("_last", "_first") > 1)
        .select("base_currency", F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("date"))
        .where(is_weekday("date"))
    )
    missing = grid.join(base_days, ["base_currency", "date"], "left_anti")
    w = Window.partitionBy("base_currency").orderBy("date")
    island = weekdays_through("date") - F.row_number().over(w)
    return (
        missing.withColumn("_island", island)
        .groupBy("base_currency", "_island")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).cast("int").alias("n_weekdays"),
        )
        .drop("_island")
    )


def inverse_quote_mismatch(rates: DataFrame, threshold: float = 0.005) -> DataFrame:
    """Same-day quotes in both directions whose product strays from 1.

    For codes a < b quoted both as (a, b) and (b, a) on a date, with daily
    rates (lowest positive rate per series and date), ``deviation`` is
    ``rate * inverse_rate - 1``; rows with ``|deviation| > threshold`` are kept.
    """
    daily = (
        rates.where(F.col("rate") > 0)
        .groupBy("date", *SERIES)
        .agg(F.min("rate").alias("rate"))
    )
    forward = daily.where(F.col("base_currency") < F.col("target_currency"))
    backward = daily.select(
        "date",
        F.col("target_currency").alias("base_currency"),
        F.col("base_currency").alias("target_currency"),
        F.col("rate").alias("inverse_rate"),
    )
    return (
        forward.join(backward, ["date", *SERIES])
        .withColumn("deviation", F.col("rate") * F.col("inverse_rate") - 1)
        .where(F.abs("deviation") > threshold)
        .select("date", *SERIES, "rate", "inverse_rate", "deviation")
    )


def base_coverage_by_month(rates: DataFrame) -> DataFrame:
    """Per base and month of its history, the share of weekdays with any quote.

    The months run from the base's first to its last date; the first and last
    months count only weekdays inside that span.  ``n_weekdays`` is closed-form,
    ``quoted_days`` counts distinct weekdays with a row for the base.
    """
    base_days = rates.select("base_currency", "date").distinct()
    months = (
        base_days.groupBy("base_currency")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .select(
            "base_currency",
            "_first",
            "_last",
            F.explode(F.sequence(month_start("_first"), month_start("_last"), F.expr("INTERVAL 1 MONTH"))).alias("period"),
        )
    )
    lo = F.greatest(F.col("period"), F.col("_first"))
    hi = F.least(F.last_day("period"), F.col("_last"))
    expected = months.select(
        "base_currency",
        "period",
        (weekdays_through(hi) - weekdays_through(F.date_sub(lo, 1))).alias("n_weekdays"),
    )
    quoted = (
        base_days.where(is_weekday("date"))
        .groupBy("base_currency", month_start("date").alias("period"))
        .agg(F.count(F.lit(1)).alias("quoted_days"))
    )
    return expected.join(quoted, ["base_currency", "period"], "left").select(
        "base_currency",
        "period",
        F.col("n_weekdays").cast("long").alias("n_weekdays"),
        F.coalesce("quoted_days", F.lit(0)).cast("long").alias("quoted_days"),
        F.when(F.col("n_weekdays") > 0, F.coalesce("quoted_days", F.lit(0)) / F.col("n_weekdays")).alias("coverage"),
    )


# -- expected-result SQL (DuckDB dialect, over a view named exchange_rates) ---

DATA_QUALITY_CHECKS_SQL = """
SELECT 'null_required' AS check_name,
       count(*) FILTER (WHERE date IS NULL OR base_currency IS NULL OR target_currency IS NULL OR rate IS NULL)
         AS violations
FROM exchange_rates
UNION ALL
SELECT 'duplicate_key', count(*) FROM (
  SELECT 1 FROM exchange_rates GROUP BY date, base_currency, target_currency HAVING count(*) > 1)
UNION ALL
SELECT 'non_positive_rate', count(*) FILTER (WHERE rate <= 0) FROM exchange_rates
UNION ALL
SELECT 'mixed_base', count(*) FROM (
  SELECT target_currency FROM exchange_rates GROUP BY target_currency HAVING count(DISTINCT base_currency) > 1)
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT date, base_currency, target_currency, rate, count(*) AS copies
FROM exchange_rates GROUP BY ALL HAVING count(*) > 1
"""

CONFLICTING_QUOTES_SQL = """
SELECT date, base_currency, target_currency, count(*) AS n_rows, count(DISTINCT rate) AS n_rates,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM exchange_rates GROUP BY date, base_currency, target_currency HAVING count(DISTINCT rate) >= 2
"""

WEEKEND_RELABELS_SQL = """
WITH p AS (
  SELECT date, base_currency, target_currency, min(rate) AS rate, count(*) AS n_rows
  FROM exchange_rates GROUP BY ALL)
SELECT w.date, w.base_currency, w.target_currency, w.rate, f.rate AS friday_rate,
       coalesce(w.rate = f.rate, false) AS matches_friday, w.n_rows
FROM p w LEFT JOIN p f
  ON f.base_currency = w.base_currency AND f.target_currency = w.target_currency
 AND f.date = w.date - CASE WHEN isodow(w.date) = 6 THEN 1 ELSE 2 END
WHERE isodow(w.date) IN (6, 7)
"""

BASE_MIX_REPORT_SQL = """
SELECT target_currency, count(DISTINCT base_currency) AS n_bases, count(*) AS n_rows
FROM exchange_rates GROUP BY target_currency HAVING count(DISTINCT base_currency) > 1
"""

BACKFILL_GAP_RANGES_SQL = """
WITH bd AS (SELECT DISTINCT base_currency, date FROM exchange_rates),
s AS (SELECT base_currency, min(date) AS f, max(date) AS l FROM bd GROUP BY base_currency),
g AS (SELECT base_currency, CAST(unnest(generate_series(CAST(f + 1 AS TIMESTAMP), CAST(l - 1 AS TIMESTAMP),
                                                        INTERVAL 1 DAY)) AS DATE) AS date
      FROM s WHERE l - f > 1),
m AS (SELECT g.* FROM g WHERE isodow(g.date) <= 5
        AND NOT EXISTS (SELECT 1 FROM bd WHERE bd.base_currency = g.base_currency AND bd.date = g.date)),
i AS (SELECT *, CASE WHEN lag(date) OVER w = date - CASE WHEN isodow(date) = 1 THEN 3 ELSE 1 END
                     THEN 0 ELSE 1 END AS brk
      FROM m WINDOW w AS (PARTITION BY base_currency ORDER BY date)),
j AS (SELECT *, sum(brk) OVER (PARTITION BY base_currency ORDER BY date) AS island FROM i)
SELECT base_currency, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_weekdays
FROM j GROUP BY base_currency, island
"""

INVERSE_QUOTE_MISMATCH_SQL = """
WITH d AS (
  SELECT date, base_currency, target_currency, min(rate) AS rate
  FROM exchange_rates WHERE rate > 0 GROUP BY date, base_currency, target_currency)
SELECT f.date, f.base_currency, f.target_currency, f.rate, b.rate AS inverse_rate, f.rate * b.rate - 1 AS deviation
FROM d f JOIN d b ON b.date = f.date AND b.base_currency = f.target_currency AND b.target_currency = f.base_currency
WHERE f.base_currency < f.target_currency AND abs(f.rate * b.rate - 1) > 0.005
"""

BASE_COVERAGE_BY_MONTH_SQL = """
WITH bd AS (SELECT DISTINCT base_currency, date FROM exchange_rates),
s AS (SELECT base_currency, min(date) AS f, max(date) AS l FROM bd GROUP BY base_currency),
days AS (SELECT base_currency, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP),
                                                        INTERVAL 1 DAY)) AS DATE) AS day
         FROM s),
wd AS (SELECT base_currency, CAST(date_trunc('month', day) AS DATE) AS period, day FROM days WHERE isodow(day) <= 5),
expected AS (SELECT base_currency, period, count(*) AS n_weekdays FROM wd GROUP BY ALL),
months AS (SELECT s.base_currency,
                  CAST(unnest(generate_series(CAST(date_trunc('month', f) AS TIMESTAMP),
                                              CAST(date_trunc('month', l) AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)
                    AS period
           FROM s),
quoted AS (SELECT base_currency, CAST(date_trunc('month', date) AS DATE) AS period, count(*) AS quoted_days
           FROM bd WHERE isodow(date) <= 5 GROUP BY ALL)
SELECT m.base_currency, m.period, coalesce(e.n_weekdays, 0) AS n_weekdays, coalesce(q.quoted_days, 0) AS quoted_days,
       CASE WHEN coalesce(e.n_weekdays, 0) > 0 THEN coalesce(q.quoted_days, 0) / e.n_weekdays END AS coverage
FROM months m
LEFT JOIN expected e ON e.base_currency = m.base_currency AND e.period = m.period
LEFT JOIN quoted q ON q.base_currency = m.base_currency AND q.period = m.period
"""
