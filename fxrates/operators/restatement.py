"""What the load log says about changed, faulty and withdrawn loads.

All functions take the log: ``runs``, one row per load, and ``rows``, what each
load offered.  Stored rows are those that :func:`fxrates.operators.history.judged_rows`
marks; (``load_id``, ``row_no``) names a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxrates.functions.windows import rolling_rows_mean
from fxrates.operators.history import judged_rows
from fxrates.schemas import RATE_COLUMNS
from fxrates.session import write_once

ROW = ["load_id", "row_no"]
SERIES_DAY = ["date", "base_currency", "target_currency"]
#: A rate further than this from its series' median, up or down, is in another unit.
UNIT_FACTOR = 100

#: Rows that the loads of ``runs`` store, with their load's time; ``{runs}`` is a condition on the loads that ran.
_STORED_SQL = """
  SELECT * FROM (
    SELECT r.*, l.loaded_at, l.kind,
           row_number() OVER (PARTITION BY date, target_currency ORDER BY loaded_at, load_id, row_no) AS nth
    FROM load_rows r JOIN load_runs l USING (load_id)
    WHERE date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL AND rate IS NOT NULL AND {runs}
  ) WHERE nth = 1 OR kind NOT IN ('backfill', 'stream')
"""

QUALITY_HISTORY_SQL = f"""
WITH stored AS ({_STORED_SQL.format(runs="true")}),
held AS (
  SELECT l.load_id AS as_of, s.* FROM load_runs l JOIN stored s
  ON s.loaded_at < l.loaded_at OR (s.loaded_at = l.loaded_at AND s.load_id <= l.load_id)
), repeated AS (
  SELECT as_of, count(*) AS n FROM (
    SELECT as_of FROM held GROUP BY as_of, date, base_currency, target_currency HAVING count(*) > 1
  ) GROUP BY as_of
), negative AS (
  SELECT as_of, count(*) AS n FROM held WHERE rate <= 0 GROUP BY as_of
), mixed AS (
  SELECT as_of, count(*) AS n FROM (
    SELECT as_of FROM held GROUP BY as_of, target_currency HAVING count(DISTINCT base_currency) > 1
  ) GROUP BY as_of
)
SELECT l.load_id, l.loaded_at, coalesce(r.n, 0) AS duplicate_key, coalesce(n.n, 0) AS non_positive_rate,
       coalesce(m.n, 0) AS mixed_base
FROM load_runs l LEFT JOIN repeated r ON r.as_of = load_id LEFT JOIN negative n ON n.as_of = load_id LEFT JOIN mixed m ON m.as_of = load_id
"""

RESTATED_AVERAGES_SQL = f"""
WITH stored AS ({_STORED_SQL.format(runs="true")}),
now AS (
  SELECT *, avg(rate) OVER w AS avg_now FROM stored
  WINDOW w AS (PARTITION BY target_currency ORDER BY date, base_currency, rate, load_id, row_no ROWS 6 PRECEDING)
), earlier AS (
  SELECT load_id, row_no, avg(rate) OVER w AS avg_then FROM stored WHERE loaded_at <= TIMESTAMPTZ '2025-12-31 00:00:00+00'
  WINDOW w AS (PARTITION BY target_currency ORDER BY date, base_currency, rate, load_id, row_no ROWS 6 PRECEDING)
)
SELECT load_id, row_no, date, base_currency, target_currency, rate, avg_then, avg_now
FROM now JOIN earlier USING (load_id, row_no) WHERE abs(avg_now - avg_then) > 1e-9 * abs(avg_then)
"""

WITHDRAWN_UPLOADS_SQL = f"""
WITH before AS ({_STORED_SQL.format(runs="true")}), after AS ({_STORED_SQL.format(runs="kind <> 'upload'")})
SELECT load_id, row_no, 'removed' AS change, date, base_currency, target_currency, rate FROM before ANTI JOIN after USING (load_id, row_no)
UNION ALL
SELECT load_id, row_no, 'restored', date, base_currency, target_currency, rate FROM after ANTI JOIN before USING (load_id, row_no)
"""

CORRECTED_RATES_SQL = """
WITH complete AS (
  SELECT r.*, l.loaded_at FROM load_rows r JOIN load_runs l USING (load_id)
  WHERE date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL AND rate > 0 AND isfinite(rate)
), usual AS (
  SELECT *, median(rate) OVER (PARTITION BY base_currency, target_currency) AS middle FROM complete
)
SELECT date, base_currency, target_currency, arg_max(rate, (loaded_at, load_id, row_no)) AS rate,
       arg_max(load_id, (loaded_at, load_id, row_no)) AS load_id, count(*) AS n_rows, count(DISTINCT rate) AS n_rates
FROM usual WHERE rate <= 100 * middle AND rate >= middle / 100 GROUP BY ALL
"""


def quality_history(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """The violations that the data test would have counted after every load, in order of loading.

    A violation appears with one row: a repeated key with its second row, a
    target of mixed bases with the first row of its second base.  Counts are
    running totals of these, summed by day first and then within each day.
    """
    stored = write_once(judged_rows(runs, rows).where("stored"), "stored-rows")
    place = ["loaded_at", "load_id", "row_no"]

    def second(found: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy(*key).orderBy(*place))
        return found.withColumn("_nth", nth).where("_nth = 2").select("load_id", F.lit(name).alias("check"))

    bases = stored.groupBy("target_currency", "base_currency").agg(F.min(F.struct(*place)).alias("_p"))
    events = (
        second(stored, SERIES_DAY, "duplicate_key")
        .unionByName(stored.where("rate <= 0").select("load_id", F.lit("non_positive_rate").alias("check")))
        .unionByName(second(bases.select("target_currency", "_p.*"), ["target_currency"], "mixed_base"))
    )
    checks = ["duplicate_key", "non_positive_rate", "mixed_base"]
    fresh = events.groupBy("load_id").agg(*[F.count_if(F.col("check") == c).alias(c) for c in checks])
    each = runs.select("load_id", "loaded_at").join(fresh, "load_id", "left").fillna(0, checks)
    each = write_once(each.withColumn("_day", F.to_date("loaded_at")), "load-violations")
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = each.groupBy("_day").agg(*[F.sum(c).alias(c) for c in checks])
    days = days.select("_day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in checks])
    within = Window.partitionBy("_day").orderBy("loaded_at", "load_id").rowsBetween(Window.unboundedPreceding, 0)
    totals = [(F.sum(c).over(within) + F.col(f"_{c}")).alias(c) for c in checks]
    return each.join(days, "_day").select("load_id", "loaded_at", *totals)


def restated_averages(
    runs: DataFrame,
    rows: DataFrame,
    as_of: dt.datetime = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc),
    window_rows: int = 7,
) -> DataFrame:
    """Stored rows whose moving average in the daily mart was another one at ``as_of`` than it is now."""
    stored = judged_rows(runs, rows).where("stored").select(*ROW, *RATE_COLUMNS, "loaded_at")
    stored = write_once(stored, "stored-rows")

    def averages(found: DataFrame, name: str) -> DataFrame:
        order = ["date", "base_currency", "rate", *ROW]
        return rolling_rows_mean(found, ["target_currency"], order, "rate", window_rows, name)

    then = stored.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(round(as_of.timestamp() * 1e6))))
    both = averages(stored, "avg_now").join(averages(then, "avg_then").select(*ROW, "avg_then"), ROW)
    changed = F.abs(F.col("avg_now") - F.col("avg_then")) > 1e-9 * F.abs("avg_then")
    return both.where(changed).select(*ROW, *RATE_COLUMNS, "avg_then", "avg_now")


def withdrawal_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that only one of two states of the fact table holds: ``removed`` from the first or ``restored`` in the second."""
    columns = [*ROW, "change", *RATE_COLUMNS]
    gone = before.join(after.select(*ROW), ROW, "left_anti").withColumn("change", F.lit("removed"))
    back = after.join(before.select(*ROW), ROW, "left_anti").withColumn("change", F.lit("restored"))
    return gone.select(*columns).unionByName(back.select(*columns))


def _fault(middle: Column) -> Column:
    far = (F.col("rate") > UNIT_FACTOR * middle) | (F.col("rate") < middle / UNIT_FACTOR)
    return F.when(far, "unit_error")


def with_fault(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Offered rows with ``loaded_at`` and the ``reason`` why their rate cannot be right, or null."""
    offered = rows.join(runs.select("load_id", "loaded_at"), "load_id")
    missing = F.lit(False)
    for c in RATE_COLUMNS:
        missing = missing | F.col(c).isNull()
    good = (F.col("rate") > 0) & (F.col("rate") < float("inf")) & ~F.isnan("rate")
    offered = write_once(offered.withColumn("reason", F.when(missing, "missing_value").when(~good, "bad_rate")), "offered-rows")
    series = ["base_currency", "target_currency"]
    middle = offered.where("reason is null").groupBy(*series).agg(F.median("rate").alias("_middle"))
    return offered.join(middle, series, "left").withColumn("reason", F.coalesce("reason", _fault(F.col("_middle")))).drop("_middle")


def corrected_rates(judged: DataFrame) -> DataFrame:
    """The latest good rate of every series and day, its load, and how many good rows and different rates there were."""
    last = F.max(F.struct("loaded_at", "load_id", "row_no", "rate")).alias("_l")
    found = judged.where("reason is null").groupBy(*SERIES_DAY)
    counted = found.agg(last, F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rate").alias("n_rates"))
    return counted.select(*SERIES_DAY, "_l.rate", "_l.load_id", "n_rows", "n_rates")
