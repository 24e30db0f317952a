"""Audits of the load log: what each load inserted, and how stored rates were corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of load that insert a key only once; all others insert every accepted row.
ONCE_PER_KEY = ("backfill", "stream")

LOAD_HISTORY_SQL = """
WITH offered AS (
  SELECT r.*, l.loaded_at, l.kind,
         r.date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL AND rate IS NOT NULL AS ok
  FROM load_rows r JOIN load_runs l USING (load_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ok, date, target_currency ORDER BY loaded_at, load_id, row_no) AS nth
  FROM offered
), judged AS (
  SELECT load_id, ok, ok AND (nth = 1 OR kind NOT IN ('backfill', 'stream')) AS stored FROM ranked
)
SELECT l.load_id, l.kind, l.loaded_at, count(j.load_id) AS rows_offered,
       count(*) FILTER (NOT j.ok) AS rows_rejected,
       count(*) FILTER (j.ok AND NOT j.stored) AS rows_deduplicated,
       count(*) FILTER (j.stored) AS rows_inserted
FROM load_runs l LEFT JOIN judged j USING (load_id)
GROUP BY ALL
"""


def judged_rows(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Offered rows with their load's kind and time, ``accepted`` and ``stored``.

    Whatever a load's kind, the first accepted row of a load key is stored, so
    the key's later rows of loads that insert once per key are the duplicates.
    """
    complete = F.lit(True)
    for c in ("date", "base_currency", "target_currency", "rate"):
        complete = complete & F.col(c).isNotNull()
    offered = rows.join(runs.select("load_id", "kind", "loaded_at"), "load_id").withColumn("accepted", complete)
    place = F.struct("loaded_at", "load_id", "row_no")
    key = ["date", "target_currency"]
    first = offered.where("accepted").groupBy(*key).agg(F.min(place).alias("_first"))
    stored = F.col("accepted") & (~F.col("kind").isin(*ONCE_PER_KEY) | (place == F.col("_first")))
    return offered.join(first, key, "left").withColumn("stored", stored).drop("_first")


def load_history(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Per load, the rows it offered and how many were rejected, deduplicated and inserted."""
    judged = judged_rows(runs, rows)
    count = lambda cond: F.count(F.when(cond, 1))
    counts = judged.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_offered"),
        count(~F.col("accepted")).alias("rows_rejected"),
        count(F.col("accepted") & ~F.col("stored")).alias("rows_deduplicated"),
        count(F.col("stored")).alias("rows_inserted"),
    )
    names = ["rows_offered", "rows_rejected", "rows_deduplicated", "rows_inserted"]
    return runs.join(counts, "load_id", "left").select(
        "load_id", "kind", "loaded_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in names]
    )


def rate_corrections_timeline(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """The versions of every series-day that was stored with different rates, the original first.

    A version lasts until a row with another rate is stored.
    """
    day = ["date", "base_currency", "target_currency"]
    in_order = Window.partitionBy(*day).orderBy("loaded_at", "load_id", "row_no")
    before = F.lag("rate").over(in_order)
    begun = judged_rows(runs, rows).where("stored").withColumn("_before", before)
    versions = begun.where(F.col("_before").isNull() | (F.col("_before") != F.col("rate")))
    numbered = versions.withColumns(
        {
            "version": F.row_number().over(in_order),
            "replaced_at": F.lead("loaded_at").over(in_order),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(*day)),
        }
    )
    return numbered.where("_n > 1").select(*day, "version", "rate", "load_id", "kind", "loaded_at", "replaced_at")
