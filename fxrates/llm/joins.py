"""Joins in which a frequent key does not pile up in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 200
LEAST_ROWS = 1_000


def frequent(rows: DataFrame, key: str) -> list:
    """Values of ``key`` that hold over a 200th of ``rows`` each, so fewer than 200; null may be one.

    Values with up to LEAST_ROWS rows never count: they fit any task.
    """
    n = rows.count()
    if n <= LEAST_ROWS:
        return []
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") > max(n / PARTS, LEAST_ROWS)).select(key).collect()]


def join_unique(rows: DataFrame, unique: DataFrame, key: str, often: list | None = None) -> DataFrame:
    """Left join of ``rows`` to ``unique``, which has every value of ``key`` at most once.

    Rows of a frequent value (``often``, by default counted here) stay where
    they are and meet a broadcast of the few rows that ``unique`` has for such
    values; only the others are shuffled.  ``rows`` is read more than once, so
    it should be stored.
    """
    often = frequent(rows, key) if often is None else often
    if not often:
        return rows.join(unique, key, "left")
    here = F.col(key).isNull() | F.col(key).isin([x for x in often if x is not None])
    stay = rows.where(here).join(F.broadcast(unique.where(here)), key, "left")
    return stay.unionByName(rows.where(~here).join(unique, key, "left"))
