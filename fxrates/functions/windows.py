"""Row-frame windows that stay balanced when one series holds most rows.

A plain ``Window.partitionBy(series).orderBy(...)`` sends every row of a
series to one task.  When a single currency carries a large share of the fact
table that task holds that share of the data.  :func:`rolling_rows_mean`
computes the same row frame with tasks of bounded size:

1. Rows are range-partitioned and sorted by series and order, numbered, and
   written once, so a retried task cannot number them differently.
2. Each series lies in one run of numbers per range partition.  The table of
   these runs has one row per series plus at most one per partition; it turns
   a row's number into its position within the series.
3. Positions cut the series into buckets of ``bucket_rows``, wherever a date
   begins or ends.  The last ``rows - 1`` rows of a bucket are copied into the
   next one, where they only serve as predecessors.
4. The frame is computed per (series, bucket) and the copies are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxrates.session import write_once

DEFAULT_BUCKET_ROWS = 1 << 20
# monotonically_increasing_id keeps the partition above this many bits.
_ROW_BITS = 33


def rolling_rows_mean(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    value: str,
    rows: int,
    out: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    bucket_col: str | None = None,
) -> DataFrame:
    """Add ``out``: mean of ``value`` over the current row and up to ``rows - 1`` earlier rows.

    Rows of one ``series`` are ordered by ``order``; the frame counts rows, not
    days.  Null series keys form a series of their own.  With ``bucket_col``
    the bucket each row was computed in is kept under that name.
    """
    if rows < 1:
        raise ValueError("rows must be >= 1")
    if bucket_rows < rows:
        raise ValueError("bucket_rows must be at least rows")
    series = list(series)
    keys = [*series, *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = write_once(ordered.withColumn("_id", F.monotonically_increasing_id()), "row-order")
    placed = placed.withColumn("_part", F.shiftright("_id", _ROW_BITS))

    earlier = Window.partitionBy(*series).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(*series, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    # Written, so that its true size decides whether the join broadcasts it.
    runs = write_once(runs.select(*[F.col(c).alias(f"_run_{c}") for c in [*series, "_part"]], "_first", "_before"), "row-runs")

    same_run = F.col("_part") == F.col("_run__part")
    for c in series:
        same_run = same_run & F.col(c).eqNullSafe(F.col(f"_run_{c}"))
    position = F.col("_before") + F.col("_id") - F.col("_first")
    own = F.floor(F.col("_pos") / F.lit(bucket_rows))
    last = F.floor((F.col("_pos") + F.lit(rows - 1)) / F.lit(bucket_rows))
    frame = Window.partitionBy(*series, "_b").orderBy("_pos").rowsBetween(1 - rows, 0)
    kept = [*df.columns, out] + ([F.col("_b").alias(bucket_col)] if bucket_col else [])
    return (
        placed.join(runs, same_run)
        .select(*df.columns, position.alias("_pos"))
        .select("*", F.explode(F.sequence(own, last)).alias("_b"))
        .withColumn(out, F.avg(value).over(frame))
        .where(F.col("_b") == own)
        .select(*kept)
    )
