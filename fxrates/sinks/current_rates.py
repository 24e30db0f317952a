"""The current-rates table: the latest known rate of every series.

An upsert adds one row per series of its batch; a read keeps the best row per
series.  Which row is best does not depend on the order or number of upserts,
so loads, streams and replays can share one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

from fxrates.session import write_once
from fxrates.sinks.versions import add_to_table, compact_table, read_version

CURRENT_RATES = StructType(
    [
        StructField("base_currency", StringType()),
        StructField("target_currency", StringType()),
        StructField("last_date", DateType()),
        StructField("rate", DoubleType()),
        StructField("fetched_at", TimestampType()),
    ]
)


def _best_per_series(rows: DataFrame) -> DataFrame:
    """Latest date, then latest fetch (rows without one come last), then lowest rate."""
    best = F.max(F.struct("last_date", "fetched_at", (-F.col("rate")).alias("neg"))).alias("_b")
    return rows.groupBy("base_currency", "target_currency").agg(best).select(
        "base_currency",
        "target_currency",
        F.col("_b.last_date").alias("last_date"),
        (-F.col("_b.neg")).alias("rate"),
        F.col("_b.fetched_at").alias("fetched_at"),
    )


def upsert_current_rates(rows: DataFrame, path: str) -> None:
    """Merge rows shaped like the table into it."""
    add_to_table(_best_per_series(rows), path)


def read_current_rates(spark: SparkSession, path: str) -> DataFrame:
    """One row per series; a table not written yet is empty."""
    return _best_per_series(read_version(spark, path, CURRENT_RATES))


def compact_current_rates(spark: SparkSession, path: str) -> DataFrame:
    """Keep the best row of each series; reads give the same before and after.

    Returns the rows kept, and ``n_removed``, how many different others of the series went.
    """
    before, after = compact_table(spark, path, CURRENT_RATES, _best_per_series)
    series = ["base_currency", "target_currency"]
    entries = read_version(spark, path, CURRENT_RATES, before).distinct().groupBy(*series)
    counts = entries.agg((F.count(F.lit(1)) - 1).alias("n_removed"))
    kept = _best_per_series(read_version(spark, path, CURRENT_RATES, after))
    return write_once(kept.join(counts, series).select(*CURRENT_RATES.names, "n_removed"), "compacted-rates")
