"""Upkeep of the daily mart: after a load, only what the load changed is computed and written again.

The mart is kept by month.  A new quote changes the averages of its currency
from its own date on, so each currency is recomputed from its earliest new date,
with the rows before that date that the first averages need.  Months before all
new dates keep their files.  The result always equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from fxrates.functions.dates import period_start
from fxrates.operators import marts
from fxrates.plans.jobs import Warehouse
from fxrates.schemas import RATES
from fxrates.session import write_once
from fxrates.sinks.versions import add_to_table, latest, read_version, replace_partitions

MONTHLY_MART = StructType([*RATES.fields, StructField("rate_7day_avg", DoubleType()), StructField("period", DateType())])
COVERED = StructType([StructField("load_id", StringType())])


def _with_start(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """``rows`` with the earliest new date of their currency, null where nothing is new."""
    named = starts.select(F.col("target_currency").alias("_target"), "start")
    return rows.join(named, F.col("target_currency").eqNullSafe(F.col("_target")), "left").drop("_target")


def averages_since(rates: DataFrame, starts: DataFrame, window_rows: int = 7) -> DataFrame:
    """The daily mart's rows of each currency in ``starts`` (target_currency, start) from its start on.

    ``rates`` is the whole fact table.  Of the dates before a start only the
    ``window_rows - 1`` last rows are used.
    """
    touched = _with_start(marts.stage_rates(rates), starts).where("start is not null")
    newest = Window.partitionBy("target_currency").orderBy(F.desc("date"), F.desc("base_currency"), F.desc("rate"))
    before = touched.where("date < start").withColumn("_back", F.row_number().over(newest)).where(F.col("_back") < window_rows)
    needed = touched.where("date >= start").unionByName(before.drop("_back")).drop("start")
    averaged = marts.rates_moving_avg(needed, window_rows=window_rows)
    return _with_start(averaged, starts).where("date >= start").drop("start")


def new_loads(spark: SparkSession, wh: Warehouse, path: str) -> list[str]:
    """Ids of the loads that the mart at ``path`` does not cover yet."""
    stored = spark.read.schema(StructType([*RATES.fields, *COVERED.fields])).parquet(wh.append_root)
    covered = read_version(spark, f"{path}_loads", COVERED)
    return [r[0] for r in stored.select("load_id").distinct().join(covered, "load_id", "left_anti").collect()]


def update_daily_mart(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Bring the monthly daily mart up to date with all loads since its last update, and return it.

    The first call builds it whole.  A run that breaks off leaves the old mart,
    and the next one covers the same loads again, which changes nothing that is
    right already.  Stored rows must have a date, as all loads ensure.
    """
    path = f"{wh.marts}/exchange_rates_daily_by_month"
    while True:
        loads, before = new_loads(spark, wh, path), latest(spark, path)
        if before.number and not loads:
            break
        if before.number:
            appended = spark.read.schema(StructType([*RATES.fields, *COVERED.fields])).parquet(wh.append_root)
            added = appended.where(F.col("load_id").isin(loads))
            starts = write_once(added.groupBy("target_currency").agg(F.min("date").alias("start")), "new-dates")
            first = starts.select(period_start(F.min("start"), "month")).first()[0]
        else:
            starts = first = None
        if starts is None:
            rows = marts.rates_moving_avg(wh.rates(spark))
        elif first is not None:
            old = read_version(spark, path, MONTHLY_MART, before).where(F.col("period") >= F.lit(first))
            kept = _with_start(old, starts).where("start is null or date < start").select(*marts.MOVING_AVG_COLUMNS)
            rows = averages_since(wh.rates(spark), starts).unionByName(kept)
        if starts is None or first is not None:
            order = ["period", "target_currency", "date"]
            placed = rows.withColumn("period", period_start("date", "month")).repartitionByRange(*order)
            stale = (lambda month: True) if first is None else (lambda month: month >= first.isoformat())
            if not replace_partitions(placed.sortWithinPartitions(*order), path, "period", before, stale):
                continue  # another update came first; look again
        add_to_table(spark.createDataFrame([(x,) for x in loads], COVERED), f"{path}_loads")
        break
    return read_version(spark, path, MONTHLY_MART).select(*marts.MOVING_AVG_COLUMNS)
