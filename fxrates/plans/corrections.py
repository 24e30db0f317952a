"""Jobs that correct the fact table from the load log; earlier tables stay readable until the new ones are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.operators.history import judged_rows
from fxrates.operators.restatement import ROW, corrected_rates, with_fault, withdrawal_changes
from fxrates.plans import jobs
from fxrates.schemas import RATE_COLUMNS
from fxrates.session import write_once
from fxrates.sinks.tables import write_quarantine
from fxrates.sinks.versions import latest, read_version, replace_table


def corrected_rates_job(spark: SparkSession, runs: DataFrame, rows: DataFrame, wh: jobs.Warehouse) -> DataFrame:
    """Replace the table of corrected rates, with one right rate per series and day, and its marts.

    Rows without a value, with an impossible rate or in another unit go to quarantine with their reason.
    """
    judged = write_once(with_fault(runs, rows), "judged-rows")
    write_quarantine(judged.where("reason is not null"), f"{wh.quarantine}/corrected_rates")
    path = f"{wh.root}/corrected_rates"
    replace_table(corrected_rates(judged), path)
    found = read_version(spark, path)
    jobs.write_marts(found.select(*RATE_COLUMNS), wh)
    return found


def withdraw_loads_job(
    spark: SparkSession, runs: DataFrame, rows: DataFrame, withdrawn: DataFrame, wh: jobs.Warehouse
) -> DataFrame:
    """Rebuild the logged fact table as if the ``withdrawn`` (load_id) loads had never run; returns the rows that change.

    Loads withdrawn before stay so.  A row that a backfill or stream left out
    because of a withdrawn load comes in.  The marts follow.
    """
    path, list_path = f"{wh.root}/logged_rates", f"{wh.root}/withdrawn_loads"
    gone = withdrawn.select("load_id").distinct()

    def stored(loads: DataFrame) -> DataFrame:
        return judged_rows(loads, rows).where("stored").select(*ROW, *RATE_COLUMNS)

    if latest(spark, list_path).folders:
        gone = gone.unionByName(read_version(spark, list_path)).distinct()
    if not latest(spark, path).folders:
        replace_table(stored(runs), path)
    before = read_version(spark, path)
    after = write_once(stored(runs.join(gone, "load_id", "left_anti")), "remaining-rows")
    changes = write_once(withdrawal_changes(before, after), "withdrawal-changes")
    replace_table(after, path)
    replace_table(gone, list_path)
    jobs.write_marts(after.select(*RATE_COLUMNS), wh)
    return changes


def loads_of_kind(runs: DataFrame, kind: str) -> DataFrame:
    return runs.where(F.col("kind") == kind).select("load_id")
