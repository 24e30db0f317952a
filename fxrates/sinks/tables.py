"""Writers for the fact table, marts, quarantine and the partitioned layout.

The fact table is append-only Parquet.  Each load appends its rows into its
own ``load_id=...`` folder under the table's append location, in one write job,
so a load is atomic (the commit protocol publishes all files or none) and the
rows one load inserted can be read back on their own.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from fxrates.functions.dates import period_start
from fxrates.schemas import RATE_COLUMNS, RATES
from fxrates.sinks.versions import Version, latest, move_folder, publish, read_version, replace_table
from fxrates.sources.tables import read_if_written, scan_rates_table

# Upper bound on the rows of one file written by a load.
LOAD_BATCH_ROWS = 500_000


def new_load_id(prefix: str = "load") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def load_path(append_root: str, load_id: str) -> str:
    return f"{append_root.rstrip('/')}/load_id={load_id}"


def append_load(rows: DataFrame, append_root: str, load_id: str, max_records_per_file: int = LOAD_BATCH_ROWS) -> str:
    """Append ``rows`` (fact columns) as one load; returns the load's folder."""
    out = load_path(append_root, load_id)
    rows.select(*RATE_COLUMNS).write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).parquet(out)
    return out


def append_unseen(spark: SparkSession, append_root: str, load_id: str, unseen: Callable[[], DataFrame]) -> None:
    """Append what ``unseen`` finds missing in the table, as one load, whatever other loads do meanwhile.

    ``unseen`` compares with the table as it is when called.  A load first writes
    its rows out of sight, then claims the next place in the table's order, and
    only then shows them.  One that finds its place taken looks again.
    """
    hidden = f"{append_root}/_loads"

    def show(version: Version) -> None:
        for name in version.folders:  # also for a load that broke off after its claim
            move_folder(spark, f"{hidden}/{name}", f"{append_root}/{name}")

    while True:
        before = latest(spark, append_root)
        show(before)
        name = append_load(unseen(), hidden, load_id).rsplit("/", 1)[1]
        if publish(spark, append_root, before, [name]):
            show(Version(before.number + 1, (name,)))
            return


def read_load(spark: SparkSession, append_root: str, load_id: str) -> DataFrame:
    """The rows one load appended (empty when it appended nothing)."""
    return scan_rates_table(spark, load_path(append_root, load_id))


def fail_on_rejects(rejected: DataFrame, what: str, reason_col: str = "reason") -> None:
    """Raise with the first rejected row's reason when any row was rejected."""
    first = rejected.select(reason_col).limit(1).collect()
    if first:
        raise ValueError(f"{what}: rejected row ({first[0][0]}); run in quarantine mode to load the rest")


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Add rejected rows with their reason to a quarantine location.

    Rows that lie there already are left out, so a rerun adds nothing.
    """
    stored = read_if_written(rejected.sparkSession, path, rejected.schema)
    rejected.exceptAll(stored).write.mode("append").parquet(path)


def quarantine_or_fail(rejected: DataFrame, path: str, quarantine: bool, what: str) -> None:
    """Write rejected rows aside (quarantine mode) or fail on the first one."""
    if quarantine:
        write_quarantine(rejected, path)
    else:
        fail_on_rejects(rejected, what)


def layout_partition_cluster(rates: DataFrame, path: str, grain: str = "month", partitions: int | None = None) -> None:
    """Rewrite the fact table partitioned by ``period`` and clustered by currency.

    Rows are range-partitioned on (period, target, date) and sorted inside
    each task, so each file covers a contiguous slice of one period ordered by
    currency then date: min/max statistics then let currency and date filters
    skip most files, and a period filter prunes whole folders.  A hot currency
    or period is split across tasks by the range boundaries instead of landing
    in one task.
    """
    with_period = rates.select(*RATE_COLUMNS).withColumn("period", period_start("date", grain))
    order = ["period", "target_currency", "date"]
    spread = with_period.repartitionByRange(partitions, *order) if partitions else with_period.repartitionByRange(*order)
    replace_table(spread.sortWithinPartitions(*order), path, ["period"])


def read_layout(spark: SparkSession, path: str) -> DataFrame:
    schema = StructType([*RATES.fields, StructField("period", DateType())])
    return read_version(spark, path, schema).select(*RATE_COLUMNS, "period")
