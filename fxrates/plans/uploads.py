"""Loads of CSV files from an upload folder; a file sent again replaces its earlier version.

Each upload lies in its own subfolder ``upload_id=<id>`` as one CSV file.  The
``uploads`` table says which file name it was sent under and when.  Rows of
every upload are kept, and a read returns those of each name's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fxrates.schemas import RATE_COLUMNS, RATES
from fxrates.session import write_once
from fxrates.sinks.tables import new_load_id, write_quarantine
from fxrates.sources.csv_upload import parse_upload_lines
from fxrates.sources.tables import read_if_written

_LOAD = [StructField("upload_id", LongType()), StructField("load_id", StringType())]
LOADED_ROWS = StructType([*RATES.fields, *_LOAD])
LOADED_FILES = StructType([StructField("file_name", StringType()), StructField("received_at", TimestampType()), *_LOAD])


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all uploaded files; ``line_no`` is 1 for a file's first line and greater for the others."""
    files = spark.read.schema("line string, upload_id bigint").option("lineSep", "\n").text(folder)
    lines = files.select(
        "upload_id", "line", F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id")
    )
    # Long files are read in blocks by several tasks; the header leads the first block.
    lines = write_once(lines, "upload-lines")
    headers = lines.where("_block = 0").groupBy("upload_id").agg(F.min("_id").alias("_header"))
    line_no = F.when(F.col("_id") == F.col("_header"), 1).otherwise(F.col("_id") + 2)
    return lines.join(headers, "upload_id").select("upload_id", line_no.alias("line_no"), "line")


def load_upload_folder(spark: SparkSession, folder: str, uploads: DataFrame, root: str) -> DataFrame:
    """Load the uploads that ``root`` does not hold yet; returns all rows that count now.

    ``uploads`` has ``upload_id``, ``file_name`` and ``received_at``.  Rejected
    lines go to ``root``'s quarantine with their file and reason.
    """
    load_id = new_load_id("upload")
    known = read_if_written(spark, f"{root}/files", LOADED_FILES)
    fresh = write_once(uploads.join(known, "upload_id", "left_anti").select("upload_id", "file_name", "received_at"), "uploads")
    lines = read_upload_lines(spark, folder).join(fresh, "upload_id", "left_semi")
    parsed = write_once(parse_upload_lines(lines), "parsed-uploads")
    rejects = parsed.where("reason is not null").join(fresh, "upload_id").select("file_name", "upload_id", "line", "reason")
    write_quarantine(rejects, f"{root}/quarantine")
    accepted = parsed.where("reason is null").withColumn("load_id", F.lit(load_id))
    accepted.select(*LOADED_ROWS.names).write.mode("append").parquet(f"{root}/rows")
    # Rows count only once their file is listed, so a load that breaks off leaves nothing behind.
    fresh.withColumn("load_id", F.lit(load_id)).select(*LOADED_FILES.names).write.mode("append").parquet(f"{root}/files")
    return read_uploaded_rates(spark, root)


def read_uploaded_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest version of each file name: latest arrival, then highest upload id."""
    files = read_if_written(spark, f"{root}/files", LOADED_FILES)
    latest = files.groupBy("file_name").agg(F.max(F.struct("received_at", "upload_id", "load_id")).alias("_l"))
    latest = latest.select("file_name", "_l.upload_id", "_l.load_id")
    rows = read_if_written(spark, f"{root}/rows", LOADED_ROWS)
    return rows.join(latest, ["upload_id", "load_id"]).select("file_name", "upload_id", *RATE_COLUMNS)
