"""Readers for the warehouse tables, always with an explicit schema."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fxrates.schemas import RATE_COLUMNS, RATES, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder, read as Parquet with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet location with its schema; empty if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_rates_table(spark: SparkSession, *paths: str) -> DataFrame:
    """The fact table's four columns, read from one or more Parquet locations.

    A fact table may be stored in several locations (for example a base
    snapshot plus the folder later loads append to).  Locations that do not
    exist yet count as empty; any other read error propagates.
    """
    frames = [read_if_written(spark, path, RATES).select(*RATE_COLUMNS) for path in paths]
    return reduce(DataFrame.unionByName, frames)


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``exchange_rates`` table of a data folder."""
    return scan_rates_table(spark, table_path(data_dir, "exchange_rates"))
