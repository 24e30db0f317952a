"""Intermediate results kept in the folder that the cluster shares."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyarrow import Table, fs
from pyspark.sql import DataFrame

from fxrates.session import new_work_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of these files, not a
    re-run of the Python that made them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_in_task(uri: str, columns: list[str]) -> Table | None:
    """Columns of a Parquet folder, read inside a task; None if there is no such folder.

    Takes what pyarrow can open: a mounted path, or the address of a store that it knows.
    """
    store, path = fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri.removeprefix("file:"))
    if store.get_file_info(path).type == fs.FileType.NotFound:
        return None
    return pq.read_table(path, columns=columns, filesystem=store, partitioning=None)
