"""Tables made of versions, so that a change shows whole or not at all.

A table's folder holds data folders, which never change once written, and under
``_versions`` a small file for each version that names its data folders.  The
version with the highest number is the table.  Of several writers only one can
create the next version's file; the others look at the table again.  A writer
that fails leaves the last version as it was, and a reader at work keeps the
version that it began with.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Data folders that this process wrote; no others are ever removed.
_written: set[str] = set()


@dataclass(frozen=True)
class Version:
    number: int = 0
    folders: tuple[str, ...] = ()


def _open(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file whole; False if it is there already."""
    folder, name = path.rsplit("/", 1)
    fs, draft = _open(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text, "utf-8"))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    options = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.NONE
    try:
        files = hadoop.FileContext.getFileContext(fs.makeQualified(draft).toUri(), spark._jsc.hadoopConfiguration())
        files.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
        return True
    except Py4JJavaError as err:
        fs.delete(draft, False)
        if "FileAlreadyExists" not in err.java_exception.getClass().getName():
            raise
        return False


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, target = _open(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder in one step; nothing happens if it was moved before."""
    fs, start = _open(spark, source)
    if fs.exists(start):
        end = spark._jvm.org.apache.hadoop.fs.Path(target)
        if not fs.rename(start, end) and not fs.exists(end):
            raise OSError(f"could not move {source} to {target}")


def latest(spark: SparkSession, path: str) -> Version:
    """The table's last version; number 0 before the first one."""
    fs, folder = _open(spark, f"{path}/_versions")
    if not fs.exists(folder):
        return Version()
    names = [f.getPath().getName() for f in fs.listStatus(folder)]
    last = max((n for n in names if n.isdigit()), default=None)
    return Version(int(last), tuple(json.loads(read_file(spark, f"{path}/_versions/{last}")))) if last else Version()


def publish(spark: SparkSession, path: str, before: Version, folders: Sequence[str]) -> bool:
    """Make ``folders`` the version after ``before``; False if another writer made that version."""
    return create_file(spark, f"{path}/_versions/{before.number + 1:012d}", json.dumps(list(folders)))


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    name = f"data={uuid.uuid4().hex}"
    _written.add(f"{path}/{name}")
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{name}")
    return name


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace all of a table's rows; until the new ones are complete the old ones stay."""
    spark, name = rows.sparkSession, _write(rows, path, partition_by)
    while not publish(spark, path, latest(spark, path), [name]):
        pass


def add_to_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Add rows to a table."""
    spark, name = rows.sparkSession, _write(rows, path, partition_by)
    while True:
        now = latest(spark, path)
        if publish(spark, path, now, [*now.folders, name]):
            return


def replace_partitions(
    rows: DataFrame, path: str, column: str, before: Version, stale: Callable[[str], bool]
) -> bool:
    """Follow version ``before`` with one that has ``rows`` in place of its ``stale`` partitions.

    The other partitions keep their files.  ``stale`` gets a partition's value
    as its folder states it.  Returns False, and changes nothing, if another
    writer made the next version.  For tables that only this function writes.
    """
    name = _write(rows, path, [column])
    fs, folder = _open(rows.sparkSession, f"{path}/{name}")
    new = [f.getPath().getName() for f in fs.listStatus(folder)]
    kept = [f for f in before.folders if not stale(f.rsplit("=", 1)[1])]
    return publish(rows.sparkSession, path, before, [*kept, *(f"{name}/{part}" for part in new if part.startswith(f"{column}="))])


def compact_table(
    spark: SparkSession, path: str, schema: StructType, keep: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()
) -> tuple[Version, Version]:
    """Put what ``keep`` leaves of a table's rows in place of them; returns the versions before and after.

    Rows added meanwhile stay.  If another writer replaced the rows meanwhile,
    its version stays and nothing changes.
    """
    before = latest(spark, path)
    if not before.folders:
        return before, before
    name = _write(keep(read_version(spark, path, schema, before)), path, partition_by)
    while True:
        now = latest(spark, path)
        if not set(before.folders) <= set(now.folders):
            return before, now
        folders = [name, *(f for f in now.folders if f not in before.folders)]
        if publish(spark, path, now, folders):
            return before, Version(now.number + 1, tuple(folders))


def read_version(spark: SparkSession, path: str, schema: StructType | None = None, version: Version | None = None) -> DataFrame:
    """A table's rows as of a version, by default the last; without any version it is empty and needs ``schema``."""
    version = version or latest(spark, path)
    if not version.folders:
        if schema is None:
            raise FileNotFoundError(f"no table at {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.option("basePath", path).parquet(*(f"{path}/{name}" for name in version.folders))
    return rows.drop("data") if schema is None else rows.select(*schema.names)


def remove_superseded(spark: SparkSession, path: str) -> list[str]:
    """Remove data folders that the last version does not use; for when no reader of an older version is left.

    Only folders that this process wrote are removed.  Returns the others, for
    whoever looks after the storage.
    """
    fs, folder = _open(spark, path)
    used, left = {name.split("/")[0] for name in latest(spark, path).folders}, []
    for name in [f.getPath().getName() for f in fs.listStatus(folder)]:
        if name.startswith("data=") and name not in used:
            if f"{path}/{name}" in _written:
                fs.delete(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"), True)
                _written.discard(f"{path}/{name}")
            else:
                left.append(f"{path}/{name}")
    return left
