"""Dealing rows to tasks by the size of a table."""

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def spread(rows: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` of a stored table dealt by ``keys``, about ``rows_per_task`` to a task.

    Grouping by nearly unique keys holds all rows of a task in memory; this
    way the number of tasks grows with the table, not their memory.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, 1 + rows.count() // rows_per_task), *keys)
