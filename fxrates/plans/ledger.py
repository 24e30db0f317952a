"""Which steps of a run are finished, so that a run that broke off can go on."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from fxrates.sinks.versions import create_file, read_file


class Ledger:
    """One small file for each finished step of a run, holding what the step returned."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def once(self, step: str, work: Callable[[], str | None]) -> str | None:
        """Do a step, or give back what it returned when it was done before."""
        path = f"{self.folder}/{step}.json"
        found = read_file(self.spark, path)
        if found is None:
            result = work()
            if create_file(self.spark, path, json.dumps(result)):
                return result
            found = read_file(self.spark, path)
        return json.loads(found)
