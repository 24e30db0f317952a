"""Reports deal large tables to more tasks, not to larger ones."""

import pytest

from fxrates.functions.partitions import spread
from fxrates.operators import quality, series
from fxrates.sources.tables import read_rates


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(1000)
    assert spread(rows, "id", rows_per_task=10).rdd.getNumPartitions() == 101


@pytest.mark.parametrize("report", [series.missing_weekdays, quality.duplicate_rows_report, quality.failing_records])
def test_report_deals_its_rows_by_their_number(spark, data_root, report):
    plan = report(read_rates(spark, f"{data_root}/odd"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
