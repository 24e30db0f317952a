"""Streaming monitors over the fetch archive: health counters, quarantine, late alerts.

The counters are streaming aggregations without a watermark, written in
complete mode: no row is dropped for arriving late, and the state is bounded
by the number of hours (or run dates and reasons), not by the data volume.
Row-level outputs use the Parquet file sink, whose commit log makes each row
appear exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxrates.operators.monitoring import late_arrivals
from fxrates.operators.payloads import invalid_rows, with_daily_reason
from fxrates.schemas import DAILY_RESPONSES
from fxrates.sources.tables import read_if_written
from fxrates.streaming.loads import run_available


def _overwrite_with(path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return handle


def stream_fetch_health(spark: SparkSession, responses: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Hourly (UTC) counts of fetched rows: all, valid, HTTP errors, bad bodies."""
    reason = F.col("reason")
    counts = (
        with_daily_reason(responses)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(reason.isNull()).alias("n_valid"),
            F.count_if(reason == "http_error").alias("n_http_error"),
            F.count_if(reason.isNotNull() & (reason != "http_error")).alias("n_bad_body"),
        )
        .select(F.col("window.start").alias("window_start"), "n_rows", "n_valid", "n_http_error", "n_bad_body")
    )
    run_available(counts, checkpoint, _overwrite_with(out_path), output_mode="complete")
    return read_if_written(spark, out_path, counts.schema)


def stream_quarantine_counts(
    spark: SparkSession, responses: DataFrame, quarantine_path: str, out_path: str, checkpoint_root: str
) -> DataFrame:
    """Write invalid responses to quarantine as they arrive, and keep running
    counts per (run date, reason)."""
    checked = invalid_rows(with_daily_reason(responses), [*DAILY_RESPONSES.names, "reason"])
    sink = (
        checked.writeStream.format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", f"{checkpoint_root}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    sink.awaitTermination()
    counts = checked.groupBy("ds", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    run_available(counts, f"{checkpoint_root}/counts", _overwrite_with(out_path), output_mode="complete")
    return read_if_written(spark, out_path, counts.schema)


def stream_late_alerts(
    spark: SparkSession, responses: DataFrame, out_path: str, checkpoint: str, max_delay_hours: float = 24.0
) -> DataFrame:
    """Emit one alert per fetch archived more than ``max_delay_hours`` after its run date."""
    alerts = late_arrivals(responses, max_delay_hours)
    query = (
        alerts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return read_if_written(spark, out_path, alerts.schema)
