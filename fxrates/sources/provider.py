"""Fetch rate snapshots from the rate provider on the executors.

The driver never calls the provider: a table of run dates (or of backfill
chunks) is spread over tasks and each task fetches its rows with
``mapInPandas``.  The number of partitions caps the concurrent requests.
Fetch results are meant to be written to the response archive once and read
back from there: a lazy fetch would call the provider again on every action,
and task retries would repeat requests.

URLs come from a template and a base URL passed in by the caller, so tests and
replays can point at ``file://`` folders laid out like the provider.
"""

from __future__ import annotations

import datetime as dt
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.operators.requests import AS_OF, backfill_chunk_plan, valid_requests

# Fetch code runs in Python workers; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAILY_URL = "{base_url}/{date}?base={base}"
RANGE_URL = "{base_url}/{start}..{end}?base={base}"
TIMEOUT_SECONDS = 30
# Tasks that the requests of one call are spread over.
PARALLEL_FETCHES = 32
# Status recorded when no HTTP response arrived (connection error or timeout).
NO_RESPONSE = 599

DAILY_FETCH_SCHEMA = "ds date, requested_base string, status int, body string, fetched_at timestamp"
RANGE_FETCH_SCHEMA = (
    "request_id bigint, chunk int, start_date date, end_date date, status int, body string, fetched_at timestamp"
)


def http_get(url: str, timeout: float) -> tuple[int, str | None]:
    """(status, body text) of one GET; HTTP errors are returned, not raised."""
    import http.client
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
        return int(err.code), body
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError):
            return 404, None
        return NO_RESPONSE, None
    except (OSError, http.client.HTTPException):  # also a connection that breaks while the body is read
        return NO_RESPONSE, None


def _daily_fetcher(base_url: str, template: str, timeout: float):
    def fetch(batches):
        for pdf in batches:
            statuses, bodies, fetched = [], [], []
            for ds, base in zip(pdf["ds"], pdf["requested_base"]):
                url = template.format(base_url=base_url, date=ds.isoformat(), base=base)
                status, body = http_get(url, timeout)
                statuses.append(status)
                bodies.append(body)
                fetched.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {
                    "ds": pdf["ds"],
                    "requested_base": pdf["requested_base"],
                    "status": pd.Series(statuses, dtype="int32"),
                    "body": pd.Series(bodies, dtype="object"),
                    "fetched_at": pd.Series(fetched),
                }
            )

    return fetch


def _range_fetcher(base_url: str, template: str, timeout: float):
    def fetch(batches):
        for pdf in batches:
            statuses, bodies, fetched = [], [], []
            for start, end, base in zip(pdf["start_date"], pdf["end_date"], pdf["base"]):
                url = template.format(base_url=base_url, start=start.isoformat(), end=end.isoformat(), base=base)
                status, body = http_get(url, timeout)
                statuses.append(status)
                bodies.append(body)
                fetched.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {
                    "request_id": pdf["request_id"],
                    "chunk": pdf["chunk"],
                    "start_date": pdf["start_date"],
                    "end_date": pdf["end_date"],
                    "status": pd.Series(statuses, dtype="int32"),
                    "body": pd.Series(bodies, dtype="object"),
                    "fetched_at": pd.Series(fetched),
                }
            )

    return fetch


def fetch_daily_snapshots(
    run_dates: DataFrame,
    base_url: str,
    template: str = DAILY_URL,
    timeout: float = TIMEOUT_SECONDS,
    parallelism: int = PARALLEL_FETCHES,
) -> DataFrame:
    """Fetch ``/{date}?base=B`` for each (ds, requested_base) row, in parallel.

    Returns rows shaped like the daily response archive.
    """
    todo = run_dates.select("ds", "requested_base")
    return todo.repartition(parallelism).mapInPandas(_daily_fetcher(base_url, template, timeout), DAILY_FETCH_SCHEMA)


def plan_range_fetches(requests: DataFrame, n: int = 62, as_of: dt.date = AS_OF) -> DataFrame:
    """The disjoint chunks of every valid backfill request, with the base to ask for."""
    bases = valid_requests(requests, as_of).select("request_id", "base")
    return backfill_chunk_plan(requests, n, as_of).join(bases, "request_id")


def fetch_date_ranges(
    chunks: DataFrame,
    base_url: str,
    template: str = RANGE_URL,
    timeout: float = TIMEOUT_SECONDS,
    parallelism: int = PARALLEL_FETCHES,
) -> DataFrame:
    """Fetch ``/{start}..{end}?base=B`` once per chunk, in parallel.

    Returns rows shaped like the range response archive.
    """
    todo = chunks.select("request_id", F.col("chunk").cast("int").alias("chunk"), "start_date", "end_date", "base")
    return todo.repartition(parallelism).mapInPandas(_range_fetcher(base_url, template, timeout), RANGE_FETCH_SCHEMA)
