"""Building blocks of the idempotent load.

A load key is (date, target_currency) by default: a stored key wins over an
incoming row whatever its base or rate (first write wins).  The key is a
parameter.  Incoming batches gathered from many payloads are first reduced to
one row per key with a deterministic preference order, then anti-joined with
the stored keys.

Stored-key lookups are narrowed to the batch's date bounds with a literal
range filter first, which Parquet min/max statistics (and partition pruning on
a period-partitioned table) can use; the exact semi/anti join follows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.functions.dates import month_start
from fxrates.operators.payloads import enforce_schema, flatten_daily_raw, flatten_range_raw
from fxrates.operators.requests import AS_OF, validate_date_range
from fxrates.schemas import RATE_COLUMNS
from fxrates.session import write_once

LOAD_KEY = ("date", "target_currency")


def keep_one_per_key(rows: DataFrame, key: Sequence[str], prefer: Sequence[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``prefer`` (then the remaining columns).

    A min over a struct is an ordinary aggregate, so it is partially
    aggregated before the shuffle and never sorts a whole key group.
    """
    key = list(key)
    prefer = [c for c in prefer if c not in key]
    rest = [c for c in rows.columns if c not in key and c not in prefer]
    best = F.min(F.struct(*[F.col(c) for c in prefer], *[F.col(c) for c in rest])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in [*prefer, *rest]])


def accepted_daily_rows(daily_responses: DataFrame) -> DataFrame:
    """Typed rows of valid daily responses whose rate is numeric (with ``fetched_at``)."""
    raw = flatten_daily_raw(daily_responses)
    return raw.where(F.col("rate").isNotNull()).drop("requested_base", "_raw")


def accepted_range_rows(
    range_responses: DataFrame, requests: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Typed rows of valid range responses of valid requests, rate numeric.

    Carries ``start_date`` (of the chunk) and ``fetched_at`` for deduplication.
    """
    ok = validate_date_range(requests, as_of).where(F.col("reason").isNull()).select("request_id")
    raw = flatten_range_raw(range_responses.join(ok, "request_id", "left_semi"))
    return raw.where(F.col("rate").isNotNull()).drop("_raw")


def dedupe_incoming(
    rows: DataFrame,
    prefer: Sequence[str] = ("start_date", "rate", "base_currency"),
    key: Sequence[str] = LOAD_KEY,
) -> DataFrame:
    """Reduce a batch to one row per load key by ``prefer`` order; fact columns out."""
    extra = [c for c in prefer if c not in RATE_COLUMNS]
    return keep_one_per_key(rows.select(*RATE_COLUMNS, *extra), key, prefer).select(*RATE_COLUMNS)


def distinct_batch_dates(rows: DataFrame) -> DataFrame:
    """The distinct dates of an incoming batch."""
    return rows.select("date").distinct()


def date_bounds(rows: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """(min, max) date of a batch: two scalars brought to the driver."""
    r = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    return r["lo"], r["hi"]


def within_bounds(stored: DataFrame, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """Stored rows between two literal dates; also prunes a ``period`` partition column."""
    if lo is None:
        return stored.limit(0)
    out = stored.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    if "period" in stored.columns:
        out = out.where(F.col("period").between(month_start(F.lit(lo)), month_start(F.lit(hi))))
    return out


def filter_dates_in(stored: DataFrame, batch_dates: DataFrame) -> DataFrame:
    """Stored rows whose date is one of the batch's dates, repeats kept."""
    lo, hi = date_bounds(batch_dates)
    return within_bounds(stored, lo, hi).join(batch_dates, "date", "left_semi").select(*RATE_COLUMNS)


def distinct_existing_keys(
    stored: DataFrame, batch_dates: DataFrame, key: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """The distinct stored load keys on the batch's dates."""
    return filter_dates_in(stored, batch_dates).select(*key).distinct()


def anti_join_existing(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str] = LOAD_KEY
) -> DataFrame:
    """Incoming rows whose load key is not stored; incoming repeats are kept.

    Adaptive execution picks a broadcast or shuffled hash join at run time;
    the stored side is not forced into a broadcast because it grows with the
    table.
    """
    lo, hi = date_bounds(incoming)
    existing = within_bounds(stored, lo, hi).select(*key)
    return incoming.join(existing, list(key), "left_anti").select(*incoming.columns)


def new_rows_for_backfill(
    range_responses: DataFrame, requests: DataFrame, stored: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """The rows an idempotent backfill inserts: deduplicated, unseen keys only."""
    incoming = write_once(dedupe_incoming(accepted_range_rows(range_responses, requests, as_of)), "incoming")
    return anti_join_existing(incoming, stored)


def load_report(
    range_responses: DataFrame, requests: DataFrame, stored: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """One row: rows built, stored keys found on the batch's dates, rows inserted."""
    accepted = write_once(accepted_range_rows(range_responses, requests, as_of), "load-report")
    built = accepted.agg(F.count(F.lit(1)).alias("v")).select(F.lit("rows_built").alias("k"), "v")
    existing = (
        distinct_existing_keys(stored, distinct_batch_dates(accepted))
        .agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("existing_keys").alias("k"), "v")
    )
    inserted = (
        anti_join_existing(dedupe_incoming(accepted), stored)
        .agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("rows_inserted").alias("k"), "v")
    )
    counts = built.unionByName(existing).unionByName(inserted)
    return counts.agg(
        *[F.max(F.when(F.col("k") == name, F.col("v"))).cast("long").alias(name)
          for name in ("rows_built", "existing_keys", "rows_inserted")]
    )


def backfill_revisions(
    range_responses: DataFrame, requests: DataFrame, stored: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """Series-days where backfilled quotes differ from the stored ones (lowest of each side)."""
    key = ["date", "base_currency", "target_currency"]
    archived = write_once(accepted_range_rows(range_responses, requests, as_of), "revisions")
    a = archived.groupBy(*key).agg(F.min("rate").alias("archived_rate"))
    lo, hi = date_bounds(archived)
    s = within_bounds(stored, lo, hi).groupBy(*key).agg(F.min("rate").alias("stored_rate"))
    return (
        a.join(s, key)
        .where(F.col("archived_rate") != F.col("stored_rate"))
        .select(
            *key,
            "archived_rate",
            "stored_rate",
            F.when(F.col("stored_rate") != 0, F.col("archived_rate") / F.col("stored_rate") - 1).alias("rel_diff"),
        )
    )


def daily_incoming(daily_responses: DataFrame) -> DataFrame:
    """Accepted daily rows (enforce_schema with a null reason), four fact columns."""
    return enforce_schema(flatten_daily_raw(daily_responses)).where(F.col("reason").isNull()).select(*RATE_COLUMNS)
