"""Validate, decode and flatten archived provider responses.

Two payload shapes arrive from the provider:

- daily: ``{"base": B, "date": D, "rates": {code: number, ...}}``
- range: ``{"base": B, "rates": {"yyyy-MM-dd": {code: number, ...}, ...}}``

Validation gives each response the first failing reason, or null:
``http_error``, ``not_an_object``, ``missing_rates``, ``invalid_rates``,
``missing_base``.  Decoding is tolerant: rate values that are null or not
numeric become null here and are judged per rate by :func:`enforce_schema`.
A key written twice keeps its last value, as a JSON decoder that builds a
dictionary would.

Everything is built-in column expressions over ``from_json``; no Python runs
on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxrates.functions.dates import parse_iso_date
from fxrates.functions.json import (
    STRICT,
    has_key,
    is_plain_decimal,
    is_string_member,
    keep_last,
    last_value,
    leaf_to_double,
    object_entries,
)

DAILY_ID = ["ds", "requested_base", "fetched_at"]
RANGE_ID = ["request_id", "chunk", "fetched_at"]


def select_where(df: DataFrame, cond: F.Column, cols) -> DataFrame:
    """``cols`` of the rows where ``cond`` holds, tested after decoded columns exist.

    A plain ``where`` on a decoded column is pushed below the projection that
    decodes the body, and the decoding is inlined into the predicate, where
    the duplicate-key rule would re-parse the body once per entry.  Pushdown
    does not cross a generator, so rows are kept with ``inline`` instead.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in cols])))))


def valid_rows(df: DataFrame, cols) -> DataFrame:
    return select_where(df, F.col("reason").isNull(), cols)


def invalid_rows(df: DataFrame, cols) -> DataFrame:
    return select_where(df, F.col("reason").isNotNull(), cols)


def _http_ok() -> F.Column:
    return F.col("status").between(200, 299)


def _decode_top(df: DataFrame) -> DataFrame:
    """Add the body's top-level entries and its ``base``.

    Decoded entry lists are kept as columns: the duplicate-key rule looks at
    every entry of a list from inside a lambda, and a column reference there
    costs nothing, whereas an inline ``from_json`` would re-parse the text
    once per entry.
    """
    return (
        df.withColumn("_top", object_entries("body"))
        .withColumn("_base_text", last_value("_top", "base"))
        .withColumn("_base_ok", is_string_member("body", "base"))
    )


def _rates_member(kind: str) -> F.Column:
    """Entries of the body's ``rates``, decoded as a map to ``kind``; null if it is anything else."""
    return F.map_entries(F.from_json(F.col("body"), f"struct<rates:map<string,{kind}>>", STRICT)["rates"])


def _common_reason(rates_ok: F.Column) -> F.Column:
    return (
        F.when(~_http_ok(), F.lit("http_error"))
        .when(F.col("_top").isNull(), F.lit("not_an_object"))
        .when(~has_key("_top", "rates"), F.lit("missing_rates"))
        .when(~rates_ok, F.lit("invalid_rates"))
        .when(~F.col("_base_ok"), F.lit("missing_base"))
    )


def with_daily_reason(responses: DataFrame) -> DataFrame:
    """Responses with ``reason`` and the decoded ``_rates_entries`` (last key wins).

    Responses that went through here before pass unchanged, so a caller can
    store them once and hand them to several steps.
    """
    if "_rates_entries" in responses.columns:
        return responses
    df = _decode_top(responses).withColumn("_rates_all", _rates_member("string"))
    df = df.withColumn("_rates_entries", keep_last("_rates_all"))
    df = df.withColumn("reason", _common_reason(F.col("_rates_all").isNotNull()))
    return df.select(*responses.columns, "reason", "_base_text", "_rates_entries")


def _days_parsed() -> F.Column:
    """Each day of a range payload with its own decoded currency entries."""
    return F.transform(
        F.col("_rates_entries"),
        lambda d: F.struct(d["key"].alias("key"), F.map_entries(d["value"]).alias("entries")),
    )


def _range_days_ok() -> F.Column:
    """Every day of a range payload is an object keyed by a real yyyy-MM-dd date."""
    bad_day = F.exists(
        F.col("_days"),
        lambda d: d["entries"].isNull() | parse_iso_date(d["key"]).isNull(),
    )
    return F.col("_rates_all").isNotNull() & ~bad_day


def with_range_reason(responses: DataFrame) -> DataFrame:
    """Range responses with ``reason`` and the decoded ``_days`` (last key wins).

    As with daily ones, responses that went through here before pass unchanged.
    """
    if "_days" in responses.columns:
        return responses
    df = _decode_top(responses).withColumn("_rates_all", _rates_member("map<string,string>"))
    df = df.withColumn("_rates_entries", keep_last("_rates_all")).withColumn("_days", _days_parsed())
    df = df.withColumn("reason", _common_reason(_range_days_ok()))
    return df.select(*responses.columns, "reason", "_base_text", "_days")


def validate_payload(responses: DataFrame) -> DataFrame:
    """First failing reason of each daily response, or null when valid.

    One row per input row, repeats included.  ``rates: {}`` is valid; null or
    non-numeric rate values are judged later, per rate.
    """
    return with_daily_reason(responses).select(*DAILY_ID[:2], "fetched_at", "status", "reason")


def validate_range_payload(responses: DataFrame) -> DataFrame:
    """First failing reason of each range response, or null when valid.

    Beyond the daily rules, every day must be an object (an empty day ``{}``
    is valid) and every day key a real ``yyyy-MM-dd`` date; a body shaped like
    a daily response is ``invalid_rates``.
    """
    return with_range_reason(responses).select("request_id", "chunk", "fetched_at", "status", "reason")


def _typed_map(entries) -> F.Column:
    """Deduplicated ``key -> raw text`` entries as a ``map<string,double>``."""
    return F.map_from_entries(
        F.transform(entries, lambda e: F.struct(e["key"].alias("key"), leaf_to_double(e["value"]).alias("value")))
    )


def parse_payload(responses: DataFrame) -> DataFrame:
    """Valid daily responses decoded to ``base`` and a ``code -> rate`` map."""
    valid = valid_rows(with_daily_reason(responses), [*DAILY_ID, "_base_text", "_rates_entries"])
    return valid.select(
        *DAILY_ID,
        F.col("_base_text").alias("base"),
        _typed_map(F.col("_rates_entries")).alias("rates"),
    )


def parse_range_payload(responses: DataFrame) -> DataFrame:
    """Valid range responses decoded to ``base`` and ``date -> code -> rate`` maps."""
    valid = valid_rows(with_range_reason(responses), [*RANGE_ID, "_base_text", "_days"])
    nested = F.map_from_entries(
        F.transform(
            F.col("_days"),
            lambda d: F.struct(d["key"].alias("key"), _typed_map(keep_last(d["entries"])).alias("value")),
        )
    )
    return valid.select(*RANGE_ID, F.col("_base_text").alias("base"), nested.alias("rates"))


def flatten_daily_raw(responses: DataFrame) -> DataFrame:
    """Valid daily responses as one row per distinct rate key, keeping the raw value.

    ``date`` is the run date ``ds``, never the date written in the body.
    ``_raw`` holds the rate's decoded text (null for a JSON null).
    """
    valid = valid_rows(with_daily_reason(responses), [*DAILY_ID, "_base_text", "_rates_entries"])
    return valid.select(
        F.col("ds").alias("date"),
        F.col("_base_text").alias("base_currency"),
        "requested_base",
        "fetched_at",
        F.explode("_rates_entries").alias("_e"),
    ).select(
        "date",
        "base_currency",
        F.col("_e.key").alias("target_currency"),
        leaf_to_double(F.col("_e.value")).alias("rate"),
        "fetched_at",
        "requested_base",
        F.col("_e.value").alias("_raw"),
    )


def flatten_daily(responses: DataFrame) -> DataFrame:
    """One fact row per quoted currency of each valid daily response."""
    return flatten_daily_raw(responses).drop("requested_base", "_raw")


def flatten_range_raw(responses: DataFrame) -> DataFrame:
    """Valid range responses as one row per (date key, currency key), raw value kept.

    ``date`` is the payload's date key; it may precede the chunk's start date.
    ``start_date`` and ``fetched_at`` of the response are carried along for
    deduplication.
    """
    valid = valid_rows(
        with_range_reason(responses), ["request_id", "chunk", "start_date", "fetched_at", "_base_text", "_days"]
    )
    per_day = valid.select(
        "request_id",
        "chunk",
        "start_date",
        "fetched_at",
        F.col("_base_text").alias("base_currency"),
        F.explode("_days").alias("_d"),
    ).select(
        "request_id",
        "chunk",
        "start_date",
        "fetched_at",
        "base_currency",
        F.col("_d.key").alias("_day"),
        F.col("_d.entries").alias("_all"),
    )
    return per_day.select(
        "request_id",
        "chunk",
        "start_date",
        "fetched_at",
        F.to_date(F.col("_day"), "yyyy-MM-dd").alias("date"),
        "base_currency",
        F.explode(keep_last("_all")).alias("_e"),
    ).select(
        "request_id",
        "chunk",
        "start_date",
        "fetched_at",
        "date",
        "base_currency",
        F.col("_e.key").alias("target_currency"),
        leaf_to_double(F.col("_e.value")).alias("rate"),
        F.col("_e.value").alias("_raw"),
    )


def flatten_range(responses: DataFrame) -> DataFrame:
    """One fact row per (date key, currency key) of each valid range response."""
    return flatten_range_raw(responses).select(
        "request_id", "chunk", "date", "base_currency", "target_currency", "rate"
    )


def rate_reason(raw: F.Column) -> F.Column:
    """``null_rate`` for a JSON null, ``bad_rate`` for a non-numeric value, else null."""
    return F.when(raw.isNull(), F.lit("null_rate")).when(~is_plain_decimal(raw), F.lit("bad_rate"))


def enforce_schema(flattened_raw: DataFrame) -> DataFrame:
    """Type flattened rows to the fact schema and mark rows breaking required columns.

    Input is :func:`flatten_daily_raw` or :func:`flatten_range_raw`.  A quoted
    plain number such as ``"1.5"`` is accepted.
    """
    return flattened_raw.select(
        "date",
        "base_currency",
        "target_currency",
        "rate",
        rate_reason(F.col("_raw")).alias("reason"),
    )
