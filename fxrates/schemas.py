"""Schemas of the stored tables and of the derived results.

All tables are read with an explicit schema: inferring JSON or CSV would turn
currency codes and dates into struct fields and silently change types.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fact table: one quote per row, "units of target for one unit of base".
RATES = StructType(
    [
        StructField("date", DateType()),
        StructField("base_currency", StringType()),
        StructField("target_currency", StringType()),
        StructField("rate", DoubleType()),
    ]
)
RATE_COLUMNS = [f.name for f in RATES.fields]

# Archive of scheduled daily fetches, one object per run date and base.
DAILY_RESPONSES = StructType(
    [
        StructField("ds", DateType()),
        StructField("requested_base", StringType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# Archive of backfill fetches, one object per request chunk.
RANGE_RESPONSES = StructType(
    [
        StructField("request_id", LongType()),
        StructField("chunk", IntegerType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# Backfill requests as typed by operators; dates are still text.
BACKFILL_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("base_currency", StringType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

# Hand-made CSV uploads, one row per physical line.
UPLOAD_LINES = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "exchange_rates": RATES,
    "daily_responses": DAILY_RESPONSES,
    "range_responses": RANGE_RESPONSES,
    "backfill_requests": BACKFILL_REQUESTS,
    "upload_lines": UPLOAD_LINES,
}

# The provider's default base currency.
DEFAULT_BASE = "EUR"
