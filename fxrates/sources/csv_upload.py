"""Hand-made CSV uploads, one row per physical line, parsed with built-in expressions.

Each upload is one CSV file.  Its first line is the header: a leading
byte-order mark is dropped and column names are matched to the fact columns
ignoring case, so column order may vary and extra columns are ignored.
Fields follow standard CSV quoting (a quoted field may hold commas and loses
its quotes; ``""`` inside it is a quote; text after a closing quote stays).  Values are otherwise kept exactly as
written.  A data line is rejected with the first reason that applies:
``missing_column``, ``bad_shape``, ``missing_value``, ``bad_date``, ``bad_rate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.functions.dates import parse_iso_date
from fxrates.functions.json import PLAIN_DECIMAL
from fxrates.schemas import RATE_COLUMNS

_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"([^,]*+)'
# One CSV field with the comma that ends it: a quoted part and what follows it, or no quotes.
_FIELD = rf"({_QUOTED}|[^,]*+),"


def _unquote(field: Column) -> Column:
    whole = rf"\A{_QUOTED}\z"
    inner = F.regexp_replace(F.regexp_extract(field, whole, 1), '""', '"')
    return F.when(field.rlike(whole), F.concat(inner, F.regexp_extract(field, whole, 2))).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line, unquoted."""
    return F.transform(F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1), _unquote)


def _headers(lines: DataFrame) -> DataFrame:
    header_line = F.regexp_replace(F.col("line"), r"^\uFEFF", "")
    names = F.transform(split_csv_line(header_line), lambda n: F.lower(n))
    first = lines.where(F.col("line_no") == 1).groupBy("upload_id").agg(F.first("line").alias("line"))
    return first.select(
        "upload_id",
        F.size(names).alias("_width"),
        *[F.array_position(names, c).cast("int").alias(f"_pos_{c}") for c in RATE_COLUMNS],
    )


def parse_upload_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed values and rejection reason (null if accepted)."""
    data = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    joined = data.join(_headers(lines), "upload_id", "left").withColumn("_fields", split_csv_line(F.col("line")))
    value = {c: F.when(F.col(f"_pos_{c}") > 0, F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}"))) for c in RATE_COLUMNS}
    missing_column = F.col("_width").isNull()
    for c in RATE_COLUMNS:
        missing_column = missing_column | (F.col(f"_pos_{c}") == 0)
    bad_shape = F.size("_fields") != F.col("_width")
    missing_value = F.lit(False)
    for c in RATE_COLUMNS:
        missing_value = missing_value | F.coalesce(value[c] == "", F.lit(True))
    date = parse_iso_date(value["date"])
    rate_ok = value["rate"].rlike(PLAIN_DECIMAL)
    reason = (
        F.when(missing_column, F.lit("missing_column"))
        .when(bad_shape, F.lit("bad_shape"))
        .when(missing_value, F.lit("missing_value"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(~rate_ok, F.lit("bad_rate"))
    )
    return joined.select(
        "upload_id",
        "line_no",
        "line",
        F.when(~missing_column, date).alias("date"),
        F.when(~missing_column, value["base_currency"]).alias("base_currency"),
        F.when(~missing_column, value["target_currency"]).alias("target_currency"),
        F.when(~missing_column & rate_ok, value["rate"].try_cast("double")).alias("rate"),
        reason.alias("reason"),
    )


def csv_rates_load(lines: DataFrame) -> DataFrame:
    """Accepted upload lines typed to the fact schema, keyed by (upload, line)."""
    return parse_upload_lines(lines).where(F.col("reason").isNull()).select(
        "upload_id", "line_no", *RATE_COLUMNS
    )


def csv_upload_rejects(lines: DataFrame) -> DataFrame:
    """Rejected upload lines, unchanged, with the first failing reason."""
    return parse_upload_lines(lines).where(F.col("reason").isNotNull()).select(
        "upload_id", "line_no", "line", "reason"
    )
