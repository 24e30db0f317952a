"""Reports over the fact table against their expected-result SQL, on two data sets."""

import pytest

from fxrates.operators import marts, quality, series
from fxrates.plans import runs
from tests.oracle import assert_matches_sql

def _date_desc(r):
    return (-r["date"].toordinal(), r["target_currency"], r["base_currency"], r["rate"])


def _avg_desc(r):
    return (-r["avg_rate"], r["target_currency"])


CASES = [
    ("stage_rates", marts.STAGE_RATES_SQL, None),
    ("scan_rates_table", marts.STAGE_RATES_SQL, None),
    ("materialize_view", marts.STAGE_RATES_SQL, None),
    ("materialize_table", marts.RATES_BY_CURRENCY_SQL, _avg_desc),
    ("rates_moving_avg", marts.RATES_MOVING_AVG_SQL, None),
    ("rates_moving_avg_by_series", marts.RATES_MOVING_AVG_BY_SERIES_SQL, None),
    ("sort_by_date_desc", marts.SORT_BY_DATE_DESC_SQL, _date_desc),
    ("rates_by_currency", marts.RATES_BY_CURRENCY_SQL, _avg_desc),
    ("sort_by_avg_rate_desc", marts.RATES_BY_CURRENCY_SQL, _avg_desc),
    ("rates_by_series", marts.RATES_BY_SERIES_SQL, None),
    ("currency_distribution", marts.CURRENCY_DISTRIBUTION_SQL, None),
    ("rate_evolution", marts.RATE_EVOLUTION_SQL, None),
    ("rate_candles", marts.RATE_CANDLES_SQL, None),
    ("daily_returns", series.DAILY_RETURNS_SQL, None),
    ("rate_spikes", series.RATE_SPIKES_SQL, None),
    ("rolling_volatility", series.ROLLING_VOLATILITY_SQL, None),
    ("year_over_year_change", series.YEAR_OVER_YEAR_CHANGE_SQL, None),
    ("current_rates", series.CURRENT_RATES_SQL, None),
    ("rate_history_percentile", series.RATE_HISTORY_PERCENTILE_SQL, None),
    ("fill_forward_calendar", series.FILL_FORWARD_CALENDAR_SQL, None),
    ("stale_series", series.STALE_SERIES_SQL, None),
    ("currency_divergence", series.CURRENCY_DIVERGENCE_SQL, None),
    ("rate_forecast_ar1", series.RATE_FORECAST_AR1_SQL, None),
    ("currency_return_correlation", series.CURRENCY_RETURN_CORRELATION_SQL, None),
    ("missing_weekdays", series.MISSING_WEEKDAYS_SQL, None),
    ("data_quality_checks", quality.DATA_QUALITY_CHECKS_SQL, None),
    ("duplicate_rows_report", quality.DUPLICATE_ROWS_REPORT_SQL, None),
    ("conflicting_quotes", quality.CONFLICTING_QUOTES_SQL, None),
    ("weekend_relabels", quality.WEEKEND_RELABELS_SQL, None),
    ("base_mix_report", quality.BASE_MIX_REPORT_SQL, None),
    ("backfill_gap_ranges", quality.BACKFILL_GAP_RANGES_SQL, None),
    ("inverse_quote_mismatch", quality.INVERSE_QUOTE_MISMATCH_SQL, None),
    ("base_coverage_by_month", quality.BASE_COVERAGE_BY_MONTH_SQL, None),
]


@pytest.mark.parametrize("name,sql,order_key", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_dir, name, sql, order_key):
    df = getattr(runs, name)(spark, data_dir)
    assert_matches_sql(df, data_dir, sql, order_key=order_key, context=name)


@pytest.mark.parametrize("series,sql", [
    (marts.TARGET_SERIES, marts.RATES_MOVING_AVG_SQL),
    (marts.PAIR_SERIES, marts.RATES_MOVING_AVG_BY_SERIES_SQL),
])
def test_moving_avg_with_small_buckets(spark, data_dir, series, sql):
    """Buckets of a few rows force many bucket edges; halos must keep every frame whole."""
    from fxrates.sources.tables import read_rates

    df = marts.rates_moving_avg(read_rates(spark, data_dir), series=series, bucket_rows=9)
    assert_matches_sql(df, data_dir, sql, context="small buckets")


def test_inverse_quote_mismatch_on_built_rows(spark):
    """Rows made up for this test: a consistent pair, a unit error, duplicates and a non-positive quote."""
    import datetime as dt

    d1, d2 = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    rows = [
        (d1, "EUR", "USD", 1.25), (d1, "USD", "EUR", 0.8),        # consistent: 1.25 * 0.8 = 1
        (d1, "EUR", "JPY", 160.0), (d1, "JPY", "EUR", 6.25),      # unit error: 160 * 6.25 - 1 = 999
        (d1, "EUR", "JPY", 170.0),                                 # a second quote; the lowest (160) counts
        (d2, "AAA1", "BBB2", 2.0), (d2, "BBB2", "AAA1", 0.502),   # 0.4% off: within tolerance
        (d2, "AAA1", "CCC3", 2.0), (d2, "CCC3", "AAA1", -0.5),    # non-positive quote is ignored
        (d2, "usd", "EUR", 1.0), (d2, "EUR", "USD", 2.0),          # codes compare exactly: no pair
    ]
    df = spark.createDataFrame(rows, "date date, base_currency string, target_currency string, rate double")
    got = [tuple(r) for r in quality.inverse_quote_mismatch(df).collect()]
    assert got == [(d1, "EUR", "JPY", 160.0, 6.25, 999.0)]


def test_distribution_totals(spark, data_dir):
    rows = runs.currency_distribution(spark, data_dir).collect()
    n = spark.read.parquet(f"{data_dir}/exchange_rates.parquet").count()
    assert sum(r["total_records"] for r in rows) == n
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9
    summary = runs.rates_by_currency(spark, data_dir).collect()
    assert sum(r["total_records"] for r in summary) == n
