"""The forecast backtest and the consistent dollar values against numpy."""

import datetime as dt
import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from fxrates.operators import series

RATES = "date date, base_currency string, target_currency string, rate double"
START = dt.date(2024, 1, 1)


def test_backtest_uses_earlier_pairs_only(spark):
    rng = random.Random(5)
    rates = [round(rng.uniform(1, 2), 4) for _ in range(45)]
    rows = [(START + dt.timedelta(days=i), "EUR", "SEK", r) for i, r in enumerate(rates)]
    rows += [(START + dt.timedelta(days=i), "EUR", "DKK", 7.5) for i in range(40)]
    rows += [(START + dt.timedelta(days=i), "EUR", "NOK", 11.0) for i in range(20)]
    got = {r.target_currency: r for r in series.forecast_backtest(spark.createDataFrame(rows, RATES)).collect()}

    ret = np.array(rates[1:]) / np.array(rates[:-1]) - 1
    errors, moves = [], []
    for i in range(31, len(ret)):
        b, a = np.polyfit(ret[: i - 1], ret[1:i], 1)
        errors.append(abs(a + b * ret[i - 1] - ret[i]))
        moves.append(abs(ret[i]))
    assert set(got) == {"SEK", "DKK"}
    assert got["SEK"].n_forecasts == len(errors)
    assert got["SEK"].model_mae == pytest.approx(np.mean(errors))
    assert got["SEK"].naive_mae == pytest.approx(np.mean(moves))
    assert (got["DKK"].n_forecasts, got["DKK"].model_mae) == (8, 0.0)
