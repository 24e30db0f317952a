"""Conversion of amounts at the latest known quote."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_quotes(rates: DataFrame, base: str) -> DataFrame:
    """(currency, date, rate): the lowest positive quote of each currency on each day in ``base``."""
    own = rates.where((F.col("base_currency") == base) & (F.col("rate") > 0))
    return own.groupBy(F.col("target_currency").alias("currency"), "date").agg(F.min("rate").alias("rate"))


def convert_totals(invoices: DataFrame, rates: DataFrame, into: str = "EUR") -> DataFrame:
    """``invoices`` with rate_date and amount, at the latest quote on or before each invoice date.

    ``invoices`` has invoice_date, currency and total.  A currency's rate on a
    date is the lowest positive quote of base ``into``.  Amounts already in
    ``into`` need no quote.  Without a date or an earlier quote both new
    columns are null.  Quotes are first carried forward to the distinct invoice
    dates, so the join back is on equal keys and its small side is bounded by
    currencies times days.
    """
    quotes = daily_quotes(rates, into).select(
        "currency", F.col("date").alias("invoice_date"), F.col("rate").alias("_rate"), F.col("date").alias("_quoted")
    )
    asked = invoices.where("invoice_date is not null and currency is not null").select("currency", "invoice_date")
    days = asked.distinct().join(quotes, ["currency", "invoice_date"], "full")
    until = Window.partitionBy("currency").orderBy("invoice_date")
    known = days.select(
        "currency",
        "invoice_date",
        F.last("_rate", ignorenulls=True).over(until).alias("_rate"),
        F.last("_quoted", ignorenulls=True).over(until).alias("_quoted"),
    )
    own = F.coalesce(F.col("currency") == into, F.lit(False)) & F.col("invoice_date").isNotNull()
    return (
        invoices.join(known, ["currency", "invoice_date"], "left")
        .withColumn("rate_date", F.when(own, F.col("invoice_date")).otherwise(F.col("_quoted")))
        .withColumn("amount", F.when(own, F.col("total")).otherwise(F.col("total") / F.col("_rate")))
        .drop("_rate", "_quoted")
    )


def value_at_risk(
    positions: DataFrame, rates: DataFrame, currencies: Sequence[str], into: str = "EUR", share: int = 100
) -> DataFrame:
    """How much each owner's positions could lose from one quote day to the next, judged by all past moves.

    ``positions`` has owner, currency (one of ``currencies`` or ``into``) and
    total.  Quote days are those on which all ``currencies`` have a rate.  Every
    move between two of them is applied to the latest rates.  Returns owner,
    exposure (the worth now), n_scenarios and value_at_risk: the loss that one
    in ``share`` scenarios exceeds.  Fewer than two quote days give no rows.
    """
    quoted = daily_quotes(rates, into).where(F.col("currency").isin(*currencies))
    days = quoted.groupBy("date").agg(F.map_from_entries(F.collect_list(F.struct("currency", "rate"))).alias("r"))
    days = days.where(F.size("r") == len(currencies)).select("date", *[F.col("r")[c].alias(c) for c in currencies])
    # One row for each day of the calendar, however many quotes there are.
    table = days.toPandas().sort_values("date")[list(currencies)].to_numpy(float)
    worth = {c: 1 / r for c, r in zip(currencies, table[-1], strict=True)} if len(table) else {}
    moves = 1 - table[:-1] / table[1:]
    n = len(moves)

    @F.pandas_udf("double")
    def loss(exposures: pd.Series) -> pd.Series:
        out = []
        for start in range(0, len(exposures), 1000):
            losses = np.stack(exposures[start : start + 1000]) @ moves.T
            out.append(np.partition(losses, n - 1 - n // share, axis=1)[:, n - 1 - n // share])
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    each = [F.sum(F.when(F.col("currency") == c, F.col("total")).otherwise(0.0)) * F.lit(worth.get(c, 0.0)) for c in currencies]
    own = F.sum(F.when(F.col("currency") == into, F.col("total")).otherwise(0.0))
    found = positions.where(F.lit(n > 0)).groupBy("owner").agg(F.array(*each).alias("_e"), own.alias("_own"))
    exposure = F.aggregate("_e", F.col("_own"), lambda a, b: a + b)
    return found.select(
        "owner", exposure.alias("exposure"), F.lit(n).cast("long").alias("n_scenarios"), loss("_e").alias("value_at_risk")
    )
