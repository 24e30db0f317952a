"""Reading embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: Column) -> Column:
    """True for vectors that have a direction: not null, not empty, finite and not all zero."""
    value = embedding.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))


def matrix(values: pd.Series, dtype: type = np.float64) -> np.ndarray:
    """One row per vector; shorter vectors are filled up with zeros, which changes no inner product."""
    rows = [np.asarray(v, dtype) for v in values]
    width = max((len(r) for r in rows), default=0)
    out = np.zeros((len(rows), width), dtype)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component so that nothing overflows."""
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def widen(a: np.ndarray, width: int) -> np.ndarray:
    """``a`` with zero columns up to ``width``."""
    return np.pad(a, ((0, 0), (0, max(0, width - a.shape[1]))))


def vectors_of(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, v) of the vectors that take part."""
    return table.where(usable(F.col(vector_column))).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("v")
    )
