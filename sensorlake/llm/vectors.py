"""Embedding vectors as the vector operators take them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """``vector`` in double precision; null if it is null, empty, zero or holds null or non-finite components."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite & F.exists(doubles, lambda x: x != 0), doubles)


def matrix(column) -> np.ndarray:
    """A pandas column of equally long vectors as rows."""
    return np.array(column.tolist(), dtype=np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1."""
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]
