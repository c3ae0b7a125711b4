"""A fixed-size bitmap of 64-bit ids, built by Spark and small enough for every task.

It may name ids that it was not built from, so what passes it is joined exactly later on.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
PART = 1 << 15


def bitmap_of(ids: DataFrame, column: str) -> np.ndarray:
    """BITS bits in bytes, with the bit of each value of ``column`` set. The size doesn't depend on the input."""
    bit = F.col(column).bitwiseAND(F.lit(BITS - 1))
    parts = (ids.select(bit.alias("bit")).distinct().groupBy(F.floor(F.col("bit") / PART).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("bit") % PART).alias("bits")).collect())
    packed = np.zeros((BITS // PART, PART // 8), np.uint8)
    for x in parts:
        packed[x["part"]] = np.frombuffer(x["bits"], np.uint8)
    return packed.reshape(-1)


def marked(bitmap: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each id's bit is set."""
    bit = ids.view(np.int64) & (BITS - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def is_marked(bitmap: np.ndarray) -> Callable[[str], Column]:
    """:func:`marked` for a column: true for every id that the bitmap was built from, and for few others."""

    @F.pandas_udf("boolean")
    def run(ids: pd.Series) -> pd.Series:
        return pd.Series(marked(bitmap, ids.to_numpy()))

    return run
