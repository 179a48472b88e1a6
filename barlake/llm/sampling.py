"""Samples of a bounded size that every run draws alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 40


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows of `df`, chosen by a hash of `key`; all of a smaller table.

    Each row decides for itself, so nothing is sorted or gathered.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit(key), key), F.lit(_STEPS)) < int(rows / total * _STEPS))
