"""Bounded samples for training on the Spark driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def take_sample(rows: DataFrame, size: int, most: int, *by: str | Column) -> list[Row]:
    """At most ``most`` of ``rows``, picked by a hash of ``by``; ``size`` is the number of rows there are.

    Tasks leave out the others before anything is sent, so what reaches the driver doesn't grow with their number.
    Up to ``most`` rows are all taken; of more, about nine tenths of ``most``.
    """
    share = 1.0 if size <= most else 0.9 * most / size
    return rows.filter(F.pmod(F.xxhash64(*by), F.lit(1 << 32)) < int(share * (1 << 32))).limit(most).collect()
