"""Mergeable moment statistics: n, sum and sum of squares kept as longs.

Mean and population variance are always derived from the three moments with the same formula,
``mean = sum / n`` and ``variance = sum_of_squares / n - mean * mean``, so statistics merged from
partial results equal statistics computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_aggs(x: Column, n_name: str = "session_count", sum_name: str = "total_count",
                sq_name: str = "sum_of_squares") -> list[Column]:
    """Aggregates producing n, sum(x) and sum(x*x) as bigint columns."""
    x = x.cast("bigint")
    return [
        F.count(F.lit(1)).alias(n_name),
        F.sum(x).cast("bigint").alias(sum_name),
        F.sum(x * x).cast("bigint").alias(sq_name),
    ]


def with_mean_variance(df: DataFrame, n_name: str = "session_count", sum_name: str = "total_count",
                       sq_name: str = "sum_of_squares") -> DataFrame:
    """Add ``mean`` and ``variance`` computed from stored moments."""
    mean = F.col(sum_name).cast("double") / F.col(n_name)
    return df.withColumn("mean", mean).withColumn(
        "variance", F.col(sq_name).cast("double") / F.col(n_name) - F.col("mean") * F.col("mean"))
