"""Profiles of the raw click log: value frequencies per field and feature frequencies per position.

Both count every raw row, repeats included, and are plain grouped counts with map-side partial
aggregation, so a field dominated by one value (or a crawler's rows) costs one combined row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Low-cardinality raw fields that the field profile covers.
PROFILED_FIELDS = ("event_type", "city", "vehicle_condition", "year", "make", "model", "trim", "body_style",
                   "cab_style", "free_carfax_report")


def field_values(raw: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """One row per (raw row, field): ``field, value``; empty and missing values read as ``null``."""
    norm = [F.coalesce(F.when(F.col(f) != "", F.col(f)), F.lit("null")).alias(f) for f in fields]
    return raw.select(*norm).unpivot([], list(fields), "field", "value")


def field_value_counts(raw: DataFrame, fields: Sequence[str] = PROFILED_FIELDS) -> DataFrame:
    """``field, value, count`` over every raw row."""
    return field_values(raw, fields).groupBy("field", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def feature_pieces(raw: DataFrame) -> DataFrame:
    """``position, feature`` for each piece of each raw features list.

    Lists are split on colons with trailing empty pieces dropped (inner empty pieces keep their
    position).  Missing lists and lists whose first piece is ``null`` are skipped.
    """
    trimmed = F.regexp_replace(F.col("features"), ":+$", "")
    pieces = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ":"))
    rows = raw.select(pieces.alias("p")).filter(
        F.col("p").isNotNull() & (F.size("p") > 0) & (F.get(F.col("p"), 0) != "null"))
    return rows.select(F.posexplode("p").alias("position", "feature")).withColumn(
        "position", F.col("position").cast("int"))


def feature_position_counts(raw: DataFrame) -> DataFrame:
    """``position, feature, count`` over every raw row."""
    return feature_pieces(raw).groupBy("position", "feature").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
