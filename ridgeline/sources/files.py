"""Readers for the delimited and line-oriented raw files the jobs receive.

Every field of a delimited source is read as text with a fixed schema: nothing is inferred, so a
malformed value never changes a column's type and typing happens in the operators, where bad rows can
be quarantined instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field order of the headerless, tab-separated click log.
CLICK_LOG_FIELDS = (
    "user_id", "event_type", "event_timestamp", "city", "vin", "vehicle_condition", "year", "make",
    "model", "trim", "body_style", "cab_style", "price", "mileage", "free_carfax_report", "features",
)

# Field order of the headerless marketplace view files.
IMPRESSION_FIELDS = ("vin", "impression_type", "count")

# Field order of the listing-event CSV (its header line is read as an ordinary row).
LISTING_EVENT_FIELDS = (
    "user_id", "event", "event_time", "vin", "condition", "year", "make", "model", "price", "mileage",
)


def text_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def _paths(paths: str | Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        return [p for p in paths.split(",") if p]
    return list(paths)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``value``) of one or more text files, folders or globs."""
    return spark.read.text(_paths(paths))


def _read_delimited(spark: SparkSession, paths, fields, sep: str) -> DataFrame:
    return (spark.read.schema(text_schema(fields))
            .option("sep", sep)
            .option("header", "false")
            .option("quote", "\u0000")
            .option("escape", "\u0000")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .csv(_paths(paths)))


def read_click_log(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The headerless, unquoted 16-field tab-separated click log, every field as text."""
    return _read_delimited(spark, paths, CLICK_LOG_FIELDS, "\t")


def read_impressions(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headerless ``vin,impression_type,count`` view files, every field as text."""
    return _read_delimited(spark, paths, IMPRESSION_FIELDS, ",")


# One comma-separated field with the comma before it.  Repetitions are possessive, so that long lines need no deep recursion.
_FIELD = r',("(?:[^"]|"")*+"|[^,"][^,]*+|)'


def well_quoted(line: Column) -> Column:
    """Whether every field that starts with a double quote ends with one, followed by a comma or the line's end."""
    return F.concat(F.lit(","), line).rlike(rf"\A(?:{_FIELD})*+\z")


def comma_fields(line: Column, count: int) -> Column:
    """The fields of a comma-separated line, or null if it is not well quoted or has not exactly ``count`` fields.

    A field in double quotes may hold commas, and a doubled quote in it is one quote.  Elsewhere quotes are text.
    """
    led = F.concat(F.lit(","), line)
    fields = F.transform(F.regexp_extract_all(led, F.lit(_FIELD), F.lit(1)), lambda f: F.when(
        f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))
    return F.when(led.rlike(rf"\A(?:{_FIELD}){{{count}}}\z"), fields)


def read_listing_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The well-formed lines of listing-event CSV files by position, every field as text, quotes resolved.

    Header lines arrive as rows and are dropped by typing; empty lines and lines with other than ten fields are left
    out.  ``ridgeline.plans.files`` sets those aside and numbers the lines.
    """
    fields = read_lines(spark, paths).select(comma_fields(F.col("value"), len(LISTING_EVENT_FIELDS)).alias("fields"))
    return fields.filter("fields is not null").select(*[F.col("fields")[i].alias(f) for i, f in enumerate(LISTING_EVENT_FIELDS)])
