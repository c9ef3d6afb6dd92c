"""Lines of raw delivery files: numbered in delivery order, told apart by what they hold, and typed.

``line_id`` numbers the lines over all files in the order they arrived and ``file_name`` names a line's file, so that
every loaded row can be traced back.  Lines are never dropped silently: each is loaded, skipped as blank or as a header,
a repeat of an earlier line, or rejected with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions.text import decimal_text, int_text, missing_to_null
from ridgeline.operators.clicklog import EVENT_COLUMNS, EVENT_TIME_PATTERN, classify_events
from ridgeline.operators.positions import number_within_groups
from ridgeline.sources.files import CLICK_LOG_FIELDS, LISTING_EVENT_FIELDS, comma_fields, well_quoted

LISTING_COLUMNS = LISTING_EVENT_FIELDS


def numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``line_id, file_name, value``: the lines of text files, numbered from 1 over ``paths`` in the order given.

    The files of a folder or glob count by name.  A file is split among tasks as usual: a line's place comes from where
    its part of the file starts and its order in that part.
    """
    def lines(at: int, path: str) -> DataFrame:
        meta = F.col("_metadata")
        return (spark.read.option("lineSep", "\n").text(path)
                .select("value", F.lit(at).alias("at"), meta["file_path"].alias("file"), meta["file_name"].alias("file_name"),
                        meta["file_block_start"].alias("part"), F.monotonically_increasing_id().alias("line")))

    every = reduce(DataFrame.unionByName, [lines(i, p) for i, p in enumerate(paths)])
    numbered = number_within_groups(every, [], ["at", "file", "part", "line"], "line_id")
    return numbered.select((F.col("line_id") + 1).alias("line_id"), "file_name", "value")


def _body(value: str = "value") -> Column:
    """The line without one carriage return at its end."""
    return F.regexp_replace(F.coalesce(F.col(value), F.lit("")), r"\r\z", "")


def click_lines(lines: DataFrame) -> DataFrame:
    """Every line of tab-separated click-log files: ``line_id, file_name, value, outcome, reason`` and its typed fields.

    ``outcome`` is ``skipped`` for blank lines, ``rejected`` with a ``reason``, or ``accepted``.  A line needs exactly
    the 16 fields, a user id, and values that are valid in the click log; quotes are ordinary text.
    """
    fields = F.split(F.col("body"), "\t", -1)
    raw = (lines.select("line_id", "file_name", "value", _body().alias("body")).withColumn("fields", fields)
           .select("line_id", "file_name", "value", "body", F.size("fields").alias("count"),
                   *[F.get("fields", F.lit(i)).alias(f) for i, f in enumerate(CLICK_LOG_FIELDS)]))
    typed = classify_events(raw, ["line_id", "file_name", "value", "body", "count"])
    blank = F.col("body").rlike(r"\A\s*\z")
    reason = (F.when(blank, None).when(F.col("count") != len(CLICK_LOG_FIELDS), "fields")
              .when(missing_to_null("user_id").isNull(), "user_id").otherwise(F.col("reason")))
    outcome = F.when(blank, "skipped").when(reason.isNotNull(), "rejected").otherwise("accepted")
    return typed.select("line_id", "file_name", "value", outcome.alias("outcome"), reason.alias("reason"), *EVENT_COLUMNS)


def first_of_equal(accepted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Of rows equal in ``columns``, nulls included, the one with the lowest ``line_id``: ``line_id, file_name`` and the columns.

    Copies are merged before the shuffle, and rows are spread by all their columns, so a busy user is no hot spot.
    """
    first = F.min(F.struct("line_id", "file_name")).alias("first")
    return accepted.groupBy(*columns).agg(first).select("first.line_id", "first.file_name", *columns)


def listing_lines(lines: DataFrame) -> DataFrame:
    """Every line of comma-separated listing-event files: ``line_id, file_name, value, outcome, reason`` and its typed fields.

    ``outcome`` is ``skipped`` for blank lines and headers, ``rejected`` with a ``reason`` (``quotes`` or ``fields``),
    or ``accepted``.  Times, years, prices and mileages that don't read as such are null.
    """
    count = len(LISTING_EVENT_FIELDS)
    split = lines.select("line_id", "file_name", "value", _body().alias("body")).withColumn("fields", comma_fields(F.col("body"), count))
    raw = {f: missing_to_null(F.get("fields", F.lit(i))) for i, f in enumerate(LISTING_EVENT_FIELDS)}
    typed = raw | {"event_time": event_time(raw["event_time"]), "year": int_text(raw["year"]), "price": decimal_text(raw["price"]), "mileage": int_text(raw["mileage"])}
    header = F.coalesce(F.col("fields") == F.array(*[F.lit(f) for f in LISTING_EVENT_FIELDS]), F.lit(False))
    skipped = F.col("body").rlike(r"\A\s*\z") | header
    reason = F.when(skipped | F.col("fields").isNotNull(), None).when(well_quoted(F.col("body")), "fields").otherwise("quotes")
    outcome = F.when(skipped, "skipped").when(reason.isNotNull(), "rejected").otherwise("accepted")
    return split.select("line_id", "file_name", "value", outcome.alias("outcome"), reason.alias("reason"), *[c.alias(f) for f, c in typed.items()])


def event_time(text: Column) -> Column:
    """Text written ``yyyy-MM-dd HH:mm:ss`` with up to six decimals as a time, else null."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))
