"""Per-user, per-city sessions of the raw click log, the strict shower flag and shower sampling.

These sessions are built from the raw text without validation: the event type is split at its first
space into type and subtype with the spelling kept, and the time stays text.  The strict shower rule
differs from the session classes on purpose: a ``show contact form`` event makes a session *not* a
shower here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.hashing import hash_bucket, sampled
from ridgeline.functions.text import missing_to_null

CITY_EVENT_KEY = ("user_id", "city", "event_type", "event_subtype", "event_time", "vin")
DEFAULT_SHOWER_RATE = 10
DEFAULT_SEED = 42
DEFAULT_BUCKETS = 6


def city_events(raw: DataFrame) -> DataFrame:
    """Distinct unvalidated four-field events keyed by user and city (empty or null city is null)."""
    raw_type = F.col("event_type")
    pos = F.instr(raw_type, " ")
    event_type = F.when(pos > 0, F.substring_index(raw_type, " ", 1)).otherwise(raw_type)
    subtype = F.when(pos > 0, F.expr("substring(event_type, instr(event_type, ' ') + 1)"))
    return raw.select(
        "user_id",
        missing_to_null(F.col("city")).alias("city"),
        event_type.alias("event_type"),
        subtype.alias("event_subtype"),
        F.col("event_timestamp").alias("event_time"),
        "vin",
    ).distinct()


def _is_show(t: Column) -> Column:
    return F.lower(t).isin("show", "display")


def _is_click(t: Column) -> Column:
    return F.lower(t) == "click"


def _is_contact_form(s: Column) -> Column:
    return F.lower(s) == "contact form"


def city_session_flags(events: DataFrame) -> DataFrame:
    """One row per (user_id, city): ``event_count`` and the strict ``is_shower`` flag.

    A plain aggregate (no arrays), so a hot user's events are pre-aggregated on the map side.
    """
    agg = events.groupBy("user_id", "city").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.bool_or(_is_show(F.col("event_type"))), F.lit(False)).alias("_show"),
        F.coalesce(F.bool_or(_is_click(F.col("event_type"))), F.lit(False)).alias("_click"),
        F.coalesce(F.bool_or(_is_contact_form(F.col("event_subtype"))), F.lit(False)).alias("_form"))
    return agg.select("user_id", "city", F.col("event_count").cast("bigint"),
                      (F.col("_show") & ~F.col("_click") & ~F.col("_form")).alias("is_shower"))


def shower_kept(is_shower: Column, rate: int = DEFAULT_SHOWER_RATE, seed: int = DEFAULT_SEED) -> Column:
    """Keep every non-shower session and a reproducible ``rate`` percent of showers."""
    return ~is_shower | sampled(rate, seed, F.col("user_id"), F.col("city"))


def city_session_arrays(events: DataFrame) -> DataFrame:
    """Sessions per (user_id, city) with events ordered by time, type, subtype and VIN, nulls first."""
    order_struct = F.struct("event_time", "event_type", "event_subtype", "vin")
    return (events.groupBy("user_id", "city")
            .agg(F.sort_array(F.collect_list(order_struct)).alias("_ev"),
                 F.coalesce(F.bool_or(_is_show(F.col("event_type"))), F.lit(False)).alias("_show"),
                 F.coalesce(F.bool_or(_is_click(F.col("event_type"))), F.lit(False)).alias("_click"),
                 F.coalesce(F.bool_or(_is_contact_form(F.col("event_subtype"))), F.lit(False)).alias("_form"))
            .select("user_id", "city",
                    (F.col("_show") & ~F.col("_click") & ~F.col("_form")).alias("is_shower"),
                    F.transform("_ev", lambda e: F.struct(
                        e["event_type"].alias("event_type"), e["event_subtype"].alias("event_subtype"),
                        e["event_time"].alias("event_time"), e["vin"].alias("vin"))).alias("events")))


def with_city_bucket(df: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``bucket`` = abs(Java hash of city) % buckets (null city hashed as the text ``null``)."""
    return df.withColumn("bucket", hash_bucket(F.col("city"), buckets))


def session_counts(flags: DataFrame, rate: int = DEFAULT_SHOWER_RATE, seed: int = DEFAULT_SEED) -> DataFrame:
    """Audit row: events before and after shower sampling, sessions, showers and showers dropped."""
    kept = shower_kept(F.col("is_shower"), rate, seed)
    return flags.agg(
        F.coalesce(F.sum("event_count"), F.lit(0)).cast("bigint").alias("events_before"),
        F.coalesce(F.sum(F.when(kept, F.col("event_count")).otherwise(0)), F.lit(0)).cast("bigint")
        .alias("events_after"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(F.col("is_shower")).cast("bigint").alias("showers"),
        F.count_if(F.col("is_shower") & ~kept).cast("bigint").alias("showers_dropped"))
