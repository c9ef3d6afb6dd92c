"""Per-user, per-city session jobs over the raw click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path
from ridgeline.functions.hashing import java_string_hash
from ridgeline.functions.text import missing_to_null
from ridgeline.operators.city_sessions import (
    DEFAULT_BUCKETS, DEFAULT_SEED, DEFAULT_SHOWER_RATE, city_events, city_session_arrays, city_session_flags,
    session_counts, shower_kept, with_city_bucket)
from ridgeline.operators.sessions import SUBMIT_ACTIONS
from ridgeline.plans.clicklog import load_distinct_events
from ridgeline.sources.tables import read_table


def _city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_events(read_table(spark, data_dir, "click_log"))


def city_hash_buckets(spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Every distinct city (null included) with its Java string hash and bucket."""
    cities = read_table(spark, data_dir, "click_log").select(missing_to_null(F.col("city")).alias("city")).distinct()
    return with_city_bucket(cities.withColumn("hash", java_string_hash(F.col("city"))), buckets)


def city_shower_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user_id, city) session: distinct events and the strict shower flag."""
    return city_session_flags(_city_events(spark, data_dir))


def shower_sample(spark: SparkSession, data_dir: str, rate: int = DEFAULT_SHOWER_RATE, seed: int = DEFAULT_SEED
                  ) -> DataFrame:
    """Every non-shower city session and a reproducible ``rate`` percent of showers."""
    flags = city_session_flags(_city_events(spark, data_dir))
    return flags.filter(shower_kept(F.col("is_shower"), rate, seed)).select("user_id", "city", "is_shower")


def city_session_counts(spark: SparkSession, data_dir: str, rate: int = DEFAULT_SHOWER_RATE,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Audit of the city-session job: events before and after sampling, sessions, showers, dropped."""
    return session_counts(city_session_flags(_city_events(spark, data_dir)), rate, seed)


def city_sessions_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      rate: int = DEFAULT_SHOWER_RATE, seed: int = DEFAULT_SEED, buckets: int = DEFAULT_BUCKETS
                      ) -> DataFrame:
    """City sessions with showers sampled, placed in hash buckets of the city.

    Writes ``sessions/bucket=<b>/`` text lines ``((user_id,city),[<type:subtype,time,vin>, ...])``,
    each bucket's part files ordered by user id as text and then city, and ``counts/`` with the audit row.
    Returns the kept sessions: ``user_id, city, is_shower, bucket, events``.
    """
    out = output_dir or scratch_path(spark, "city_sessions")
    events = _city_events(spark, data_dir)
    session_counts(city_session_flags(events), rate, seed).write.mode("errorifexists").parquet(f"{out}/counts")
    kept = with_city_bucket(city_session_arrays(events).filter(shower_kept(F.col("is_shower"), rate, seed)), buckets)
    kept = kept.select("user_id", "city", "is_shower", "bucket", "events").checkpoint(eager=True)
    rendered = F.concat(
        F.lit("[<"),
        F.array_join(F.transform("events", lambda e: F.concat_ws(
            ",", F.concat_ws(":", F.coalesce(e["event_type"], F.lit("null")),
                             F.coalesce(e["event_subtype"], F.lit("null"))),
            F.coalesce(e["event_time"], F.lit("null")), F.coalesce(e["vin"], F.lit("null")))), ">, <"),
        F.lit(">]"))
    line = F.concat(F.lit("(("), F.col("user_id"), F.lit(","), F.coalesce(F.col("city"), F.lit("null")),
                    F.lit("),"), rendered, F.lit(")"))
    # Range-partitioned on (bucket, user_id, city): every bucket is written by as many tasks as its size
    # needs, and its part files, read in name order, follow user id as text, then city.
    order = [F.col("bucket"), F.col("user_id").asc_nulls_first(), F.col("city").asc_nulls_first()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (kept.select("bucket", "user_id", "city", line.alias("value"))
     .repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .select("bucket", "value")
     .write.mode("errorifexists").partitionBy("bucket").text(f"{out}/sessions"))
    return kept


def city_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: per-user city sessions (of distinct valid events) in each of the five classes."""
    ev = load_distinct_events(spark, data_dir)
    t, s = F.col("event_type"), F.col("event_subtype")
    per_session = ev.groupBy("user_id", "city").agg(
        F.bool_or(t.isin(*SUBMIT_ACTIONS) & (s == "CONTACT_FORM")).alias("_submit"),
        F.bool_or(t == "CLICK").alias("_click"),
        F.bool_or(t.isin("SHOW", "DISPLAY")).alias("_show"),
        F.bool_or(t == "VISIT").alias("_visit"))
    cls = (F.when(F.col("_submit"), "submitter").when(F.col("_click"), "clicker")
           .when(F.col("_show"), "shower").when(F.col("_visit"), "visitor").otherwise("other"))
    return per_session.groupBy("city", cls.alias("session_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"))



def city_bucket_balance(spark: SparkSession, data_dir: str, rate: int = DEFAULT_SHOWER_RATE,
                        seed: int = DEFAULT_SEED, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per city hash bucket: cities, city sessions and their events before and after shower sampling,
    to check how evenly the bucket outputs of the city-session job are filled."""
    flags = with_city_bucket(city_session_flags(_city_events(spark, data_dir)), buckets)
    kept = shower_kept(F.col("is_shower"), rate, seed)
    return flags.groupBy("bucket").agg(
        (F.count_distinct("city") + F.max(F.col("city").isNull().cast("int"))).cast("bigint").alias("cities"),
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if(kept).cast("bigint").alias("kept_sessions"),
        F.sum("event_count").cast("bigint").alias("events"),
        F.sum(F.when(kept, F.col("event_count")).otherwise(0)).cast("bigint").alias("kept_events"))
