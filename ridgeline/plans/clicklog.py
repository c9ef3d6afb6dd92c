"""Jobs over the raw click log: typing, quarantine, de-duplication, profiles and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import scratch_path
from ridgeline.operators.clicklog import dedup_events, parse_events, quarantine, quarantine_reason_counts as reason_counts
from ridgeline.operators.positions import number_within_groups
from ridgeline.operators.profiles import feature_position_counts, field_value_counts
from ridgeline.sources.sinks import write_key_value_text
from ridgeline.sources.tables import read_table


def load_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


def load_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(load_click_log(spark, data_dir))


def load_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_events(load_typed_events(spark, data_dir))


def parse_click_events(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Valid click-log rows typed as events, one per valid line (repeats kept); the others are written aside with
    the rule they break."""
    raw = load_click_log(spark, data_dir)
    quarantine(raw).write.mode("errorifexists").parquet(output_dir or scratch_path(spark, "click_log_rejects"))
    return parse_events(raw)


def click_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected click-log rows, unchanged, with the first validation rule each breaks."""
    return quarantine(load_click_log(spark, data_dir))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected click-log rows per broken rule and per day, to watch the feed's quality over time."""
    return reason_counts(load_click_log(spark, data_dir))


def dedup_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct typed click events (all 17 columns compared)."""
    return load_distinct_events(spark, data_dir)


def click_field_profile_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Value frequencies of ten low-cardinality raw fields; writes ``field:value<TAB>count`` lines."""
    counts = field_value_counts(load_click_log(spark, data_dir))
    out = output_dir or scratch_path(spark, "click_field_profile")
    write_key_value_text(counts, F.concat_ws(":", "field", "value"), ["count"], out)
    return counts


def feature_position_profile_job(spark: SparkSession, data_dir: str, output_dir: str | None = None
                                 ) -> DataFrame:
    """Feature frequencies by position in the raw list; writes ``position:feature<TAB>count`` lines."""
    counts = feature_position_counts(load_click_log(spark, data_dir))
    out = output_dir or scratch_path(spark, "feature_position_profile")
    write_key_value_text(counts, F.concat_ws(":", F.col("position").cast("string"), "feature"), ["count"], out)
    return counts


def daily_active_users_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and distinct events per calendar day of the event and city."""
    ev = load_distinct_events(spark, data_dir).withColumn("day", F.to_date("event_time"))
    return _events_and_users(ev, ["day", "city"]).select("day", "city", "users", "events")


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and users per clock hour, event type and subtype."""
    return hourly_counts(load_distinct_events(spark, data_dir))


def _events_and_users(events: DataFrame, keys: list[str]) -> DataFrame:
    """Events and distinct users per ``keys``, as two plain aggregates (per user, then per key) instead
    of a distinct count, so both steps combine map-side."""
    per_user = events.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("events"),
                                       F.count(F.lit(1)).cast("bigint").alias("users"))


def hourly_counts(distinct: DataFrame) -> DataFrame:
    """Distinct events and users per clock hour, event type and subtype of distinct typed events."""
    ev = distinct.withColumn("hour_start", F.expr(
        "cast(to_date(event_time) as timestamp_ntz) + make_dt_interval(0, hour(event_time))"))
    return _events_and_users(ev, ["hour_start", "event_type", "event_subtype"])


def make_model_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per make and model: events, users, VINs, users who sent a contact form and their share."""
    ev = load_distinct_events(spark, data_dir)
    contact = F.col("event_type").isin("CHANGE", "EDIT", "SUBMIT") & (F.col("event_subtype") == "CONTACT_FORM")
    keys = ["make", "model"]
    # Per user first (events and whether they sent a contact form), then per make and model; VINs are
    # counted the same way.  Plain aggregates combine map-side, unlike several distinct counts.
    per_user = ev.groupBy(*keys, "user_id").agg(F.count(F.lit(1)).alias("_n"), F.bool_or(contact).alias("_c"))
    users = per_user.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("events"),
                                        F.count(F.lit(1)).cast("bigint").alias("users"),
                                        F.count_if("_c").cast("bigint").alias("contact_users"))
    vins = (ev.filter(F.col("vin").isNotNull()).select(*keys, "vin").distinct()
            .groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("vins")))
    joined = users.join(vins, [users[k].eqNullSafe(vins[k]) for k in keys], "left")
    return joined.select(*[users[k] for k in keys], "events", "users",
                         F.coalesce("vins", F.lit(0)).cast("bigint").alias("vins"), "contact_users",
                         (F.col("contact_users") / F.col("users")).alias("contact_rate"))


def vin_price_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per VIN: distinct non-zero prices, their range and the first time any was seen."""
    ev = load_typed_events(spark, data_dir).filter(
        F.col("vin").isNotNull() & F.col("price").isNotNull() & (F.col("price") != 0))
    return ev.groupBy("vin").agg(F.count_distinct("price").cast("bigint").alias("price_count"),
                                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                                 F.min("event_time").alias("first_seen"))


def feature_popularity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per body style and feature: distinct VINs carrying it."""
    ev = load_typed_events(spark, data_dir).filter(F.col("vin").isNotNull())
    rows = ev.select("vin", "body_style", F.explode(F.array_distinct("features")).alias("feature")).distinct()
    return rows.groupBy("body_style", "feature").agg(F.count(F.lit(1)).cast("bigint").alias("vins"))


def approx_users_per_vin(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Per VIN: HyperLogLog estimate of distinct users; a sketch stays small for a VIN with few users."""
    ev = load_typed_events(spark, data_dir).filter(F.col("vin").isNotNull())
    return ev.groupBy("vin").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets))).cast("bigint").alias("approx_users"))


def repricing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change of a VIN's listed (non-zero) price in event-time order: ``vin, changed_at,
    old_price, new_price``.

    Distinct (vin, time, price) observations are numbered per VIN in time order with the skew-safe
    numbering (a heavily viewed VIN is split into time slices), and consecutive observations are
    paired by a join on (vin, position), so no VIN is ever processed by a single task.
    """
    seen = (load_typed_events(spark, data_dir)
            .filter(F.col("vin").isNotNull() & F.col("price").isNotNull() & (F.col("price") != 0))
            .select("vin", "event_time", "price").distinct())
    numbered = number_within_groups(seen, ["vin"], ["event_time", "price"], "k")
    previous = numbered.select("vin", (F.col("k") + 1).alias("k"), F.col("price").alias("old_price"))
    return (numbered.join(previous, ["vin", "k"]).filter(F.col("price") != F.col("old_price"))
            .select("vin", F.col("event_time").alias("changed_at"), "old_price", F.col("price").alias("new_price")))
