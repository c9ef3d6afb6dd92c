"""Streaming jobs over the click log, the paragraphs and the mail archive.

Each ``run_*`` function starts (or resumes) a streaming query over a table folder and returns the
``StreamingQuery``; ``trigger`` defaults to processing everything available and then stopping, which
is how a scheduled job drains new files.  The ``(spark, data_dir)`` functions run a job from scratch
over a data folder into a fresh output folder and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.context import scratch_path
from ridgeline.functions.tokens import tokens
from ridgeline.operators.clicklog import EVENT_FIELDS, dedup_events, parse_events, quarantine
from ridgeline.operators.indexes import mail_references
from ridgeline.operators.profiles import field_values
from ridgeline.operators.vehicles import vin_engagement_with_clicks
from ridgeline.plans.clicklog import hourly_counts
from ridgeline.plans.sessions import session_table_schema, upsert_sessions
from ridgeline.sources.files import CLICK_LOG_FIELDS, text_schema
from ridgeline.sources.tables import stream_table
from ridgeline.streaming.tables import current_rows, key_bucket, merge_distinct, replace_keys, replace_partitions

DEFAULT_BUCKETS = 16

# Result tables: the column they are partitioned by, and their columns.
RESULTS = {
    "profile": ("bucket", "field string, value string, count bigint, bucket int"),
    "hourly": ("day", "hour_start timestamp_ntz, event_type string, event_subtype string, events bigint, users bigint, day date"),
    "engagement": ("bucket", "vin string, unique_users bigint, clicks map<string,bigint>, edit_contact_form bigint, bucket int"),
    "index": ("bucket", "role string, address string, message_ids array<string>, bucket int"),
    "counts": ("bucket", "word string, count bigint, bucket int"),
}


def read_result(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The table ``name`` that a job keeps below ``out``: ``sessions`` or one of ``RESULTS``; empty before the first rows."""
    if name == "sessions":
        part, schema = "bucket", session_table_schema(parse_events(spark.createDataFrame([], text_schema(CLICK_LOG_FIELDS))).schema)
    else:
        part, schema = RESULTS[name]
    return current_rows(spark, f"{out}/{name}", part, schema).drop(part)


def _start(df: DataFrame, out: str, name: str, handler, output_mode: str = "append",
           trigger: dict | None = None) -> StreamingQuery:
    def handle_non_empty(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            handler(batch, batch_id)

    writer = (df.writeStream.queryName(f"{name}_{abs(hash(out)) % 10**8}")
              .option("checkpointLocation", f"{out}/_progress")
              .outputMode(output_mode)
              .foreachBatch(handle_non_empty))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    """The table as a stream; the click log always with its fixed 16-field text schema."""
    schema = text_schema(CLICK_LOG_FIELDS) if table == "click_log" else None
    return stream_table(spark, data_dir, table, max_files, schema)


# ------------------------------------------------------------------------------------------ sessions

def run_click_stream_sessions(spark: SparkSession, data_dir: str, out: str, buckets: int = DEFAULT_BUCKETS,
                              trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Upsert each batch's valid events into ``out/sessions``; rejected rows go to ``out/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected = quarantine(batch).withColumn("batch", F.lit(batch_id))
        replace_partitions(rejected.hint("rebalance", "batch"), f"{out}/quarantine", "batch")
        upsert_sessions(spark, f"{out}/sessions", parse_events(batch), buckets)
        batch.unpersist()

    return _start(_stream(spark, data_dir, "click_log", max_files), out, "click_stream_sessions", handle,
                  trigger=trigger)


def click_stream_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sessions maintained from the click log read as a stream: one row per event with ``seq``."""
    out = output_dir or scratch_path(spark, "click_stream_sessions")
    _drain(run_click_stream_sessions(spark, data_dir, out))
    return read_result(spark, out, "sessions").select("user_id", "seq", *EVENT_FIELDS)


# ------------------------------------------------------------------------------------- field profile

def run_click_stream_field_profile(spark: SparkSession, data_dir: str, out: str, buckets: int = DEFAULT_BUCKETS,
                                   trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running (field, value) counts; the aggregation state lives in the checkpoint and each batch
    upserts the changed counts into ``out/profile``."""
    counts = field_values(_stream(spark, data_dir, "click_log", max_files)).groupBy("field", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_keys(spark, f"{out}/profile", batch, ["field", "value"], buckets)

    return _start(counts, out, "click_stream_field_profile", handle, "update", trigger)


def click_stream_field_profile(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Field-value profile of the click log kept current from the stream."""
    out = output_dir or scratch_path(spark, "click_stream_field_profile")
    _drain(run_click_stream_field_profile(spark, data_dir, out))
    return read_result(spark, out, "profile").select("field", "value", "count")


# ------------------------------------------------------------------------------------- hourly counts

def run_click_stream_hourly_counts(spark: SparkSession, data_dir: str, out: str, trigger: dict | None = None,
                                   max_files: int | None = None) -> StreamingQuery:
    """Distinct typed events are stored by day (``out/events``); each batch recomputes the hour rows of
    the days it touches (``out/hourly``), so late rows update their own hour and are never dropped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = dedup_events(parse_events(batch)).withColumn("day", F.to_date("event_time"))
        merged = merge_distinct(spark, f"{out}/events", events, "day")
        hourly = hourly_counts(merged.drop("day")).withColumn("day", F.to_date("hour_start"))
        replace_partitions(hourly.hint("rebalance", "day"), f"{out}/hourly", "day")

    return _start(_stream(spark, data_dir, "click_log", max_files), out, "click_stream_hourly_counts", handle,
                  trigger=trigger)


def click_stream_hourly_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events and users per event-time hour, type and subtype, from the click log read as a stream."""
    out = output_dir or scratch_path(spark, "click_stream_hourly_counts")
    _drain(run_click_stream_hourly_counts(spark, data_dir, out))
    return read_result(spark, out, "hourly").select("hour_start", "event_type", "event_subtype", "events", "users")


# ----------------------------------------------------------------------------------- VIN engagement

def run_click_stream_vin_engagement(spark: SparkSession, data_dir: str, out: str, buckets: int = DEFAULT_BUCKETS,
                                    trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Distinct (vin, user, type, subtype) facts are stored by VIN bucket (``out/facts``); each batch
    recomputes the engagement rows of the buckets it touches (``out/engagement``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = (parse_events(batch).filter(F.col("vin").isNotNull())
                 .select("vin", "user_id", "event_type", "event_subtype")
                 .withColumn("bucket", key_bucket(["vin"], buckets)))
        merged = merge_distinct(spark, f"{out}/facts", facts, "bucket")
        engagement = vin_engagement_with_clicks(merged, "user_id").withColumn("bucket", key_bucket(["vin"], buckets))
        replace_partitions(engagement.hint("rebalance", "bucket"), f"{out}/engagement", "bucket")

    return _start(_stream(spark, data_dir, "click_log", max_files), out, "click_stream_vin_engagement", handle,
                  trigger=trigger)


def click_stream_vin_engagement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-VIN unique users, contact-form edits and click map, kept current from the stream."""
    out = output_dir or scratch_path(spark, "click_stream_vin_engagement")
    _drain(run_click_stream_vin_engagement(spark, data_dir, out))
    return read_result(spark, out, "engagement").select("vin", "unique_users", "clicks", "edit_contact_form")


# -------------------------------------------------------------------------------------- mail index

def run_mail_stream_index(spark: SparkSession, data_dir: str, out: str, buckets: int = DEFAULT_BUCKETS,
                          trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Postings (line, message id, role, address) are appended to ``out/postings`` by (role, address)
    bucket; each batch rebuilds the index rows of the buckets it touches (``out/index``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        postings = (mail_references(batch).select("line_id", "message_id", "role", "address")
                    .withColumn("bucket", key_bucket(["role", "address"], buckets)))
        merged = merge_distinct(spark, f"{out}/postings", postings, "bucket")
        index = (merged.groupBy("bucket", "role", "address")
                 .agg(F.sort_array(F.collect_list("message_id")).alias("message_ids")))
        replace_partitions(index.hint("rebalance", "bucket"), f"{out}/index", "bucket")

    return _start(_stream(spark, data_dir, "mail_lines", max_files), out, "mail_stream_index", handle,
                  trigger=trigger)


def mail_stream_index(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mail address index maintained as message lines stream in."""
    out = output_dir or scratch_path(spark, "mail_stream_index")
    _drain(run_mail_stream_index(spark, data_dir, out))
    return read_result(spark, out, "index").select("role", "address", "message_ids")


# -------------------------------------------------------------------------------------- word counts

def run_word_count_stream(spark: SparkSession, data_dir: str, out: str, buckets: int = DEFAULT_BUCKETS,
                          trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running whitespace-token counts (state in the checkpoint), upserted into ``out/counts``."""
    words = _stream(spark, data_dir, "paragraphs", max_files).select(
        F.explode(tokens("value", "whitespace")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_keys(spark, f"{out}/counts", batch, ["word"], buckets)

    return _start(counts, out, "word_count_stream", handle, "update", trigger)


def word_count_stream(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Word frequencies kept current while paragraph lines stream in."""
    out = output_dir or scratch_path(spark, "word_count_stream")
    _drain(run_word_count_stream(spark, data_dir, out))
    return read_result(spark, out, "counts").select("word", "count")
