"""Session jobs: building sessions from the click log, storing and merging them, and the jobs over
delivered session files (filtering, classes, samples, binning and statistics)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ridgeline.context import scratch_path, shared_root
from ridgeline.functions.moments import moment_aggs, with_mean_variance
from ridgeline.operators.clicklog import EVENT_FIELDS, parse_events, quarantine
from ridgeline.operators.positions import GROUP_SLICE_ROWS, large_groups
from ridgeline.operators.sessions import (
    DEFAULT_CLASS_RATES, DEFAULT_MAX_EVENTS, DEFAULT_SEED, SESSION_TYPES, STAT_COLUMNS, binning_outcomes, gap_sessions,
    class_subtype_moments, classify_sessions, delivered_sessions, drop_large_sessions, merge_stats, packed_sessions,
    per_subtype_counts, sample_by_class, session_arrays, session_rows, unpacked_rows, with_event_count)
from ridgeline.sources.containers import read_key_value_container, write_key_value_container
from ridgeline.sources.sinks import write_grouped_record_text, write_record_text
from ridgeline.sources.tables import read_table
from ridgeline.streaming.tables import current_rows, key_bucket, replace_partitions


# -------------------------------------------------------------------------- sessions from the click log

def _session_record(key: str = "user_id"):
    return F.struct(F.col(key).alias("user_id"), F.col("events"))


def session_build_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                      slice_rows: int = GROUP_SLICE_ROWS) -> DataFrame:
    """Sessions of distinct valid events per user, one row per event with its position ``seq``.

    Writes the rejected rows with their reason (``quarantine/``) and one line per session,
    ``user_id<TAB>{session JSON}`` with nulls shown (``sessions/``, gzipped text), from sorted rows, so that no session has to fit
    in memory.  The numbered rows are checkpointed once and both the delivered lines and the returned rows are read
    from there.  Each user's rows lie together in the checkpoint, so only users numbered in slices are shuffled again.
    """
    out = output_dir or scratch_path(spark, "session_build")
    raw = read_table(spark, data_dir, "click_log")
    quarantine(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    events = parse_events(raw)
    large = large_groups(events, ["user_id"], slice_rows)
    rows = session_rows(events, slice_rows=slice_rows, large=large).checkpoint(eager=True)
    write_grouped_record_text(rows, "user_id", "seq", EVENT_FIELDS, f"{out}/sessions", compression="gzip", spread=large)
    return rows


#: Users with more log lines than this have their session stored packed.
LARGE_SESSION_LINES = 250_000


def session_container_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          large_lines: int = LARGE_SESSION_LINES) -> DataFrame:
    """Sessions stored as ``{key: user_id, value: {user_id, events}}`` Avro records, then read back.

    Each user has one record: in ``sessions/``, or in ``large_sessions/`` for users with more than ``large_lines`` log
    lines, whose events are packed since a plain list of them may not fit in one row (see ``packed_sessions``).
    Returns one row per event of each record read back: ``record_key, user_id, seq`` and the event.
    """
    out = output_dir or scratch_path(spark, "session_container")
    raw = read_table(spark, data_dir, "click_log")
    quarantine(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    # At most one user for every ``large_lines`` lines.  As plain values they are sorted out before any line is typed.
    counted = raw.filter("user_id is not null").groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    large = [r["user_id"] for r in counted.filter(F.col("lines") > large_lines).collect()]
    others = raw.filter(F.col("user_id").isNull() | ~F.col("user_id").isin(large)) if large else raw
    arrays = session_arrays(session_rows(parse_events(others)))
    schema = write_key_value_container(arrays, "user_id", _session_record(), f"{out}/sessions")
    rows = read_session_container(spark, f"{out}/sessions", schema)
    if not large:
        return rows
    events = parse_events(raw.filter(F.col("user_id").isin(large)))
    packed = packed_sessions(session_rows(events, slice_rows=large_lines))
    schema = write_key_value_container(packed, "user_id", _session_record(), f"{out}/large_sessions")
    return rows.unionByName(read_large_session_container(spark, f"{out}/large_sessions", schema))


def read_session_container(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows of a session container: ``record_key, user_id, seq`` and the event fields."""
    records = read_key_value_container(spark, path, schema)
    exploded = records.select(F.col("key").alias("record_key"), F.col("value.user_id").alias("user_id"),
                              F.posexplode("value.events").alias("seq", "e"))
    return exploded.select("record_key", "user_id", F.col("seq").cast("int"),
                           *[F.col("e")[f].alias(f) for f in EVENT_FIELDS])


def read_large_session_container(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows of a container of packed sessions, as ``read_session_container`` gives them for the others."""
    records = read_key_value_container(spark, path, schema)
    # The pieces are taken out of the record first, or each piece would carry a copy of the whole record along.
    whole = records.select(F.col("key").alias("record_key"), F.col("value.user_id").alias("user_id"), F.col("value.events").alias("pieces"))
    return unpacked_rows(whole.select("record_key", "user_id", F.explode("pieces").alias("piece")))


def session_gap_split(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of distinct valid events cut wherever more than ``gap_minutes`` pass without an event:
    ``user_id, session_index, start_time, end_time, events``."""
    raw = read_table(spark, data_dir, "click_log")
    return gap_sessions(session_rows(parse_events(raw)), gap_minutes)


# --------------------------------------------------------------------------------------- upsert merge

def write_sessions_table(rows: DataFrame, path: str, buckets: int) -> None:
    """Store session rows partitioned by a hash bucket of the user, so a merge writes only the
    buckets its users fall in.  Rows that have their ``bucket`` from ``session_rows`` are written as they lie."""
    if "bucket" not in rows.columns:
        rows = rows.withColumn("bucket", key_bucket(["user_id"], buckets)).hint("rebalance", "bucket")
    replace_partitions(rows, path, "bucket")


def upsert_sessions(spark: SparkSession, path: str, new_events: DataFrame, buckets: int) -> DataFrame:
    """Merge typed events into the sessions table at ``path`` (created if absent) and return the table.

    Sessions become the distinct union of stored and new events, renumbered, which leaves those of users without new
    events as they are.  Only the buckets holding affected users are written anew.
    Merging the same events again leaves the table unchanged.
    """
    shared_root(spark)
    new = new_events.select("user_id", *EVENT_FIELDS).checkpoint(eager=True)  # typed once, for all the uses below
    schema = session_table_schema(new.schema)
    stored = current_rows(spark, path, "bucket", schema)
    touched = [r["bucket"] for r in new.select(key_bucket(["user_id"], buckets).alias("bucket")).distinct().collect()]
    in_touched = stored.filter(F.col("bucket").isin(touched)).select("user_id", *EVENT_FIELDS)
    merged = session_rows(in_touched.unionByName(new), bucket=key_bucket(["user_id"], buckets))
    replace_partitions(merged, path, "bucket")
    return current_rows(spark, path, "bucket", schema)


def session_table_schema(events: StructType) -> StructType:
    """Columns of a stored sessions table for typed events of the schema ``events``."""
    fields = [events[f] for f in EVENT_FIELDS]
    return StructType([events["user_id"], StructField("seq", IntegerType()), *fields, StructField("bucket", IntegerType())])


def split_by_file_order(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first half of the rows in file order (file path, then row index within the file) and the rest.

    Only per-file row counts reach the Spark driver (one row per input file); the split itself is a
    filter on the scan's file path and row index, so no row is numbered or moved.
    """
    meta = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).orderBy("_file").collect()
    half = sum(r["n"] for r in per_file) // 2
    split_file, split_row, seen = None, 0, 0
    for r in per_file:
        if seen + r["n"] > half:
            split_file, split_row = r["_file"], half - seen
            break
        seen += r["n"]
    if split_file is None:
        earlier = F.lit(True)
    else:
        earlier = (F.col("_file") < split_file) | ((F.col("_file") == split_file) & (F.col("_row") < split_row))
    return (meta.filter(earlier).drop("_file", "_row"), meta.filter(~earlier).drop("_file", "_row"))


def session_upsert_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                         buckets: int = 16) -> DataFrame:
    """Store sessions of the earlier half of the log (by file order), then upsert the rest into them."""
    out = output_dir or scratch_path(spark, "session_upsert")
    earlier, batch = split_by_file_order(read_table(spark, data_dir, "click_log"))
    shared_root(spark)
    events = parse_events(earlier).checkpoint(eager=True)  # typed once: they are counted, dealt into ranges and numbered
    write_sessions_table(session_rows(events, bucket=key_bucket(["user_id"], buckets)), f"{out}/sessions", buckets)
    table = upsert_sessions(spark, f"{out}/sessions", parse_events(batch), buckets)
    return table.select("user_id", "seq", *EVENT_FIELDS)


# ---------------------------------------------------------------------------- delivered session files

# Event fields the classification and statistics jobs read from delivered sessions.
CLASS_FIELDS = ("event_type", "event_subtype")


def load_sessions(spark: SparkSession, data_dir: str, fields=CLASS_FIELDS) -> DataFrame:
    """Delivered sessions with events reduced to ``fields`` (all fields when ``fields`` is None)."""
    return delivered_sessions(read_table(spark, data_dir, "session_file"), fields)


def large_session_filter(spark: SparkSession, data_dir: str, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Delivered sessions with at most ``max_events`` events: ``key, event_count``."""
    return with_event_count(drop_large_sessions(load_sessions(spark, data_dir), max_events)).select("key", "event_count")


def session_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every delivered session: ``key, session_type, event_count``."""
    return with_event_count(classify_sessions(load_sessions(spark, data_dir))).select("key", "session_type", "event_count")


def _binned(spark: SparkSession, data_dir: str, max_events: int = DEFAULT_MAX_EVENTS, fields=CLASS_FIELDS
            ) -> DataFrame:
    return classify_sessions(drop_large_sessions(load_sessions(spark, data_dir, fields), max_events))


def class_sample(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, rates=None) -> DataFrame:
    """Reproducible sample of whole sessions by class: ``key, session_type``."""
    return sample_by_class(_binned(spark, data_dir), rates, seed).select("key", "session_type")


def _per_class_row(df: DataFrame, value_name: str) -> DataFrame:
    """Turn one row of per-class columns into one row per class (``session_type``, value)."""
    pairs = ", ".join(f"'{cls}', `{cls}`" for cls in SESSION_TYPES)
    return df.selectExpr(f"stack({len(SESSION_TYPES)}, {pairs}) as (session_type, {value_name})")


def class_size_estimate(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, rates=None) -> DataFrame:
    """Per class: sampled sessions, the sampling rate and the count scaled back by the rate."""
    rates = dict(DEFAULT_CLASS_RATES if rates is None else rates)
    sample = class_sample(spark, data_dir, seed, rates)
    one_row = sample.agg(*[F.count_if(F.col("session_type") == c).cast("bigint").alias(c) for c in SESSION_TYPES])
    kept = _per_class_row(one_row, "kept")
    rate = F.col("session_type")
    rate_expr = None
    for cls in SESSION_TYPES:
        r = F.lit(int(rates.get(cls, 100)))
        rate_expr = F.when(rate == cls, r) if rate_expr is None else rate_expr.when(rate == cls, r)
    return kept.select("session_type", "kept", rate_expr.cast("int").alias("rate")).withColumn(
        "estimated_sessions", F.col("kept") * 100.0 / F.col("rate"))


def binning_counts_of(outcomes: DataFrame) -> DataFrame:
    """The nine audit rows of a binning run, zero counts included."""
    specs = [("any", "dropped_large")] + [(c, "written") for c in SESSION_TYPES] + [
        ("clicker", "dropped_sample"), ("shower", "dropped_sample")]
    aggs = [F.count_if((F.col("session_type") == c) & (F.col("outcome") == o)).cast("bigint").alias(f"{c}__{o}")
            for c, o in specs]
    pairs = ", ".join(f"'{c}', '{o}', `{c}__{o}`" for c, o in specs)
    return outcomes.agg(*aggs).selectExpr(f"stack({len(specs)}, {pairs}) as (session_type, outcome, count)")


def session_binning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        seed: int = DEFAULT_SEED, rates=None, max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Drop large sessions, classify, sample clickers and showers, and write each class separately.

    Kept sessions go to ``sessions/session_type=<class>/`` as key/value containers; the audit counts
    go to ``counts/``.  Returns the kept sessions read back: ``key, session_type, event_count``.
    """
    out = output_dir or scratch_path(spark, "session_binning")
    # Outcomes are pure functions of each session, so the full sessions (for the containers) and the
    # type/subtype-only sessions (for the audit counts) are two scans that always agree.
    kept = binning_outcomes(load_sessions(spark, data_dir, None), rates, seed, max_events).filter(
        F.col("outcome") == "written")
    schema = write_key_value_container(kept, "key", F.struct(F.col("key").alias("user_id"), "events"), f"{out}/sessions",
                                       partition_by="session_type")
    counts = binning_counts_of(binning_outcomes(load_sessions(spark, data_dir), rates, seed, max_events))
    counts.coalesce(1).write.mode("errorifexists").parquet(f"{out}/counts")
    back = read_key_value_container(spark, f"{out}/sessions", schema)
    return back.select("key", "session_type", F.size("value.events").cast("int").alias("event_count"))


def binning_counts(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, rates=None,
                   max_events: int = DEFAULT_MAX_EVENTS) -> DataFrame:
    """Sessions written per class and dropped as large or by sampling (nine rows)."""
    return binning_counts_of(binning_outcomes(load_sessions(spark, data_dir), rates, seed, max_events))


def _classified_without_other(spark: SparkSession, data_dir: str, fields=CLASS_FIELDS) -> DataFrame:
    return _binned(spark, data_dir, fields=fields).filter(F.col("session_type") != "other")


def subtype_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and subtype: moments of events per session, zero-filled over the 12 subtypes."""
    counts = per_subtype_counts(_classified_without_other(spark, data_dir), with_any=False)
    return class_subtype_moments(counts)


def session_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class: moments of total events per session, labelled subtype ``any``."""
    classified = _classified_without_other(spark, data_dir)
    agg = classified.groupBy("session_type").agg(*moment_aggs(F.size("events")))
    return with_mean_variance(agg.withColumn("event_subtype", F.lit("any"))).select(*STAT_COLUMNS)


def subtype_stats_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subtype (12 and ``any``): moments across the four non-other classes, session_type ``any``."""
    counts = per_subtype_counts(_classified_without_other(spark, data_dir), with_any=True)
    agg = counts.groupBy("event_subtype").agg(*moment_aggs(F.col("x")))
    return with_mean_variance(agg.withColumn("session_type", F.lit("any"))).select(*STAT_COLUMNS)


def subtype_stats_chain_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The chained statistics job: bin sessions per class, compute per-class statistics, store them as
    key/value containers, then merge every class and an all-class (``any``) row set into one text output.
    """
    out = output_dir or scratch_path(spark, "subtype_stats_chain")
    binned = _classified_without_other(spark, data_dir, fields=None)
    schema = write_key_value_container(binned, "key", F.struct(F.col("key").alias("user_id"), "events"), f"{out}/binned",
                                       partition_by="session_type")
    stored = read_key_value_container(spark, f"{out}/binned", schema).select(
        "session_type", F.col("value.events").alias("events"))
    class_stats = class_subtype_moments(per_subtype_counts(stored, with_any=True))
    key = F.struct("session_type", "event_subtype")
    value = F.struct("session_count", "total_count", "sum_of_squares", "mean", "variance")
    schema = write_key_value_container(class_stats, key, value, f"{out}/stats", partition_by="session_type")
    partials = read_key_value_container(spark, f"{out}/stats", schema).select("key.*", "value.*")
    per_class = merge_stats(partials)
    overall = merge_stats(partials.withColumn("session_type", F.lit("any")))
    merged = per_class.unionByName(overall).checkpoint(eager=True)
    write_record_text(merged, F.concat_ws(",", "session_type", "event_subtype"),
                      F.struct("session_count", "total_count", "sum_of_squares", "mean", "variance"),
                      f"{out}/merged")
    return merged


def merge_stored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored partial statistics from all shards into one row per class and subtype."""
    return merge_stats(read_table(spark, data_dir, "stat_partials"))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and power-of-two size bucket: sessions and their events (0 is its own bucket)."""
    s = with_event_count(classify_sessions(load_sessions(spark, data_dir)))
    n = F.col("event_count").cast("bigint")
    low = F.when(n == 0, F.lit(0).cast("bigint")).otherwise(F.pow(F.lit(2), F.length(F.bin(n)) - 1).cast("bigint"))
    return s.groupBy("session_type", low.alias("bucket_low")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"), F.sum(n).cast("bigint").alias("events"))
