"""Session building, delivered-session jobs and statistics against their DuckDB statements and invariants."""

import os

import pytest
from pyspark.sql import functions as F

from ridgeline.operators.sessions import (classify_sessions, packed_sessions, per_subtype_counts, session_rows,
                                          unpacked_rows)
from ridgeline.operators.clicklog import parse_events
from ridgeline.plans import sessions
from ridgeline.plans import sessions_sql as Q
from ridgeline.sources.containers import read_key_value_container
from ridgeline.sources.tables import read_table
from ridgeline.streaming import jobs as streams
from ridgeline.streaming.tables import key_bucket
from tests.helpers import assert_same_rows, duck, rows_of

CASES = [
    ("large_session_filter", sessions.large_session_filter, Q.LARGE_SESSION_FILTER),
    ("session_classes", sessions.session_classes, Q.SESSION_CLASSES),
    ("class_sample", sessions.class_sample, Q.CLASS_SAMPLE),
    ("class_size_estimate", sessions.class_size_estimate, Q.CLASS_SIZE_ESTIMATE),
    ("binning_counts", sessions.binning_counts, Q.BINNING_COUNTS),
    ("session_binning_job", sessions.session_binning_job, Q.SESSION_BINNING),
    ("subtype_stats", sessions.subtype_stats, Q.SUBTYPE_STATS),
    ("session_size_stats", sessions.session_size_stats, Q.SESSION_SIZE_STATS),
    ("subtype_stats_overall", sessions.subtype_stats_overall, Q.SUBTYPE_STATS_OVERALL),
    ("subtype_stats_chain_job", sessions.subtype_stats_chain_job, Q.SUBTYPE_STATS_CHAIN),
    ("merge_stored_stats", sessions.merge_stored_stats, Q.MERGE_STORED_STATS),
    ("session_length_histogram", sessions.session_length_histogram, Q.SESSION_LENGTH_HISTOGRAM),
    ("session_build_job", sessions.session_build_job, Q.SESSION_ROWS),
    ("session_gap_split", sessions.session_gap_split, Q.SESSION_GAP_SPLIT),
    ("session_container_job", sessions.session_container_job, Q.SESSION_CONTAINER_ROWS),
    ("session_upsert_merge", sessions.session_upsert_merge, Q.SESSION_ROWS),
    ("click_stream_sessions", streams.click_stream_sessions, Q.SESSION_ROWS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_matches_expected_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duck(data_dir, sql))


def _event(t, s, time, vin="V1"):
    return (t, s, time, "Austin", vin, "USED", 2015, "Acme", "Hauler", None, "PICKUP", "CREW", 18250.0, 64000,
            True, ["ABS"])


EVENT_DDL = ("event_type string, event_subtype string, event_time string, city string, vin string, "
             "condition string, year int, make string, model string, trim string, body_style string, "
             "cab_style string, price double, mileage int, free_carfax_report boolean, features array<string>")


def test_session_order_breaks_ties_by_type(spark):
    events = [("u1",) + _event("VISIT", "FEATURES", "2024-01-05 09:30:02"),
              ("u1",) + _event("VISIT", "FEATURES", "2024-01-05 09:30:02"),
              ("u1",) + _event("DISPLAY", "FEATURES", "2024-01-05 09:30:02"),
              ("u1",) + _event("DISPLAY", "FEATURES", "2024-01-05 09:30:01")]
    df = spark.createDataFrame(events, "user_id string, " + EVENT_DDL).withColumn(
        "event_time", F.col("event_time").cast("timestamp_ntz"))
    rows = session_rows(df).orderBy("seq").collect()
    assert [(r["seq"], r["event_type"], r["event_time"].second) for r in rows] == [
        (0, "DISPLAY", 1), (1, "DISPLAY", 2), (2, "VISIT", 2)]


def test_sessions_pass_one_shuffle(spark, sf):
    plan = session_rows(parse_events(read_table(spark, sf, "click_log")))._jdf.queryExecution().executedPlan().toString()
    whole_rows = plan.split("BroadcastExchange")[0]
    assert whole_rows.count("Exchange hashpartitioning") == 1


def test_jobs_with_no_session_to_keep(spark, sf, scratch):
    read_table(spark, sf, "session_file").limit(0).write.parquet(f"{scratch}/session_file.parquet")
    assert sessions.subtype_stats_chain_job(spark, scratch).columns == ["session_type", "event_subtype", "session_count", "total_count", "sum_of_squares", "mean", "variance"]
    assert sessions.session_binning_job(spark, scratch).count() == 0


def test_zero_filled_subtype_counts(spark):
    two_clickers = [("a", [_event("CLICK", "FEATURES", "t1"), _event("CLICK", "FEATURES", "t2"),
                           _event("CLICK", "BADGES", "t3")]),
                    ("b", [_event("CLICK", "BADGES", "t4")])]
    df = spark.createDataFrame(two_clickers, f"key string, events array<struct<{EVENT_DDL.replace(' string', ':string').replace(' int', ':int').replace(' double', ':double').replace(' boolean', ':boolean').replace(' array<string>', ':array<string>')}>>")
    counts = per_subtype_counts(classify_sessions(df))
    stats = {r["event_subtype"]: r for r in counts.groupBy("event_subtype").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"), F.sum(F.col("x") * F.col("x")).alias("q")).collect()}
    assert (stats["FEATURES"]["n"], stats["FEATURES"]["s"], stats["FEATURES"]["q"]) == (2, 2, 4)
    assert (stats["BADGES"]["n"], stats["BADGES"]["s"], stats["BADGES"]["q"]) == (2, 2, 2)
    assert (stats["any"]["s"], stats["any"]["q"]) == (4, 10)
    assert stats["ALTERNATIVE"]["s"] == 0 and len(stats) == 13


def test_merging_halves_equals_whole(spark, sf):
    partials = read_table(spark, sf, "stat_partials")
    shards = sorted(r[0] for r in partials.select("shard").distinct().collect())
    first, second = shards[: len(shards) // 2], shards[len(shards) // 2:]
    from ridgeline.operators.sessions import merge_stats
    halves = merge_stats(merge_stats(partials.filter(F.col("shard").isin(first))).unionByName(
        merge_stats(partials.filter(F.col("shard").isin(second)))))
    assert_same_rows(rows_of(halves), rows_of(merge_stats(partials)))


def test_upsert_merge_is_idempotent(spark, odd, scratch):
    raw = read_table(spark, odd, "click_log")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    path = f"{scratch}/table"
    sessions.write_sessions_table(session_rows(parse_events(first)), path, 8)
    once = rows_of(sessions.upsert_sessions(spark, path, parse_events(second), 8).drop("bucket"))
    twice = rows_of(sessions.upsert_sessions(spark, path, parse_events(second), 8).drop("bucket"))
    assert_same_rows(once, twice)
    assert_same_rows(once, duck(odd, Q.SESSION_ROWS))


def test_upsert_joins_no_whole_sessions(spark, odd, scratch, monkeypatch):
    stored = []
    monkeypatch.setattr(sessions, "replace_partitions", lambda content, path, column: stored.append(content))
    sessions.upsert_sessions(spark, f"{scratch}/table", parse_events(read_table(spark, odd, "click_log")), 8)
    plan = stored[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan


def test_stored_sessions_pass_one_shuffle(spark, odd, scratch, monkeypatch):
    stored, write = [], sessions.replace_partitions
    monkeypatch.setattr(sessions, "replace_partitions", lambda content, *to: stored.append(content) or write(content, *to))
    sessions.session_upsert_merge(spark, odd, scratch)
    for content in stored:
        plan = content._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange rangepartitioning(bucket") == 1 and "REBALANCE" not in plan
    assert len(stored) == 2


@pytest.mark.parametrize("slice_rows", [20, 1000])
def test_sessions_numbered_in_buckets_equal_others(spark, odd, slice_rows):
    """With nulls and repeated rows, and with users that are numbered in slices or not."""
    events = parse_events(read_table(spark, odd, "click_log")).checkpoint()
    events = events.unionByName(events.filter("event_type = 'CLICK'").withColumn("user_id", F.lit(None).cast("string")))
    bucket = key_bucket(["user_id"], 4)
    rows = session_rows(events, slice_rows=slice_rows, bucket=bucket)
    assert_same_rows(rows_of(rows), rows_of(session_rows(events).withColumn("bucket", bucket)))


def test_session_lines_are_stored_compressed(spark, odd, scratch):
    users = sessions.session_build_job(spark, odd, f"{scratch}/out").select("user_id").distinct().count()
    assert spark.read.text(f"{scratch}/out/sessions").count() == users
    assert all(name.endswith(".gz") for name in os.listdir(f"{scratch}/out/sessions") if name.startswith("part"))


def test_session_lines_are_written_without_another_shuffle(spark, odd, scratch, monkeypatch):
    kind, shuffled = type(spark.range(0)), []
    repartition = kind.repartition
    monkeypatch.setattr(kind, "repartition", lambda self, *by: shuffled.append(by) or repartition(self, *by))
    sessions.session_build_job(spark, odd, f"{scratch}/out")
    assert shuffled == [("user_id",)]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_large_sessions_are_stored_packed(spark, request, scratch, folder):
    """Users with more than 20 log lines count as large here; each user still has one record and all events."""
    data_dir = request.getfixturevalue(folder)
    rows = sessions.session_container_job(spark, data_dir, f"{scratch}/out", large_lines=20)
    assert_same_rows(rows_of(rows), duck(data_dir, Q.SESSION_CONTAINER_ROWS))
    stored = [read_key_value_container(spark, f"{scratch}/out/{name}") for name in ("sessions", "large_sessions")]
    keys = [r["key"] for records in stored for r in records.select("key").collect()]
    assert len(keys) == len(set(keys)) == rows.select("user_id").distinct().count()
    assert stored[0].filter(F.size("value.events") > 20).isEmpty() and not stored[1].isEmpty()


def test_packed_events_keep_every_value(spark):
    """More events than one piece holds, with a year that JSON times would change and text that JSON escapes."""
    event = _event("VISIT", "FEATURES", "0000-01-01 00:00:00.000001", vin='"\\\u2028\x01é')
    rows = [("u", i) + event[:13] + (None, i % 2 == 0, ["", "a:b"] if i % 3 else []) for i in range(2500)]
    df = spark.createDataFrame(rows, "user_id string, seq int, " + EVENT_DDL).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    back = unpacked_rows(packed_sessions(df).select("user_id", F.explode("events").alias("piece")))
    assert back.dtypes == df.dtypes
    as_text = [F.col(c).cast("string") if c == "event_time" else F.col(c) for c in df.columns]
    assert_same_rows(rows_of(back.select(*as_text)), rows_of(df.select(*as_text)))


def test_gap_split_in_small_slices_matches_sql(spark, sf):
    from ridgeline.operators.sessions import gap_sessions
    rows = session_rows(parse_events(read_table(spark, sf, "click_log")))
    assert_same_rows(rows_of(gap_sessions(rows, 30, slice_rows=7)), duck(sf, Q.SESSION_GAP_SPLIT))


def test_split_by_file_order_halves_the_rows(spark, odd, scratch):
    table = read_table(spark, odd, "click_log")
    table.repartition(3).write.parquet(f"{scratch}/click_log.parquet")
    raw = read_table(spark, scratch, "click_log")
    earlier, later = sessions.split_by_file_order(raw)
    n = raw.count()
    assert earlier.count() == n // 2 and later.count() == n - n // 2
    assert_same_rows(rows_of(earlier.unionByName(later)), rows_of(raw))


@pytest.mark.parametrize("rows", [0, 1])
def test_upsert_of_tiny_logs_equals_the_whole_job(spark, odd, scratch, rows):
    spark.read.parquet(f"{odd}/click_log.parquet").limit(rows).coalesce(1).write.parquet(f"{scratch}/click_log.parquet")
    merged = sessions.session_upsert_merge(spark, scratch)
    assert rows_of(merged) == rows_of(sessions.session_build_job(spark, scratch).select(*merged.columns))
