"""Streaming jobs: results after a stop and a restart over newly arrived files equal the batch jobs."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from ridgeline.plans import clicklog_sql, indexes_sql, sessions, sessions_sql, text_sql
from ridgeline.plans.sessions import session_build_job, session_upsert_merge
from ridgeline.streaming import jobs, tables
from tests.helpers import assert_same_rows, duck, rows_of


def _split_table(spark, src_dir, name, dest_dir, parts):
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    target = f"{dest_dir}/{name}.parquet"
    os.makedirs(target)
    ids = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, piece in enumerate(ids):
        folder = f"{dest_dir}/_stage_{name}_{i}"
        piece.coalesce(1).write.parquet(folder)
        paths.append(folder)
    return target, paths


def _arrive(folder, target, index):
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, f), os.path.join(target, f"part-{index:03d}.parquet"))


CASES = [
    ("click_log", jobs.run_click_stream_sessions, "sessions", sessions_sql.SESSION_ROWS,
     ["user_id", "seq", "event_type", "event_subtype", "event_time", "city", "vin", "condition", "year", "make",
      "model", "trim", "body_style", "cab_style", "price", "mileage", "free_carfax_report", "features"]),
    ("click_log", jobs.run_click_stream_field_profile, "profile", clicklog_sql.CLICK_FIELD_PROFILE,
     ["field", "value", "count"]),
    ("click_log", jobs.run_click_stream_hourly_counts, "hourly", clicklog_sql.HOURLY_EVENT_COUNTS,
     ["hour_start", "event_type", "event_subtype", "events", "users"]),
    ("mail_lines", jobs.run_mail_stream_index, "index", indexes_sql.MAIL_INDEX, ["role", "address", "message_ids"]),
    ("paragraphs", jobs.run_word_count_stream, "counts", text_sql.WORD_COUNT, ["word", "count"]),
]


@pytest.mark.parametrize("table,run,result,sql,cols", CASES, ids=[c[2] for c in CASES])
def test_restart_over_new_files_matches_batch(spark, odd, scratch, table, run, result, sql, cols):
    data = f"{scratch}/data"
    out = f"{scratch}/out"
    target, pieces = _split_table(spark, odd, table, data, 4)
    for i in range(2):
        _arrive(pieces[i], target, i)
    q = run(spark, data, out, max_files=1)
    q.awaitTermination()
    # a repeated run with nothing new changes nothing; then two more files arrive
    run(spark, data, out, max_files=1).awaitTermination()
    for i in range(2, 4):
        _arrive(pieces[i], target, i)
    run(spark, data, out, max_files=1).awaitTermination()
    got = jobs.read_result(spark, out, result).select(*cols)
    assert_same_rows(rows_of(got), duck(odd, sql))


def test_vin_engagement_stream_matches_batch(spark, odd, scratch):
    from ridgeline.plans.clicklog_sql import TYPED_CLICK_EVENTS
    data = f"{scratch}/data"
    out = f"{scratch}/out"
    target, pieces = _split_table(spark, odd, "click_log", data, 3)
    for i, p in enumerate(pieces):
        _arrive(p, target, i)
        jobs.run_click_stream_vin_engagement(spark, data, out, max_files=1).awaitTermination()
    events = f"SELECT user_id AS key, vin, event_type, event_subtype FROM ({TYPED_CLICK_EVENTS})"
    sql = f"""
        WITH e AS ({events})
        SELECT vin, count(DISTINCT key) AS unique_users,
          count(DISTINCT CASE WHEN event_type = 'EDIT' AND event_subtype = 'CONTACT_FORM' THEN key END)
        FROM e WHERE vin IS NOT NULL GROUP BY vin"""
    got = jobs.read_result(spark, out, "engagement").select("vin", "unique_users", "edit_contact_form")
    assert_same_rows(rows_of(got), duck(odd, sql))


@pytest.mark.parametrize("rows", [0, 1])
def test_logs_of_no_or_one_row(spark, odd, scratch, rows):
    for name in ("click_log", "mail_lines", "paragraphs"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(rows).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    sizes = {job.__name__: job(spark, scratch).count() for job in
             (jobs.click_stream_sessions, jobs.click_stream_field_profile, jobs.click_stream_hourly_counts,
              jobs.click_stream_vin_engagement, jobs.mail_stream_index, jobs.word_count_stream)}
    assert rows or not any(sizes.values()), sizes
    assert_same_rows(rows_of(session_upsert_merge(spark, scratch)), rows_of(session_build_job(spark, scratch)))


def test_stop_between_writing_and_publishing(spark, odd, scratch, monkeypatch):
    data, out = f"{scratch}/data", f"{scratch}/out"
    target, pieces = _split_table(spark, odd, "click_log", data, 2)
    _arrive(pieces[0], target, 0)
    jobs.run_click_stream_sessions(spark, data, out).awaitTermination()
    before = rows_of(jobs.read_result(spark, out, "sessions"))
    _arrive(pieces[1], target, 1)

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "publish", stopped)
        with pytest.raises(StreamingQueryException):
            jobs.run_click_stream_sessions(spark, data, out).awaitTermination()
    assert_same_rows(rows_of(jobs.read_result(spark, out, "sessions")), before)
    jobs.run_click_stream_sessions(spark, data, out).awaitTermination()
    assert_same_rows(rows_of(jobs.read_result(spark, out, "sessions").select(*CASES[0][4])), duck(odd, sessions_sql.SESSION_ROWS))


def test_updates_replace_whole_partitions(spark, scratch):
    schema = "v int, day string"
    path = f"{scratch}/table"
    assert tables.current_rows(spark, path, "day", schema).count() == 0
    for rows in ([(1, "a"), (2, "b"), (3, None)], [(4, "b"), (5, "c")], [], [(6, None)]):
        tables.replace_partitions(spark.createDataFrame(rows, schema), path, "day")
    assert_same_rows(rows_of(tables.current_rows(spark, path, "day", schema)), [(1, "a"), (4, "b"), (5, "c"), (6, None)])
    assert sorted(str(r["part"]) for r in tables.superseded(spark, path).collect()) == ["None", "b"]


def test_updated_partitions_are_named_without_reading_rows(spark, scratch):
    """One entry for each file, though files hold many rows; names may look like numbers, hold signs or be missing."""
    days = ["01", "1", "a/b=c%20:", "2024-01-05", None]
    content = spark.range(500).selectExpr("id", "id % 5 as k").join(spark.createDataFrame(list(enumerate(days)), "k long, day string"), "k").coalesce(1)
    version = tables.write_version(content, scratch, "day")
    assert sorted(str(r["day"]) for r in tables.written_parts(spark, scratch, version, content.schema["day"]).collect()) == sorted(map(str, days))
    tables.publish(spark, scratch, "day", version, content.schema)
    assert_same_rows(rows_of(tables.current_rows(spark, scratch, "day", content.schema)), rows_of(content))


def test_upsert_looks_for_touched_buckets_once(spark, odd, scratch, monkeypatch):
    stored, write = [], sessions.replace_partitions
    monkeypatch.setattr(sessions, "replace_partitions", lambda content, *to: stored.append(content) or write(content, *to))
    session_upsert_merge(spark, odd, scratch)
    assert "Join" not in stored[-1]._jdf.queryExecution().optimizedPlan().toString()
