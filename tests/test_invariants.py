"""Invariants: independence from partitioning and duplication, conservation of counts, plan shape."""

from pyspark.sql import functions as F

from ridgeline.operators.clicklog import parse_events
from ridgeline.operators.sessions import classify_sessions, delivered_sessions, drop_large_sessions, sample_by_class
from ridgeline.plans import city, sessions, text
from ridgeline.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of


def test_class_sample_does_not_depend_on_partitioning(spark, sf):
    s = classify_sessions(drop_large_sessions(delivered_sessions(read_table(spark, sf, "session_file"))))
    a = sample_by_class(s).select("key")
    b = sample_by_class(s.repartition(13).sortWithinPartitions(F.rand(3))).select("key")
    assert_same_rows(rows_of(a), rows_of(b))


def test_sessions_unchanged_by_doubling_the_log(spark, sf):
    from ridgeline.operators.sessions import session_rows
    raw = read_table(spark, sf, "click_log")
    assert_same_rows(rows_of(session_rows(parse_events(raw))), rows_of(session_rows(parse_events(raw.unionByName(raw)))))


def test_binning_counts_sum_to_input(spark, sf):
    counts = sessions.binning_counts(spark, sf)
    total = counts.agg(F.sum("count")).first()[0]
    assert total == read_table(spark, sf, "session_file").count()
    written = sessions.session_binning_job(spark, sf).groupBy("session_type").count().collect()
    got = {r["session_type"]: r["count"] for r in written}
    expected = {r["session_type"]: r["count"] for r in counts.filter("outcome = 'written'").collect() if r["count"]}
    assert got == expected


def test_city_counts_are_consistent(spark, sf):
    c = city.city_session_counts(spark, sf).first()
    assert c["events_after"] <= c["events_before"] and c["showers_dropped"] <= c["showers"]
    kept = city.shower_sample(spark, sf).count()
    assert kept == c["sessions"] - c["showers_dropped"]


def test_scans_read_only_needed_columns(spark, sf):
    df = city.city_hash_buckets(spark, sf)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city:string>" in plan


def test_session_scans_read_only_needed_event_fields(spark, sf):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = sessions.session_classes(spark, sf)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "ReadSchema: struct<key:string,value:struct<events:array<struct<event_type:string,event_subtype:string>>>>" in plan


def test_session_numbering_windows_are_dealt_by_partition(spark, sf):
    import re
    from ridgeline.operators.sessions import session_rows
    plan = session_rows(parse_events(read_table(spark, sf, "click_log")))._jdf.queryExecution().executedPlan().toString()
    numbering = re.findall(r"row_number\(\) windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert numbering and all("_part" in second for _, second in numbering)
