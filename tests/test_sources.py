"""Readers and writers: round trips through the raw file formats and the delivered layouts."""

import glob
import os

from pyspark.sql import functions as F

from ridgeline.sources import files
from ridgeline.sources.containers import read_key_value_container, write_key_value_container
from ridgeline.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of


def _as_text(df, sep):
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in df.columns]).alias("value"))


def test_click_log_tsv_round_trip(spark, odd, scratch):
    table = read_table(spark, odd, "click_log")
    _as_text(table, "\t").write.text(f"{scratch}/log")
    back = files.read_click_log(spark, f"{scratch}/log")
    expected = table.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in table.columns])
    assert back.columns == list(files.CLICK_LOG_FIELDS)
    assert_same_rows(rows_of(back.fillna("")), rows_of(expected))


def test_impressions_and_listings_csv_round_trip(spark, odd, scratch):
    for name, reader in (("impressions", files.read_impressions), ("listing_events", files.read_listing_events)):
        table = read_table(spark, odd, name)
        _as_text(table, ",").write.text(f"{scratch}/{name}")
        back = reader(spark, [f"{scratch}/{name}"]).fillna("")
        expected = table.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in table.columns])
        assert_same_rows(rows_of(back), rows_of(expected))


def test_read_lines_accepts_comma_separated_paths(spark, scratch):
    spark.createDataFrame([("a b",), ("c",)], "value string").write.text(f"{scratch}/one")
    spark.createDataFrame([("d",)], "value string").write.text(f"{scratch}/two")
    assert files.read_lines(spark, f"{scratch}/one,{scratch}/two").count() == 3


def test_container_round_trip_and_class_folders(spark, odd, scratch):
    sessions = read_table(spark, odd, "session_file")
    classed = sessions.withColumn("session_type", F.when(F.size("value.events") > 10, "big").otherwise("small"))
    write_key_value_container(classed, "key", F.col("value"), f"{scratch}/c", partition_by="session_type")
    assert sorted(os.listdir(f"{scratch}/c"))[-2:] == ["session_type=big", "session_type=small"]
    back = read_key_value_container(spark, f"{scratch}/c").select("key", "value")
    assert_same_rows(rows_of(back), rows_of(sessions))
    one = read_key_value_container(spark, f"{scratch}/c").filter(F.col("session_type") == "big")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(session_type" in plan


def test_session_lines_render_times_and_nulls(spark, odd, scratch):
    from ridgeline.plans import sessions
    sessions.session_build_job(spark, odd, f"{scratch}/out")
    line = spark.read.text(f"{scratch}/out/sessions").first()[0]
    user, record = line.split("\t", 1)
    import json
    doc = json.loads(record)
    assert doc["user_id"] == user and doc["events"]
    first = doc["events"][0]
    assert len(first["event_time"]) == 26 and first["event_time"][10] == " "
    assert set(first) >= {"trim", "cab_style", "features"}
