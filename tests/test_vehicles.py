"""VIN engagement, impressions, listing reports, graph and model jobs."""

import numpy as np
import pytest

from ridgeline.plans import city
from ridgeline.plans import city_sql as C
from ridgeline.plans.clicklog_sql import DEDUP_CLICK_EVENTS
from tests.helpers import assert_same_rows, duck, rows_of


def java_hash(s):
    h = 0
    data = ("null" if s is None else s).encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (h * 31 + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_city_buckets_follow_java_hash(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["city"]: (r["hash"], r["bucket"]) for r in city.city_hash_buckets(spark, data_dir).collect()}
    cities = [r[0] for r in duck(data_dir, "SELECT DISTINCT NULLIF(NULLIF(city, ''), 'null') FROM click_log")]
    assert got == {c: (java_hash(c), abs(java_hash(c)) % 6) for c in cities}


def test_known_city_hashes(spark):
    from ridgeline.functions.hashing import hash_bucket, java_string_hash
    from pyspark.sql import functions as F
    df = spark.createDataFrame([("Austin",), ("Houston",), ("Seattle",)], "city string")
    rows = df.select(java_string_hash(F.col("city")), hash_bucket(F.col("city"))).collect()
    assert [tuple(r) for r in rows] == [(1972487578, 4), (-1529782994, 2), (-661909336, 4)]


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_city_sessions_job(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = city.city_sessions_job(spark, data_dir)
    assert_same_rows(rows_of(out.drop("bucket")), duck(data_dir, C.CITY_SESSIONS))
    assert all(r["bucket"] == abs(java_hash(r["city"])) % 6 for r in out.select("city", "bucket").collect())


def test_city_bucket_outputs_are_ordered(spark, sf, scratch):
    import glob
    import os
    city.city_sessions_job(spark, sf, f"{scratch}/out")
    folders = sorted(glob.glob(f"{scratch}/out/sessions/bucket=*"))
    assert [os.path.basename(f) for f in folders] == [f"bucket={b}" for b in range(6)]
    for folder in folders:
        keys = []
        for part in sorted(glob.glob(f"{folder}/part-*")):
            for line in open(part):
                user, rest = line[2:].split(",", 1)
                keys.append((user, rest.split("),", 1)[0]))
        assert keys == sorted(keys, key=lambda k: (k[0], "" if k[1] == "null" else k[1]))
