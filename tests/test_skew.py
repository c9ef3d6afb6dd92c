from pyspark.sql import functions as F

from ridgeline.operators import skew


def test_join_groups_finds_each_rows_group_with_one_group_holding_most_rows(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_GROUPS", 2)
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, "big").when(F.col("id") > 0, (F.col("id") % 7).cast("string")).alias("k"))
    groups = rows.filter("k is not null").groupBy("k").agg(F.count("*").alias("size"), F.min("id").alias("first"))
    out = {r["id"]: r for r in skew.join_groups(rows, groups, "k", "id").collect()}
    assert len(out) == 3000
    assert (out[1]["size"], out[1]["first"]) == (2000, 1)
    assert (out[0]["size"], out[0]["first"]) == (None, None)
    assert {out[i]["first"] for i in range(3, 3000, 3)} == {3, 6, 9, 12, 15, 18, 21}


def test_number_rows_is_gapless_in_every_group(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 700, 1).when(F.col("id") < 999, 2).alias("g"))
    found = {}
    for r in skew.number_rows(rows, "g", "id", "n", slices=16).collect():
        found.setdefault(r["g"], []).append(r["n"])
    assert {g: sorted(n) == list(range(len(n))) for g, n in found.items()} == {1: True, 2: True, None: True}
