import math
import struct
import zlib
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from ridgeline.llm import sharding
from ridgeline.llm.sharding import Shard


def test_one_more_shard_takes_rows_only_into_itself(spark):
    out = spark.range(40_000).select(sharding.place(F.col("id"), sharding.even_tree(16)).alias("a"),
                                     sharding.place(F.col("id"), sharding.even_tree(16, added=1)).alias("b")).collect()
    assert all(r["b"] in (r["a"], 16) for r in out)
    sizes = Counter(r["b"] for r in out)
    assert set(sizes) == set(range(17)) and all(abs(n - 40_000 / 17) < 300 for n in sizes.values())


def test_movement_stays_in_the_subtree_whose_weights_change(spark):
    before = [Shard(0, 0, 0), Shard(0, 0, 1), Shard(0, 1, 2, 2.0), Shard(1, 0, 3, 4.0)]
    after = [Shard(0, 0, 0, 0.5), Shard(0, 0, 1, 1.5), *before[2:]]
    out = spark.range(20_000).select(sharding.place(F.col("id"), before).alias("a"), sharding.place(F.col("id"), after).alias("b")).collect()
    assert {(r["a"], r["b"]) for r in out if r["a"] != r["b"]} == {(0, 1)}
    share = Counter(r["b"] for r in out)
    assert all(abs(share[s.shard] / 20_000 - s.weight / 8) < 0.02 for s in after)


def drawn(key, level, weights):
    """The child of ``level`` with the smallest of the exponential draws, computed one by one."""
    def draw(child):
        h = xxhash.xxh64_intdigest(f"{level}/{child}".encode(), xxhash.xxh64_intdigest(struct.pack("<q", key), 42))
        return -math.log((h % 2**52 + 0.5) / 2**52) / weights[child]

    return min(weights, key=draw)


def test_equals_a_walk_down_the_tree(spark):
    tree = [Shard(0, 0, 0), Shard(0, 0, 1, 3.0), Shard(0, 1, 2, 2.0), Shard(2, 0, 3, 4.0), Shard(2, 5, 4, 0.5), Shard(3, 0, 5)]
    for r in spark.range(-500, 1500).select("id", sharding.place(F.col("id"), tree).alias("shard")).collect():
        left, level = tree, []
        for field in Shard._fields[:3]:
            weights = Counter()
            for s in left:
                weights[getattr(s, field)] += s.weight
            pick = drawn(r["id"], "/".join(map(str, level)), weights)
            left, level = [s for s in left if getattr(s, field) == pick], [*level, pick]
        assert r["shard"] == left[0].shard


def test_report_on_files(spark, data_root):
    for folder in ("sf0.01", "odd"):
        texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
        rows = sharding.document_shards(spark, f"{data_root}/{folder}").collect()
        assert len(rows) == len(texts)
        assert all((r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]])) for r in rows)
        assert all(r["law"] == "key" and r["grown_shard"] in (r["shard"], 16) for r in rows)
        for s in range(16):
            slots = sorted(r["slot"] for r in rows if r["shard"] == s)
            assert slots == list(range(len(slots)))


def test_null_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "x"), (None, None), (5, "x"), (5, "x")], "doc_id bigint, size string")
    out = sharding.assign_shards(docs, sharding.even_tree(4)).collect()
    assert len(out) == 4 and all(r["shard"] is not None for r in out)
    assert len({(r["shard"], r["slot"]) for r in out}) == 4
    assert sharding.assign_shards(docs.limit(0), sharding.even_tree(4)).count() == 0
