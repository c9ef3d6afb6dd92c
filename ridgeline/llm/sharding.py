"""Placement of documents in a tree of regions, racks and shards by weighted hash draws."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.operators.skew import number_rows


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, added: int = 0, racks: int = 2, per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards in regions of ``racks`` racks, then ``added`` shards in regions of their own.

    A shard in a region of its own changes no weight inside the others, so it takes rows only into itself.
    """
    per_region = racks * per_rack
    first = [Shard(i // per_region, i % per_region // per_rack, i) for i in range(shards)]
    regions = first[-1].region + 1 if first else 0
    return first + [Shard(regions + i, 0, shards + i) for i in range(added)]


def _draw(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the smallest exponential draw; a child is drawn as often as its share of the weight."""
    def draw(child: int, weight: float) -> Column:
        uniform = (F.pmod(F.xxhash64(key, F.lit(f"{level}/{child}")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        return F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(child).alias("child"))

    return F.array_min(F.array(*[draw(c, w) for c, w in weights.items() if w > 0]))["child"]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of ``key``: draw a region by total weight, then a rack in it, then a shard in that.

    A change of weights leaves every draw between unchanged children as it was, so rows move only into or
    out of the subtrees whose weight changed.  All rows with a null key go to one shard.
    """
    def total(level: Sequence[Shard], field: str) -> dict[int, float]:
        return {v: sum(s.weight for s in level if getattr(s, field) == v) for v in sorted({getattr(s, field) for s in level})}

    def chosen(pick: Column, options: dict[int, Column]) -> Column:
        return F.coalesce(*[F.when(pick == v, then) for v, then in options.items()])

    def in_rack(region: int, rack: int) -> Column:
        return _draw(key, f"{region}/{rack}", {s.shard: s.weight for s in tree if (s.region, s.rack) == (region, rack)})

    def in_region(region: int) -> Column:
        racks = total([s for s in tree if s.region == region], "rack")
        return chosen(_draw(key, f"{region}", racks), {r: in_rack(region, r) for r, w in racks.items() if w > 0})

    regions = total(tree, "region")
    if not any(regions.values()):
        raise ValueError("the tree needs a shard of positive weight")
    return chosen(_draw(key, "", regions), {r: in_region(r) for r, w in regions.items() if w > 0})


def assign_shards(docs: DataFrame, tree: Sequence[Shard], doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Only the id and the tree decide the shard: repeated ids share it and take slots of their own, texts and
    other columns play no part, and an empty table stays empty.
    """
    return number_rows(docs.withColumn("shard", place(F.col(doc_id), tree)), "shard", doc_id, "slot", slices=4096)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard among ``shards``, its slot there, and its shard once one more is added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"))
    return assign_shards(docs, even_tree(shards)).withColumn("grown_shard", place(F.col("doc_id"), even_tree(shards, added=1)))
