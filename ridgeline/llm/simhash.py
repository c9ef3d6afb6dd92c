"""SimHash fingerprints, and near-duplicate groups found by covering locality-sensitive hashing.

For a radius r, every bit position gets one of the non-zero vectors of r + 1 bits, and there is one table for
each such vector v, whose mask keeps the positions with an odd product with v.  Any r positions leave some v
orthogonal to all of them, so two fingerprints that differ in at most r bits agree under that table's mask
(Pagh, "CoveringLSH", 2016).  No pair within the radius is missed, and all others are told apart by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.context import shared_root
from ridgeline.operators.graph import connected_components
from ridgeline.operators.rows import without_rows
from ridgeline.operators.skew import join_groups

BITS = 64


def fingerprint(text: str | None, shingle: int = 3, block: int = 1 << 16) -> int:
    """64 bits, each set if more than half of the hashes of the text's word shingles have it set.

    Words are lower-cased (A-Z) and parted by ASCII white space.  A text of fewer words is one shingle; one
    without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[: len(words) - width] + 1]).tolist()
    ends = ends[width - 1 :].tolist()
    votes, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), block):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[i : i + block], ends[i : i + block])], np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(ends), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, bits, of``: the fingerprint of every text as a signed 64-bit number, and its XXH64."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t.as_py(), shingle) for t in batch[1]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[0], bits, batch[2]], ["doc_id", "bits", "of"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text, F.xxhash64(text)).mapInArrow(run, "doc_id bigint, bits bigint, of bigint")


def signed(bits: int) -> int:
    """The signed 64-bit number with these bits."""
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """Bit masks under one of which any two numbers agree that differ in at most ``radius`` bits."""
    vectors = range(1, 2 ** (radius + 1))
    of = [vectors[i % len(vectors)] for i in range(BITS)]
    return [signed(sum(1 << i for i in range(BITS) if (of[i] & v).bit_count() % 2)) for v in vectors]


def near_links(bits: DataFrame, radius: int = 2, compared: int = 64) -> DataFrame:
    """``src, dst``: links that join all distinct ``bits`` within ``radius`` of one another into the right groups.

    Fingerprints meet where they agree under a covering mask.  Up to ``compared`` of them are compared with each
    other.  Those in larger meeting places are spread by value instead: two numbers are within the radius exactly
    if flipping at most half of it (rounded down) in one and half (rounded up) in the other gives the same value.
    All that reach a value are linked with the smallest that reaches it by the fewer flips, so the work
    stays in proportion to the fingerprints and no pair is left out.
    """
    masks = F.explode(F.lit(covering_masks(radius))).alias("mask")
    tables = (bits.select("bits", masks)
              .select("bits", F.xxhash64("mask", F.col("bits").bitwiseAND(F.col("mask"))).alias("place")))
    sizes = tables.groupBy("place").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    met = join_groups(tables, sizes, "place", "bits").filter("size > 1").checkpoint()

    def apart(a: Column, b: Column) -> Column:
        return F.bit_count(a.bitwiseXOR(b))

    few = met.filter(F.col("size") <= compared).groupBy("place").agg(F.collect_list("bits").alias("all"))
    pairs = (few.select("all", F.explode("all").alias("src"))
             .select("src", F.explode(F.filter("all", lambda b: (b > F.col("src")) & (apart(b, F.col("src")) <= radius))).alias("dst")))
    flips = [0] + [sum(1 << i for i in c) for n in range(1, radius - radius // 2 + 1) for c in combinations(range(BITS), n)]
    values = F.transform(F.lit([signed(f) for f in flips]), lambda f: f.bitwiseXOR(F.col("bits")))
    reach = met.filter(F.col("size") > compared).select("bits").distinct().select("bits", F.explode(values).alias("value"))
    closer = F.when(apart(F.col("bits"), F.col("value")) <= radius // 2, F.col("bits"))
    hubs = reach.groupBy("value").agg(F.min(closer).alias("src"), F.count(F.lit(1)).alias("size")).filter("size > 1")
    stars = join_groups(reach, hubs, "value", "bits").filter("src <> bits").select("src", F.col("bits").alias("dst"))
    return pairs.unionByName(stars).distinct()


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, bits, component_id, of``: every row's fingerprint, the smallest id it is linked with, and its text's XXH64.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, also by way of others.  Null texts
    count as empty; repeated ids are rows of their own; a group without ids has a null ``component_id``.
    """
    shared_root(docs.sparkSession)
    rows = fingerprints(docs, doc_id, text, shingle).checkpoint()
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size")).checkpoint()
    links = near_links(distinct, radius).checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(links, linked).select(F.col("node").alias("_node"), "component")
    labelled = (distinct.join(groups, F.col("bits") == F.col("_node"), "left")
                .select("bits", "first", "size", F.coalesce("component", "bits").alias("component")))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    found = (join_groups(labelled, smallest, "component", "bits", "members").select("bits", "size", "component_id"))
    return join_groups(rows, found, "bits", "doc_id").select("doc_id", "bits", "component_id", "of")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group; rows that share an id are judged each by its text."""
    dropped = near_copies(docs, doc_id, text, shingle, radius).filter("doc_id <> component_id or doc_id is null and component_id is not null")
    return without_rows(docs, dropped.select("doc_id", "of"), doc_id, text)


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint of three-word shingles and its group at two bits or fewer."""
    found = near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
